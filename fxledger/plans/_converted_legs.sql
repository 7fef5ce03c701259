-- Shared CTEs (DuckDB SQL): every statement leg with its SGD amount at the current ingested rate.
legs AS (
  SELECT account_no, vday AS value_date, 'withdrawal' AS leg, withdrawal_amt AS amount_text,
         withdrawal_currency AS currency, w_amt_d AS amt FROM st
  UNION ALL
  SELECT account_no, vday, 'deposit', deposit_amt, deposit_currency, d_amt_d FROM st
), lsgd AS (
  SELECT legs.*, CASE WHEN c.rate_sgd <> 0 THEN legs.amt / c.rate_sgd END AS amount_sgd
  FROM legs LEFT JOIN current_rates c ON legs.value_date = c.run_date AND trim(legs.currency, ' ') = trim(c.target_currency, ' ')
)
