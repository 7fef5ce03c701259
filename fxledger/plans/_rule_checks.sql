-- Shared CTE (DuckDB SQL): the four validation rules per statement line.
chk AS (
  SELECT *,
         vday IS NULL AS bad_value_date,
         withdrawal_amt IS NOT NULL AND w_amt_d IS NULL AS bad_withdrawal_amt,
         deposit_amt IS NOT NULL AND d_amt_d IS NULL AS bad_deposit_amt,
         (withdrawal_amt IS NOT NULL AND coalesce(trim(withdrawal_currency, ' '), '') = '')
           OR (deposit_amt IS NOT NULL AND coalesce(trim(deposit_currency, ' '), '') = '') AS blank_currency_with_amount
  FROM st
)
