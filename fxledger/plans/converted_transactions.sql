-- Statement lines converted in compat arithmetic at stored rates (DuckDB SQL).
-- value_date: strict dd-MMM-yy, yy meaning 20yy; withdrawal currency blank -> NULL;
-- each leg left-joins stored_rates on day and currency trimmed of ASCII spaces;
-- amounts are float(rate) * float(plain decimal amount).
WITH t AS (
  SELECT txn_id, account_no, txn_date, transaction_details, chq_no, withdrawal_amt,
         CASE WHEN trim(withdrawal_currency, ' ') <> '' THEN withdrawal_currency END AS withdrawal_currency,
         deposit_amt, deposit_currency, balance_amt,
         CASE WHEN regexp_full_match(value_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
              THEN strftime(try_strptime('20' || substr(value_date, 8, 2) || '-' || substr(value_date, 4, 3)
                                         || '-' || substr(value_date, 1, 2), '%Y-%b-%d'), '%Y-%m-%d') END AS value_date
  FROM bank_txn
), r AS (
  SELECT run_date, trim(target_currency, ' ') AS ccy, rates_base_sgd FROM stored_rates
), w AS (
  SELECT t.*, r.rates_base_sgd AS withdrawal_sgd
  FROM t LEFT JOIN r ON t.value_date = r.run_date AND trim(t.withdrawal_currency, ' ') = r.ccy
), d AS (
  SELECT w.*, r.rates_base_sgd AS deposit_sgd
  FROM w LEFT JOIN r ON w.value_date = r.run_date AND trim(w.deposit_currency, ' ') = r.ccy
)
SELECT *,
       CAST(deposit_sgd AS FLOAT) * TRY_CAST(regexp_extract(deposit_amt, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS FLOAT) AS deposit_sgd_amt,
       CAST(withdrawal_sgd AS FLOAT) * TRY_CAST(regexp_extract(withdrawal_amt, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS FLOAT) AS withdrawal_sgd_amt
FROM d
