-- Statement lines in true SGD: both currencies blank-cleaned, amount / stored rate in doubles.
WITH {{statement}},
r AS (SELECT run_date, trim(target_currency, ' ') AS ccy, rates_base_sgd FROM stored_rates),
t AS (
  SELECT txn_id, account_no, txn_date, transaction_details, chq_no, withdrawal_amt, w_ccy_clean AS withdrawal_currency,
         deposit_amt, d_ccy_clean AS deposit_currency, balance_amt, vday AS value_date, w_amt_d, d_amt_d
  FROM st
), w AS (
  SELECT t.*, r.rates_base_sgd AS withdrawal_sgd FROM t
  LEFT JOIN r ON t.value_date = r.run_date AND trim(t.withdrawal_currency, ' ') = r.ccy
), d AS (
  SELECT w.*, r.rates_base_sgd AS deposit_sgd FROM w
  LEFT JOIN r ON w.value_date = r.run_date AND trim(w.deposit_currency, ' ') = r.ccy
)
SELECT txn_id, account_no, txn_date, transaction_details, chq_no, withdrawal_amt, withdrawal_currency, deposit_amt,
       deposit_currency, balance_amt, value_date, withdrawal_sgd, deposit_sgd,
       CASE WHEN deposit_sgd <> 0 THEN d_amt_d / deposit_sgd END AS deposit_sgd_amt,
       CASE WHEN withdrawal_sgd <> 0 THEN w_amt_d / withdrawal_sgd END AS withdrawal_sgd_amt
FROM d
