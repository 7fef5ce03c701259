-- Statement lines in compat arithmetic at each day's current ok reply.
WITH {{routed_replies}}, {{statement}},
r AS (SELECT run_date, trim(target_currency, ' ') AS ccy, rate_sgd FROM current_rates),
w AS (
  SELECT txn_id, account_no, txn_date, transaction_details, chq_no, withdrawal_amt, w_ccy_clean AS withdrawal_currency,
         deposit_amt, deposit_currency, balance_amt, vday AS value_date, w_amt_f, d_amt_f, r.rate_sgd AS withdrawal_sgd
  FROM st LEFT JOIN r ON st.vday = r.run_date AND trim(st.w_ccy_clean, ' ') = r.ccy
), d AS (
  SELECT w.*, r.rate_sgd AS deposit_sgd FROM w
  LEFT JOIN r ON w.value_date = r.run_date AND trim(w.deposit_currency, ' ') = r.ccy
)
SELECT txn_id, account_no, txn_date, transaction_details, chq_no, withdrawal_amt, withdrawal_currency, deposit_amt,
       deposit_currency, balance_amt, value_date, withdrawal_sgd, deposit_sgd,
       CAST(deposit_sgd AS FLOAT) * d_amt_f AS deposit_sgd_amt,
       CAST(withdrawal_sgd AS FLOAT) * w_amt_f AS withdrawal_sgd_amt
FROM d
