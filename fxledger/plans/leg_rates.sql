-- Cleaned statement lines with both legs' stored rates, withdrawal first.
WITH {{statement}},
r AS (SELECT run_date, trim(target_currency, ' ') AS ccy, rates_base_sgd FROM stored_rates),
w AS (
  SELECT txn_id, account_no, txn_date, transaction_details, chq_no, withdrawal_amt, w_ccy_clean AS withdrawal_currency,
         deposit_amt, deposit_currency, balance_amt, vday AS value_date, r.rates_base_sgd AS withdrawal_sgd
  FROM st LEFT JOIN r ON st.vday = r.run_date AND trim(st.w_ccy_clean, ' ') = r.ccy
)
SELECT w.*, r.rates_base_sgd AS deposit_sgd
FROM w LEFT JOIN r ON w.value_date = r.run_date AND trim(w.deposit_currency, ' ') = r.ccy
