-- Cleaned statement lines with the stored rate of their withdrawal leg.
WITH {{statement}},
r AS (SELECT run_date, trim(target_currency, ' ') AS ccy, rates_base_sgd FROM stored_rates)
SELECT txn_id, account_no, txn_date, transaction_details, chq_no, withdrawal_amt, w_ccy_clean AS withdrawal_currency,
       deposit_amt, deposit_currency, balance_amt, vday AS value_date, r.rates_base_sgd AS withdrawal_sgd
FROM st LEFT JOIN r ON st.vday = r.run_date AND trim(st.w_ccy_clean, ' ') = r.ccy
