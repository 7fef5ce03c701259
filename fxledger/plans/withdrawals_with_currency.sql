-- Cleaned lines with a withdrawal currency.
WITH {{statement}}
SELECT txn_id, account_no, txn_date, transaction_details, chq_no, withdrawal_amt, w_ccy_clean AS withdrawal_currency,
       deposit_amt, deposit_currency, balance_amt, vday AS value_date
FROM st WHERE w_ccy_clean IS NOT NULL
