-- Each distinct statement line once.
SELECT DISTINCT txn_id, account_no, txn_date, transaction_details, chq_no, value_date, withdrawal_amt,
       withdrawal_currency, deposit_amt, deposit_currency, balance_amt
FROM bank_txn
