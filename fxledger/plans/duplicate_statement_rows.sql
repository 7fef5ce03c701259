-- Lines occurring more than once and their copies.
SELECT txn_id, account_no, txn_date, transaction_details, chq_no, value_date, withdrawal_amt,
       withdrawal_currency, deposit_amt, deposit_currency, balance_amt, count(*) AS copies
FROM bank_txn GROUP BY ALL HAVING count(*) >= 2
