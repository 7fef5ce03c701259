-- Line ids carried by two or more distinct lines.
WITH c AS (
  SELECT txn_id, count(*) AS copies FROM bank_txn
  GROUP BY txn_id, account_no, txn_date, transaction_details, chq_no, value_date, withdrawal_amt,
           withdrawal_currency, deposit_amt, deposit_currency, balance_amt
)
SELECT txn_id, count(*) AS versions, sum(copies)::BIGINT AS rows FROM c GROUP BY txn_id HAVING count(*) >= 2
