-- Rows per account and share of all rows.
SELECT account_no, count(*) AS rows, count(*) / (SELECT count(*) FROM bank_txn) AS share
FROM bank_txn GROUP BY account_no
