-- Withdrawal currency with blanks (empty or ASCII spaces only) turned into NULL.
SELECT txn_id, CASE WHEN trim(withdrawal_currency, ' ') <> '' THEN withdrawal_currency END AS withdrawal_currency FROM bank_txn
