-- Rows failing each rule, all rows and repeated rows.
WITH {{statement}}, {{rule_checks}}
SELECT 'bad_value_date' AS rule, count(*) FILTER (WHERE bad_value_date) AS rows FROM chk
UNION ALL SELECT 'bad_withdrawal_amt', count(*) FILTER (WHERE bad_withdrawal_amt) FROM chk
UNION ALL SELECT 'bad_deposit_amt', count(*) FILTER (WHERE bad_deposit_amt) FROM chk
UNION ALL SELECT 'blank_currency_with_amount', count(*) FILTER (WHERE blank_currency_with_amount) FROM chk
UNION ALL SELECT 'total_rows', count(*) FROM bank_txn
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM bank_txn) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_txn))
