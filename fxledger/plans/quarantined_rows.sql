-- Lines failing at least one validation rule, with the failed rules in rule order.
WITH {{statement}}, {{rule_checks}}
SELECT txn_id, list_filter([CASE WHEN bad_value_date THEN 'bad_value_date' END,
                            CASE WHEN bad_withdrawal_amt THEN 'bad_withdrawal_amt' END,
                            CASE WHEN bad_deposit_amt THEN 'bad_deposit_amt' END,
                            CASE WHEN blank_currency_with_amount THEN 'blank_currency_with_amount' END], lambda x: x IS NOT NULL) AS reasons
FROM chk
WHERE bad_value_date OR bad_withdrawal_amt OR bad_deposit_amt OR blank_currency_with_amount
