-- Legs with amount, currency and readable day that match no stored rate, and why.
WITH {{statement}},
legs AS (
  SELECT txn_id, 'withdrawal' AS leg, vday AS value_date, withdrawal_currency AS currency, withdrawal_amt AS amt FROM st
  UNION ALL
  SELECT txn_id, 'deposit', vday, deposit_currency, deposit_amt FROM st
)
SELECT txn_id, leg, value_date, currency,
       CASE WHEN value_date IN (SELECT run_date FROM stored_rates) THEN 'currency_not_found' ELSE 'no_rates_for_day' END AS reason
FROM legs
WHERE amt IS NOT NULL AND trim(currency, ' ') <> '' AND value_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_rates s WHERE s.run_date = legs.value_date AND trim(s.target_currency, ' ') = trim(legs.currency, ' '))
