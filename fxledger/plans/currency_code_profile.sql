-- Rows per leg and raw currency text, and whether the trimmed text is a code of an ok reply.
WITH {{routed_replies}},
codes AS (SELECT DISTINCT target_currency AS code FROM ok_codes),
legs AS (
  SELECT 'withdrawal' AS leg, withdrawal_currency AS currency FROM bank_txn
  UNION ALL SELECT 'deposit', deposit_currency FROM bank_txn
)
SELECT leg, currency, count(*) AS rows,
       coalesce(trim(currency, ' ') IN (SELECT code FROM codes), false) AS known
FROM legs GROUP BY leg, currency
