-- Lines back-valued more than 30 days before posting.
WITH d AS (
  SELECT txn_id, account_no,
         CASE WHEN regexp_full_match(txn_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
              THEN try_strptime('20' || substr(txn_date, 8, 2) || '-' || substr(txn_date, 4, 3) || '-' || substr(txn_date, 1, 2), '%Y-%b-%d')::DATE END AS t,
         CASE WHEN regexp_full_match(value_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
              THEN try_strptime('20' || substr(value_date, 8, 2) || '-' || substr(value_date, 4, 3) || '-' || substr(value_date, 1, 2), '%Y-%b-%d')::DATE END AS v
  FROM bank_txn
)
SELECT txn_id, account_no, strftime(t, '%Y-%m-%d') AS txn_date, strftime(v, '%Y-%m-%d') AS value_date,
       CAST(t - v AS INTEGER) AS days_back
FROM d WHERE t IS NOT NULL AND v IS NOT NULL AND t - v > 30
