-- Rate rows of every ok reply with its request_id, stamped '2020-01-01 00:10:00'.
WITH {{routed_replies}}
SELECT request_id, run_date, target_currency, rate_sgd AS rates_base_sgd, rate_usd AS rates_base_usd,
       '2020-01-01 00:10:00' AS updated_at, substr(run_date, 1, 4) AS year, substr(run_date, 6, 2) AS month
FROM ok_codes
