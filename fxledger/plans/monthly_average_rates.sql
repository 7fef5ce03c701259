-- Monthly mean SGD-based rate per code from current ingested rates.
WITH {{routed_replies}}
SELECT substr(run_date, 1, 7) AS month, target_currency, avg(rate_sgd) AS avg_rate_sgd, count(*) AS days
FROM current_rates GROUP BY ALL
