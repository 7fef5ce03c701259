-- Daily SGD-based rate per code with the previous available day's rate.
WITH {{routed_replies}},
h AS (
  SELECT run_date, target_currency, rate_sgd,
         lag(run_date) OVER (PARTITION BY target_currency ORDER BY run_date) AS prev_run_date,
         lag(rate_sgd) OVER (PARTITION BY target_currency ORDER BY run_date) AS prev_rate_sgd
  FROM current_rates
)
SELECT *, CASE WHEN prev_rate_sgd <> 0 THEN 100 * (rate_sgd / prev_rate_sgd - 1) END AS pct_change FROM h
