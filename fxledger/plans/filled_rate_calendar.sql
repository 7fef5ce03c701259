-- Every day in the span of current rates, per code, with the latest rate on or before it.
WITH {{routed_replies}},
c AS (SELECT TRY_CAST(run_date AS DATE) AS d, run_date, target_currency, rate_sgd FROM current_rates),
cal AS (
  SELECT CAST(g AS DATE) AS day
  FROM (SELECT min(d) AS lo, max(d) AS hi FROM c), generate_series(lo, hi, INTERVAL 1 DAY) AS t(g)
), codes AS (SELECT DISTINCT target_currency FROM c WHERE d IS NOT NULL)
SELECT strftime(cal.day, '%Y-%m-%d') AS day, codes.target_currency,
       arg_max(c.run_date, c.d) AS source_date, arg_max(c.rate_sgd, c.d) AS rate_sgd
FROM cal, codes
JOIN c ON c.target_currency = codes.target_currency AND c.d <= cal.day
GROUP BY cal.day, codes.target_currency
