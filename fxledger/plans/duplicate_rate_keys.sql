-- Day and currency keys stored more than once.
SELECT run_date, target_currency, count(*) AS rows, count(DISTINCT updated_at) AS updates,
       count(DISTINCT rates_base_sgd) AS distinct_rates
FROM stored_rates GROUP BY run_date, target_currency HAVING count(*) > 1
