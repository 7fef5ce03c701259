-- INR units per EUR on every day whose current reply holds both.
WITH {{routed_replies}}
SELECT f.run_date, CASE WHEN f.rate_usd <> 0 THEN t.rate_usd / f.rate_usd END AS units_per_from
FROM current_rates f JOIN current_rates t ON f.run_date = t.run_date
WHERE f.target_currency = 'EUR' AND t.target_currency = 'INR'
