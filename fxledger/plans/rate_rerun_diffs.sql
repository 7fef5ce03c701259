-- Days and codes whose ok replies disagree.
WITH {{routed_replies}}
SELECT run_date, target_currency, count(*) AS replies, min(rate_usd) AS min_rate_usd, max(rate_usd) AS max_rate_usd
FROM ok_codes GROUP BY run_date, target_currency
HAVING count(*) >= 2 AND min(rate_usd) <> max(rate_usd)
