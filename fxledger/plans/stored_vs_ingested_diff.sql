-- Latest stored USD rate against the current ingested one, for keys in both.
WITH {{routed_replies}},
s AS (SELECT run_date, target_currency, arg_max_null(rates_base_usd, updated_at) AS stored_rate_usd FROM stored_rates GROUP BY ALL)
SELECT s.run_date, s.target_currency, s.stored_rate_usd, c.rate_usd AS ingested_rate_usd,
       CASE WHEN s.stored_rate_usd <> 0 THEN abs(c.rate_usd - s.stored_rate_usd) / abs(s.stored_rate_usd) END AS rel_diff
FROM s JOIN current_rates c ON s.run_date = c.run_date AND s.target_currency = c.target_currency
