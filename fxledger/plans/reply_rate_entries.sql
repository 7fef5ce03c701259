-- One row per reply and distinct code of every rates object holding only numbers or nulls.
WITH {{routed_replies}}
SELECT r.request_id, r.run_date, l.key AS target_currency,
       CASE WHEN l.type <> 'NULL' THEN CAST(l.value AS DOUBLE) END AS rate_usd
FROM routed r JOIN rlast l USING (request_id)
WHERE r.rates_usable
