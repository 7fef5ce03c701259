-- Replies per UTC hour of arrival and route.
WITH {{routed_replies}}
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, route, count(*) AS replies
FROM routed GROUP BY ALL
