-- Replies, ok replies and currencies of the current reply per day.
WITH {{routed_replies}}
SELECT r.run_date, count(*) AS replies, count(*) FILTER (WHERE r.route = 'ok') AS ok_replies,
       CAST(coalesce(max(c.codes), 0) AS BIGINT) AS currencies
FROM routed r LEFT JOIN current_reply c ON r.request_id = c.request_id
GROUP BY r.run_date
