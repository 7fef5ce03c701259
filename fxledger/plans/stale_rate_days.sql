-- Stored days whose newest stored stamp is older than the arrival (UTC, to the second)
-- of the day's current usable reply.
WITH {{routed_replies}},
stored AS (SELECT run_date, max(updated_at) AS stored_at FROM stored_rates GROUP BY run_date),
cur AS (SELECT run_date, strftime(received_at, '%Y-%m-%d %H:%M:%S') AS reply_at, request_id FROM current_reply)
SELECT s.run_date, s.stored_at, c.reply_at, c.request_id
FROM stored s JOIN cur c USING (run_date)
WHERE c.reply_at > s.stored_at
