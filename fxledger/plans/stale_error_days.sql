-- Days with both an ok and a failed reply, and which is newer.
WITH {{routed_replies}}
SELECT run_date, last_ok_at, last_error_at, last_error_at > last_ok_at AS error_is_newer FROM (
  SELECT run_date, max(received_at) FILTER (WHERE route = 'ok') AS last_ok_at,
         max(received_at) FILTER (WHERE route <> 'ok') AS last_error_at
  FROM routed GROUP BY run_date
) WHERE last_ok_at IS NOT NULL AND last_error_at IS NOT NULL
