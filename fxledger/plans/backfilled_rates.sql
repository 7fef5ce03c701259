-- Rate rows of every backfill day whose newest reply to its backfill requests is ok,
-- stamped '2020-01-01 00:10:00'.
WITH {{routed_replies}},
wanted AS (
  SELECT request_id, run_ts AS day FROM fetch_requests
  WHERE source = 'backfill' AND regexp_full_match(run_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(run_ts, '%Y-%m-%d') IS NOT NULL
), chosen AS (
  SELECT w.day, r.request_id, r.route FROM wanted w JOIN routed r USING (request_id)
  QUALIFY row_number() OVER (PARTITION BY w.day ORDER BY r.received_at DESC, r.request_id DESC) = 1
)
SELECT c.day AS run_date, o.target_currency, o.rate_sgd AS rates_base_sgd, o.rate_usd AS rates_base_usd,
       '2020-01-01 00:10:00' AS updated_at, substr(c.day, 1, 4) AS year, substr(c.day, 6, 2) AS month
FROM chosen c JOIN ok_codes o USING (request_id)
WHERE c.route = 'ok'
