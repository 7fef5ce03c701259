-- Day, partition strings and UTC stamp of every rate request.
WITH r AS (
  SELECT request_id, submitted_at,
         CASE WHEN regexp_replace(coalesce(run_ts, ''), '\s', '', 'g') = ''
              THEN strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m-%d')
              ELSE substr(run_ts, 1, 10) END AS run_date
  FROM fetch_requests
)
SELECT request_id, run_date, substr(run_date, 1, 4) AS year, substr(run_date, 6, 2) AS month,
       strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS updated_at
FROM r
