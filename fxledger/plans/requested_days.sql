-- The backfill list as distinct valid yyyy-MM-dd days (DuckDB SQL).
SELECT DISTINCT run_ts AS run_date FROM fetch_requests
WHERE source = 'backfill' AND regexp_full_match(run_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(run_ts, '%Y-%m-%d') IS NOT NULL
