-- Calendar days in the span of valid ok days without an ok reply.
WITH {{routed_replies}},
ok_days AS (
  SELECT DISTINCT run_date FROM routed
  WHERE route = 'ok' AND regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(run_date, '%Y-%m-%d') IS NOT NULL
), cal AS (
  SELECT CAST(d AS DATE) AS d
  FROM (SELECT min(run_date)::DATE AS lo, max(run_date)::DATE AS hi FROM ok_days),
       generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
)
SELECT strftime(d, '%Y-%m-%d') AS run_date, strftime(d, '%a') AS weekday
FROM cal WHERE strftime(d, '%Y-%m-%d') NOT IN (SELECT run_date FROM ok_days)
