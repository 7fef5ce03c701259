-- Provider address per backfill day, with the default template.
SELECT DISTINCT run_ts AS run_date,
       replace('https://rates.example.invalid/api/historical/{day}.json?base=USD', '{day}', run_ts) AS url
FROM fetch_requests
WHERE source = 'backfill' AND regexp_full_match(run_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(run_ts, '%Y-%m-%d') IS NOT NULL
