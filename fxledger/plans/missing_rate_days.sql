-- Value days with no stored rate and no ok reply, with their line counts.
WITH {{routed_replies}}, {{statement}}
SELECT vday AS value_date, count(*) AS transactions FROM st
WHERE vday IS NOT NULL
  AND vday NOT IN (SELECT run_date FROM stored_rates)
  AND vday NOT IN (SELECT run_date FROM routed WHERE route = 'ok')
GROUP BY vday
