-- Shared CTEs (DuckDB SQL): every reply's route, the rate entries of ok replies and
-- each day's current reply.  Routes, first that holds: fetch_error (no HTTP status),
-- ok (rates object of numbers only, SGD non-zero), provider_error (error field),
-- malformed_body (no JSON object, no rates object, or a non-number non-null rate),
-- bad_pivot (SGD absent or zero), null_rate.  A repeated code keeps its last value.
rb0 AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM fx_responses
), rb AS (
  SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS is_obj FROM rb0
), rb2 AS (
  SELECT *,
         is_obj AND coalesce(json_type(jb, '$.rates') = 'OBJECT', false) AS rates_obj,
         is_obj AND coalesce(list_contains(json_keys(jb), 'error'), false) AS has_error
  FROM rb
), rent AS (
  SELECT rb2.request_id, j.key, j.type, j.value, j.id
  FROM rb2, json_each(rb2.jb, '$.rates') AS j
  WHERE rb2.rates_obj
), rbad AS (
  SELECT request_id, bool_or(type NOT IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'NULL')) AS has_bad
  FROM rent GROUP BY request_id
), rlast AS (
  SELECT request_id, key, arg_max(type, id) AS type, arg_max(value, id) AS value
  FROM rent GROUP BY request_id, key
), rsum AS (
  SELECT request_id,
         bool_or(type = 'NULL') AS has_null,
         bool_or(key = 'SGD') AS has_sgd,
         max(CASE WHEN key = 'SGD' AND type <> 'NULL' THEN CAST(value AS DOUBLE) END) AS sgd,
         count(*) AS codes
  FROM rlast GROUP BY request_id
), routed AS (
  SELECT rb2.request_id, rb2.run_date, rb2.received_at, rb2.http_status, rb2.body,
         rb2.rates_obj AND NOT coalesce(rbad.has_bad, false) AS rates_usable,
         coalesce(rsum.codes, 0) AS codes,
         rsum.sgd,
         CASE WHEN rb2.http_status IS NULL THEN 'fetch_error'
              WHEN rb2.rates_obj AND NOT coalesce(rbad.has_bad, false) AND NOT coalesce(rsum.has_null, false)
                   AND coalesce(rsum.has_sgd, false) AND rsum.sgd <> 0 THEN 'ok'
              WHEN rb2.has_error THEN 'provider_error'
              WHEN NOT rb2.rates_obj OR coalesce(rbad.has_bad, false) THEN 'malformed_body'
              WHEN NOT coalesce(rsum.has_sgd, false) OR rsum.sgd = 0 THEN 'bad_pivot'
              ELSE 'null_rate' END AS route
  FROM rb2 LEFT JOIN rbad USING (request_id) LEFT JOIN rsum USING (request_id)
), ok_codes AS (
  SELECT r.request_id, r.run_date, r.received_at, l.key AS target_currency,
         CAST(l.value AS DOUBLE) AS rate_usd, CAST(l.value AS DOUBLE) / r.sgd AS rate_sgd
  FROM routed r JOIN rlast l USING (request_id)
  WHERE r.route = 'ok'
), current_reply AS (
  SELECT run_date, request_id, received_at, codes
  FROM routed WHERE route = 'ok'
  QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY received_at DESC, request_id DESC) = 1
), current_rates AS (
  SELECT o.run_date, o.target_currency, o.rate_usd, o.rate_sgd
  FROM ok_codes o JOIN current_reply c USING (request_id)
)
