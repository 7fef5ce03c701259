-- One error row per unusable reply, stamped '2020-01-01 00:10:00'.
WITH {{routed_replies}}
SELECT r.request_id, r.run_date,
       CASE WHEN json_type(rb0.jb, '$.error') = 'BOOLEAN' THEN CAST(json_extract(rb0.jb, '$.error') AS BOOLEAN) END AS error,
       CASE WHEN json_type(rb0.jb, '$.status') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(rb0.jb, '$.status') AS BIGINT) END AS status,
       CASE WHEN json_type(rb0.jb, '$.message') = 'VARCHAR' THEN json_extract_string(rb0.jb, '$.message') END AS message,
       CASE WHEN json_type(rb0.jb, '$.description') = 'VARCHAR' THEN json_extract_string(rb0.jb, '$.description') END AS description,
       '2020-01-01 00:10:00' AS updated_at, substr(r.run_date, 1, 4) AS year, substr(r.run_date, 6, 2) AS month,
       r.route AS reason
FROM routed r JOIN rb0 USING (request_id)
WHERE r.route <> 'ok'
