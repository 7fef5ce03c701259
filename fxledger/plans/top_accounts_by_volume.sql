-- The 10 accounts with the largest SGD volume, ties by smaller account number.
WITH {{routed_replies}}, {{statement}}, {{converted_legs}},
v AS (SELECT account_no, sum(amount_sgd) AS volume_sgd FROM lsgd GROUP BY account_no)
SELECT CAST(row_number() OVER (ORDER BY volume_sgd DESC NULLS LAST, account_no) AS INTEGER) AS rank, account_no, volume_sgd
FROM v ORDER BY volume_sgd DESC NULLS LAST, account_no LIMIT 10
