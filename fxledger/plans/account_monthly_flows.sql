-- Per account and value month: SGD withdrawals, deposits and unconverted legs.
WITH {{routed_replies}}, {{statement}}, {{converted_legs}}
SELECT account_no, substr(value_date, 1, 7) AS month,
       coalesce(sum(amount_sgd) FILTER (WHERE leg = 'withdrawal'), 0) AS withdrawals_sgd,
       coalesce(sum(amount_sgd) FILTER (WHERE leg = 'deposit'), 0) AS deposits_sgd,
       count(*) FILTER (WHERE amount_text IS NOT NULL AND amount_sgd IS NULL) AS unconverted
FROM lsgd GROUP BY ALL
