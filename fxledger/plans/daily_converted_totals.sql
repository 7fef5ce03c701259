-- Per value day: lines, SGD withdrawals, deposits and net flow.
WITH {{routed_replies}}, {{statement}}, {{converted_legs}},
t AS (
  SELECT value_date, count(*) FILTER (WHERE leg = 'withdrawal') AS txns,
         coalesce(sum(amount_sgd) FILTER (WHERE leg = 'withdrawal'), 0) AS withdrawals_sgd,
         coalesce(sum(amount_sgd) FILTER (WHERE leg = 'deposit'), 0) AS deposits_sgd
  FROM lsgd WHERE value_date IS NOT NULL GROUP BY value_date
)
SELECT value_date, txns, withdrawals_sgd, deposits_sgd, deposits_sgd - withdrawals_sgd AS net_sgd FROM t
