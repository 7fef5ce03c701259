-- Per value month, leg and trimmed currency: legs with an amount and their SGD sum.
WITH {{routed_replies}}, {{statement}}, {{converted_legs}}
SELECT substr(value_date, 1, 7) AS month, leg, trim(currency, ' ') AS currency, count(*) AS legs, sum(amount_sgd) AS amount_sgd
FROM lsgd WHERE amount_text IS NOT NULL GROUP BY ALL
