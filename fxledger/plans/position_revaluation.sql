-- Per account, currency and value day: the SGD gain or loss on the position carried in
-- from the previous day in that currency, from the rate's move between the two days.  Each
-- day takes the latest usable rate of it or the seven days before.
WITH {{routed_replies}}, {{statement}}, {{converted_legs}},
d AS (
  SELECT account_no, trim(currency, ' ') AS currency, value_date,
         sum(CASE WHEN leg = 'deposit' THEN amt ELSE -amt END) AS net_native
  FROM legs
  WHERE value_date IS NOT NULL AND amt IS NOT NULL AND trim(currency, ' ') <> ''
  GROUP BY account_no, trim(currency, ' '), value_date
), usable AS (
  SELECT run_date, CAST(run_date AS DATE) AS rate_day, trim(target_currency, ' ') AS code, rate_sgd
  FROM current_rates WHERE rate_sgd > 0 AND TRY_CAST(run_date AS DATE) IS NOT NULL
), keys AS (
  SELECT DISTINCT currency, value_date FROM d
), priced AS (
  SELECT k.currency, k.value_date, max(u.run_date) AS rate_date, arg_max(u.rate_sgd, u.run_date) AS rate
  FROM keys k JOIN usable u
    ON k.currency = u.code AND u.rate_day BETWEEN CAST(k.value_date AS DATE) - 7 AND CAST(k.value_date AS DATE)
  GROUP BY k.currency, k.value_date
), r AS (
  SELECT d.*, p.rate_date, p.rate,
         sum(d.net_native) OVER (PARTITION BY d.account_no, d.currency ORDER BY d.value_date) AS open_native
  FROM d LEFT JOIN priced p ON d.currency = p.currency AND d.value_date = p.value_date
)
SELECT account_no, currency, value_date,
       lag(open_native) OVER w AS carried_native,
       lag(rate) OVER w AS previous_rate,
       rate_date,
       rate,
       lag(open_native) OVER w / rate - lag(open_native) OVER w / lag(rate) OVER w AS revaluation_sgd
FROM r
WINDOW w AS (PARTITION BY account_no, currency ORDER BY value_date)
