-- Per account, currency and value day: net native flow, open native position after it,
-- the day's units-per-SGD rate and the open position's SGD value at that rate.
WITH {{routed_replies}}, {{statement}}, {{converted_legs}},
d AS (
  SELECT account_no, trim(currency, ' ') AS currency, value_date,
         sum(CASE WHEN leg = 'deposit' THEN amt ELSE -amt END) AS net_native
  FROM legs
  WHERE value_date IS NOT NULL AND amt IS NOT NULL AND trim(currency, ' ') <> ''
  GROUP BY account_no, trim(currency, ' '), value_date
), r AS (
  SELECT d.*, c.rate_sgd AS rate,
         sum(d.net_native) OVER (PARTITION BY d.account_no, d.currency ORDER BY d.value_date) AS open_native
  FROM d LEFT JOIN current_rates c ON d.value_date = c.run_date AND d.currency = trim(c.target_currency, ' ')
)
SELECT account_no, currency, value_date, net_native, open_native, rate,
       CASE WHEN rate <> 0 THEN open_native / rate END AS exposure_sgd
FROM r
