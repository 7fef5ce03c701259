-- True SGD amounts at the latest ingested rate on or before the value date, at most 7 days back.
-- Brute force: every leg is compared with every rate day of its currency in the window.
WITH {{routed_replies}}, {{statement}},
s AS (SELECT row_number() OVER () AS rid, * FROM st),
cr AS (SELECT run_date, TRY_CAST(run_date AS DATE) AS rd, target_currency, rate_sgd FROM current_rates),
wl AS (
  SELECT s.rid, arg_max(cr.run_date, cr.rd) AS rate_date, arg_max(cr.rate_sgd, cr.rd) AS rate
  FROM s JOIN cr ON cr.target_currency = trim(s.w_ccy_clean, ' ')
   AND cr.rd <= CAST(s.vday AS DATE) AND CAST(s.vday AS DATE) <= cr.rd + 7
  GROUP BY s.rid
), dl AS (
  SELECT s.rid, arg_max(cr.run_date, cr.rd) AS rate_date, arg_max(cr.rate_sgd, cr.rd) AS rate
  FROM s JOIN cr ON cr.target_currency = trim(s.d_ccy_clean, ' ')
   AND cr.rd <= CAST(s.vday AS DATE) AND CAST(s.vday AS DATE) <= cr.rd + 7
  GROUP BY s.rid
)
SELECT s.txn_id, s.account_no, s.vday AS value_date,
       wl.rate_date AS withdrawal_rate_date, CASE WHEN wl.rate <> 0 THEN s.w_amt_d / wl.rate END AS withdrawal_sgd_amt,
       dl.rate_date AS deposit_rate_date, CASE WHEN dl.rate <> 0 THEN s.d_amt_d / dl.rate END AS deposit_sgd_amt
FROM s LEFT JOIN wl USING (rid) LEFT JOIN dl USING (rid)
