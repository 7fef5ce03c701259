-- Shared CTE (DuckDB SQL): statement lines with their parsed value day (strict
-- dd-MMM-yy, yy meaning 20yy), amounts read as plain decimals (float and double)
-- and withdrawal/deposit currencies with blanks turned into NULL.
st AS (
  SELECT *,
         CASE WHEN regexp_full_match(value_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
              THEN strftime(try_strptime('20' || substr(value_date, 8, 2) || '-' || substr(value_date, 4, 3)
                                         || '-' || substr(value_date, 1, 2), '%Y-%b-%d'), '%Y-%m-%d') END AS vday,
         TRY_CAST(regexp_extract(withdrawal_amt, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS FLOAT) AS w_amt_f,
         TRY_CAST(regexp_extract(deposit_amt, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS FLOAT) AS d_amt_f,
         TRY_CAST(regexp_extract(withdrawal_amt, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS w_amt_d,
         TRY_CAST(regexp_extract(deposit_amt, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS d_amt_d,
         CASE WHEN trim(withdrawal_currency, ' ') <> '' THEN withdrawal_currency END AS w_ccy_clean,
         CASE WHEN trim(deposit_currency, ' ') <> '' THEN deposit_currency END AS d_ccy_clean
  FROM bank_txn
)
