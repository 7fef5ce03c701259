-- Raw and parsed value date of every line (DuckDB SQL).
WITH {{statement}}
SELECT txn_id, value_date AS value_date_raw, vday AS value_date FROM st
