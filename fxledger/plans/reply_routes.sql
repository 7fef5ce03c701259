-- Route of every provider reply (DuckDB SQL).
WITH {{routed_replies}}
SELECT request_id, run_date, route FROM routed
