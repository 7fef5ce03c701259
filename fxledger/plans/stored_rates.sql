-- Every stored rate row in stored order (DuckDB SQL).
SELECT run_date, target_currency, rates_base_sgd, rates_base_usd, updated_at, year, month FROM stored_rates
