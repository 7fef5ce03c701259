import pytest

from fxledger.plans import rates, reference_sql
from tests.compare import assert_same

CASES = [
    ("read_store", "stored_rates"),
    ("duplicate_rate_keys", "duplicate_rate_keys"),
    ("stored_vs_ingested_diff", "stored_vs_ingested_diff"),
    ("stale_rate_days", "stale_rate_days"),
    ("monthly_average_rates", "monthly_average_rates"),
    ("cross_rates", "cross_rates"),
    ("rate_history_series", "rate_history_series"),
    ("rate_spike_flags", "rate_spike_flags"),
    ("fill_rate_gaps", "filled_rate_calendar"),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES)
def test_rate_jobs_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(getattr(rates, job)(spark, tables), reference_sql(sql), tables)


def test_stale_rate_days_on_built_tables(spark, scratch):
    import datetime as dt

    stored_schema = (
        "run_date string, target_currency string, rates_base_sgd double, rates_base_usd double, "
        "updated_at string, year string, month string"
    )
    # made-up store: day 1 written twice (newest stamp counts), days 2-4 once
    stored = [
        ("2019-01-01", "USD", 0.7, 1.0, "2019-01-02 00:10:00", "2019", "01"),
        ("2019-01-01", "USD", 0.7, 1.0, "2019-01-05 00:00:00", "2019", "01"),
        ("2019-01-02", "USD", 0.7, 1.0, "2019-01-03 00:10:00", "2019", "01"),
        ("2019-01-03", "USD", 0.7, 1.0, "2019-01-04 00:10:00", "2019", "01"),
        ("2019-01-04", "USD", 0.7, 1.0, "2019-01-05 00:10:00", "2019", "01"),
    ]
    ok = '{"rates": {"USD": 1.0, "SGD": 1.4}}'
    failed = '{"error": true, "status": 500, "message": "down"}'
    ts = dt.datetime
    # made-up provider replies
    replies = [
        (1, "2019-01-01", ts(2019, 1, 4, 12, 0, 0), 200, ok, None),  # older than the second write
        (2, "2019-01-02", ts(2019, 1, 6, 8, 0, 0), 200, ok, None),  # newer usable reply: stale
        (3, "2019-01-02", ts(2019, 1, 7, 8, 0, 0), 500, failed, None),  # newer but failed
        (4, "2019-01-03", ts(2019, 1, 4, 0, 10, 0, 400000), 200, ok, None),  # same second as the write
        (5, "2019-01-04", ts(2019, 1, 9), 200, '{"rates": {"USD": 1.0}}', None),  # no SGD: unusable
        (6, "2019-01-09", ts(2019, 1, 10), 200, ok, None),  # day never stored
    ]
    spark.createDataFrame(stored, stored_schema).write.parquet(f"{scratch}/stored_rates.parquet")
    spark.createDataFrame(
        replies, "request_id bigint, run_date string, received_at timestamp, http_status int, body string, fetch_error string"
    ).write.parquet(f"{scratch}/fx_responses.parquet")
    got = [tuple(r) for r in rates.stale_rate_days(spark, scratch).collect()]
    assert got == [("2019-01-02", "2019-01-03 00:10:00", "2019-01-06 08:00:00", 2)]
