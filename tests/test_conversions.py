import pytest

from fxledger.plans import reference_sql, reports
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job",
    [
        "monthly_currency_totals",
        "account_monthly_flows",
        "top_accounts_by_volume",
        "daily_converted_totals",
        "account_currency_exposure",
        "position_revaluation",
    ],
)
def test_reports_match_sql(spark, request, which, job):
    tables = request.getfixturevalue(which)
    assert_same(getattr(reports, job)(spark, tables), reference_sql(job), tables)


def test_position_revaluation_on_built_tables(spark, scratch):
    import datetime as dt
    import math

    from fxledger.schemas import BANK_TXN

    def line(txn, day, w_amt=None, w_ccy=None, d_amt=None, d_ccy=None):
        row = dict.fromkeys(BANK_TXN.fieldNames())
        row.update(txn_id=txn, account_no="A1", txn_date=day, value_date=day, balance_amt="0")
        row.update(withdrawal_amt=w_amt, withdrawal_currency=w_ccy, deposit_amt=d_amt, deposit_currency=d_ccy)
        return tuple(row[f] for f in BANK_TXN.fieldNames())

    # made-up statement: one account in USD over four days, plus legs that carry no position
    lines = [
        line("T1", "01-Jan-19", d_amt="100", d_ccy="USD"),
        line("T2", "02-Jan-19", w_amt="40", w_ccy="USD"),
        line("T3", "03-Jan-19", d_amt="10", d_ccy="USD"),
        line("T4", "04-Jan-19", d_amt="5", d_ccy=" USD "),
        line("T5", "04-Jan-19", w_amt="7", w_ccy=""),
        line("T6", "04-Jan-19", d_amt="abc", d_ccy="USD"),
    ]
    spark.createDataFrame(lines, BANK_TXN).write.parquet(f"{scratch}/bank_txn.parquet")
    t = dt.datetime(2019, 2, 1)
    # made-up provider replies: SGD per USD 1.25, 1.5 and 1.0; no reply for the third day
    replies = [
        (1, "2019-01-01", t, 200, '{"rates": {"USD": 1.0, "SGD": 1.25}}', None),
        (2, "2019-01-02", t, 200, '{"rates": {"USD": 1.0, "SGD": 1.5}}', None),
        (4, "2019-01-04", t, 200, '{"rates": {"USD": 1.0, "SGD": 1.0}}', None),
    ]
    spark.createDataFrame(
        replies, "request_id bigint, run_date string, received_at timestamp, http_status int, body string, fetch_error string"
    ).write.parquet(f"{scratch}/fx_responses.parquet")

    exposure = {r.value_date: (r.open_native, r.exposure_sgd) for r in reports.account_currency_exposure(spark, scratch).collect()}
    assert set(exposure) == {"2019-01-01", "2019-01-02", "2019-01-03", "2019-01-04"}
    assert math.isclose(exposure["2019-01-01"][1], 125.0) and math.isclose(exposure["2019-01-02"][1], 90.0)
    assert exposure["2019-01-03"] == (70.0, None) and math.isclose(exposure["2019-01-04"][1], 75.0)

    reval = {r.value_date: (r.carried_native, r.revaluation_sgd) for r in reports.position_revaluation(spark, scratch).collect()}
    assert reval["2019-01-01"] == (None, None)
    assert reval["2019-01-02"][0] == 100.0 and math.isclose(reval["2019-01-02"][1], 25.0)
    # no rate on the third day: the move from the second to the fourth counts on the fourth
    assert reval["2019-01-03"] == (60.0, 0.0)
    assert reval["2019-01-04"][0] == 70.0 and math.isclose(reval["2019-01-04"][1], -35.0)


def test_revaluations_add_up_to_the_final_exposure(spark, small_dir):
    """Over a series priced on every day, the last SGD exposure equals each day's
    flow at its own rate plus every revaluation since the first day."""
    import math
    from collections import defaultdict

    exposure = reports.account_currency_exposure(spark, small_dir).collect()
    reval = {(r.account_no, r.currency, r.value_date): r.revaluation_sgd for r in reports.position_revaluation(spark, small_dir).collect()}
    series = defaultdict(list)
    for r in exposure:
        series[(r.account_no, r.currency)].append(r)
    checked = 0
    for key, days in series.items():
        days.sort(key=lambda r: r.value_date)
        if any(not r.rate for r in days):
            continue
        total = sum(r.net_native / r.rate for r in days) + sum(reval[(*key, r.value_date)] for r in days[1:])
        assert math.isclose(total, days[-1].exposure_sgd, rel_tol=1e-9, abs_tol=1e-6), key
        checked += 1
    assert checked > 0
