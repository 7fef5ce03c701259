"""Transfers between accounts and monthly forecasts, recomputed in plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import mean, median

import pytest

from fxledger.operators.monthly import MONTHS_USED, next_month
from fxledger.operators.transfers import paired_legs
from fxledger.plans import cashflow
from tests import plainly

LEG = "currency string, amount decimal(38,8), day int, is_deposit boolean, txn_id string, account_no string"


def pairs_in_turn(legs, days):
    """legs: (currency, amount, day, is_deposit, txn_id, account_no)."""
    in_order = sorted(legs, key=lambda x: (x[2], x[4], x[5]))
    free = [x for x in in_order if not x[3]]
    pairs = []
    for d in in_order:
        fits = (w for w in free if d[3] and w[:2] == d[:2] and w[5] != d[5] and 0 <= d[2] - w[2] <= days)
        if taken := next(fits, None):
            free.remove(taken)
            pairs.append((*taken[:3], *taken[4:], d[2], d[4], d[5]))
    return Counter(pairs)


@pytest.mark.parametrize(("days", "block_days", "deposits"), [(3, 4, 0.5), (0, 1, 0.5), (2, 2, 0.3)])
def test_common_amounts_are_paired_in_turn(spark, days, block_days, deposits):
    draw = random.Random(days * 100 + block_days)
    legs = [
        (draw.choice("AB"), Decimal(draw.choice([5, 5, 5, 7])), draw.randrange(-20, 40), draw.random() < deposits, f"t{draw.randrange(200)}", draw.choice("xyyyz"))
        for _ in range(500)
    ]
    found = paired_legs(spark.createDataFrame(legs, LEG), days, block_days).collect()
    assert Counter(map(tuple, found)) == pairs_in_turn(legs, days)


def test_no_legs_make_no_pairs(spark):
    assert paired_legs(spark.createDataFrame([], LEG), 3).collect() == []


@pytest.mark.parametrize("days", [3, 400])
def test_internal_transfers_of_a_statement(spark, odd_dir, days):
    legs = []
    for row in set(spark.read.parquet(f"{odd_dir}/bank_txn.parquet").collect()):
        for leg in ("withdrawal", "deposit"):
            value, code, day = plainly.amount(row[f"{leg}_amt"]), plainly.code(row[f"{leg}_currency"]), plainly.day(row.value_date)
            if value and value > 0 and code and day:
                legs.append((code, value, dt.date.fromisoformat(day).toordinal(), leg == "deposit", row.txn_id, row.account_no))
    number = lambda day: dt.date.fromisoformat(day).toordinal()
    got = Counter(
        (r.currency, r.amount, number(r.withdrawal_date), r.withdrawal_txn_id, r.from_account, number(r.deposit_date), r.deposit_txn_id, r.to_account)
        for r in cashflow.internal_transfers(spark, odd_dir, days).collect()
    )
    assert got == pairs_in_turn(legs, days)


def learned(totals):
    """The month after `totals`, by the number of months that missed by least so far."""
    def forecast(n, before):
        return median(totals[max(0, before - n) : before])

    missed = [mean([abs(forecast(n, k) - totals[k]) for k in range(1, len(totals))] or [0]) for n in MONTHS_USED]
    return min(zip(missed, (forecast(n, len(totals)) for n in MONTHS_USED), strict=True))[1]


def test_cash_flow_forecast_knows_only_earlier_months(spark, odd_dir):
    totals = defaultdict(lambda: defaultdict(int))
    for row in spark.read.parquet(f"{odd_dir}/bank_txn.parquet").collect():
        for leg in ("withdrawal", "deposit"):
            value, code, day = plainly.amount(row[f"{leg}_amt"]), plainly.code(row[f"{leg}_currency"]), plainly.day(row.txn_date)
            if value is not None and code and day:
                totals[code, leg][int(day[:4]) * 12 + int(day[5:7]) - 1] += value
    months = [m for series in totals.values() for m in series]
    want = {}
    for key, of in totals.items():
        series = [float(of[m]) for m in range(min(months), max(months) + 1)]
        judged = range(max(1, len(series) - 12), len(series))
        error = mean(abs(learned(series[:k]) - series[k]) for k in judged)
        after = max(months) + 1
        want[key] = f"{after // 12}-{after % 12 + 1:02}", learned(series), error, mean(abs(series[k - 1] - series[k]) for k in judged)
    rows = cashflow.cash_flow_forecast(spark, odd_dir).select("currency", "leg", "month", "expected", "error", "naive_error").collect()
    plainly.assert_rows(rows, want, 2)
    assert sum(r.error <= r.naive_error for r in rows) > len(rows) / 2


def test_forecasts_of_one_month_and_of_none(spark):
    schema = "place string, month date, total double"
    one = next_month(spark.createDataFrame([("a", dt.date(2021, 12, 1), 5.0)], schema), ("place",)).first()
    assert (one.month, one.expected, one.error, one.naive_error) == (dt.date(2022, 1, 1), 5.0, None, None)
    assert next_month(spark.createDataFrame([], schema), ("place",)).collect() == []
