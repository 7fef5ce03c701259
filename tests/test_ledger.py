"""Ledger jobs against a walk along each account's lines."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from fxledger.plans import ledger
from fxledger.schemas import FX_RESPONSES, LEDGER_LINES
from tests import plainly


def accounts(spark, tables_dir):
    """Per account, its lines in order as (id, currency, day, withdrawal, deposit, balance)."""
    lines = defaultdict(list)
    for r in spark.read.parquet(f"{tables_dir}/ledger_lines.parquet").collect():
        amounts = (plainly.ledger_amount(t, Decimal(0)) for t in (r.withdrawal_amt, r.deposit_amt))
        lines[r.account_no].append((r.line_id, r.currency, r.posted_on, *amounts, plainly.ledger_amount(r.balance_amt)))
    return {a: sorted(v, key=lambda r: (r[2], r[0])) for a, v in lines.items()}


@pytest.fixture(params=["odd", "built"])
def tables(request, spark, odd_dir, scratch):
    """The odd tables, and a made-up ledger: a hot account over many slices, and edge rows."""
    if request.param == "odd":
        return odd_dir
    start = dt.date(2020, 1, 1)
    rows = [(i, "hot", "USD", start + dt.timedelta(i // 9), None, "1.00", f"{i + 1}.00") for i in range(3000)]
    rows[1500] = (*rows[1500][:6], "n/a")
    rows += [
        (9001, "edge", "SGD", start, "x", None, "n/a"),
        (9002, "edge", "SGD", start, None, "5", " 1,005 "),
        (9003, "edge", "SGD", start, None, "5", "1005.00"),
        (9004, "edge", "SGD", start, None, "0.5", "n/a"),
        (9005, "edge", "SGD", start + dt.timedelta(70), "-2.25", None, "n/a"),
        (9006, "edge", "SGD", start + dt.timedelta(70), "1", "1", "900.10"),
        (9007, "one", "EUR", start, None, None, "12.3.4"),
    ]
    spark.createDataFrame(rows, LEDGER_LINES).repartition(5).write.parquet(f"{scratch}/ledger_lines.parquet")
    replies = [(1, "2020-02-03", dt.datetime(2020, 2, 4), 200, '{"rates": {"USD": 1, "SGD": 1.25}}', None)]
    spark.createDataFrame(replies, FX_RESPONSES).write.parquet(f"{scratch}/fx_responses.parquet")
    return scratch


def test_reconciliation_matches_a_walk_along_the_lines(spark, tables):
    want = {}
    for account, lines in accounts(spark, tables).items():
        breaks, doubled, unchecked, before = [], 0, 0, None
        for line_id, _, *values in lines:
            _, withdrawal, deposit, balance = values
            if None in values or before and before[3] is None:
                unchecked += 1
            elif before and (gap := balance - before[3] - deposit + withdrawal):
                breaks.append((line_id, gap))
                doubled += values == before
            before = values
        agrees = False if breaks else None if unchecked else True
        difference = sum((g for _, g in breaks), Decimal(0))
        want[account,] = len(lines), len(breaks), doubled, difference, breaks[0][0] if breaks else None, unchecked, agrees
    plainly.assert_rows(ledger.balance_reconciliation(spark, tables).collect(), want, 1)


def test_repaired_ledger_matches_a_walk_along_the_lines(spark, tables):
    want = {}
    for account, lines in accounts(spark, tables).items():
        before, held, first = None, None, True
        for line_id, currency, *values in lines:
            posted_on, withdrawal, deposit, balance = values
            doubled = None not in values and values == before and deposit != withdrawal
            before = values
            if doubled:
                continue
            withdrawal, deposit = withdrawal or Decimal(0), deposit or Decimal(0)
            if balance is None and held is not None:
                balance = held + deposit - withdrawal
            missing = Decimal(0) if first or None in (balance, held) else balance - deposit + withdrawal - held
            want[line_id,] = account, currency, posted_on, withdrawal, deposit, balance, missing
            held, first = balance, False
    plainly.assert_rows(ledger.repair_ledger(spark, tables).collect(), want, 1)


def test_month_ends_match_a_walk_along_the_months(spark, tables):
    known, lines = plainly.rates(spark, tables), accounts(spark, tables)
    latest = max(v[-1][2] for v in lines.values())
    want = {}
    for account, own in lines.items():
        month = own[0][2].replace(day=1)
        while month <= latest:
            following = (month + dt.timedelta(32)).replace(day=1)
            readable = [r for r in own if r[2] < following and r[5] is not None]
            currency, balance = (readable[-1][1], readable[-1][5]) if readable else (None, None)
            rate_day = max((d for d, c in known if c == currency and d < following.isoformat()), default=None)
            in_sgd = float(balance) / known[rate_day, currency] if rate_day else None
            want[account, month.isoformat()[:7]] = currency, balance, rate_day, in_sgd
            month = following
    plainly.assert_rows(ledger.month_end_balances_sgd(spark, tables).collect(), want, 2)
