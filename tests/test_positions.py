"""Realised gains and value at risk against queues and sorted lists in plain Python."""

import math
from collections import defaultdict, deque
from decimal import Decimal
from fractions import Fraction

import pytest

from fxledger.operators.lots import match_first_in_first_out
from fxledger.plans import positions, rates
from tests import plainly


def queue_gains(days, price):
    """day -> (withdrawn, uncovered, proceeds, cost) from (inflow, outflow) by day."""
    stock, out = deque(), {}
    for day in sorted(days):
        inflow, outflow = days[day]
        if inflow:
            stock.append([inflow, price[day]])
        if outflow:
            left, cost = outflow, 0.0
            while left and stock:
                used = min(left, stock[0][0])
                cost += float(used) / stock[0][1]
                left -= used
                stock[0][0] -= used
                if not stock[0][0]:
                    stock.popleft()
            out[day] = outflow, left, float(outflow - left) / price[day], cost
    return out


def test_gains_match_a_queue(spark, odd_dir):
    known = plainly.rates(spark, odd_dir)
    flows = defaultdict(lambda: defaultdict(lambda: [Fraction(), Fraction()]))
    for account, code, day, leg, amount in plainly.legs(spark, odd_dir, known):
        if amount > 0 and code != "SGD":
            flows[account, code][day][leg == "withdrawal"] += amount
    want = {}
    for (account, code), days in flows.items():
        for day, (withdrawn, uncovered, proceeds, cost) in queue_gains(days, {d: known[d, code] for d in days}).items():
            want[account, code, day] = withdrawn, uncovered, proceeds, cost, proceeds - cost
    assert want
    plainly.assert_rows(positions.realized_fx_gains(spark, odd_dir).collect(), want, 3)


def test_withdrawals_beyond_the_stock_are_never_covered_later(spark):
    flows = {"1": (0, 30), "2": (100, 40), "3": (0, 80), "4": (0, 5), "5": (20, 0), "6": (50, 60), "7": (0, 20)}
    price = {d: float(d) for d in flows}
    rows = [("P", d, Decimal(i), Decimal(o), price[d]) for d, (i, o) in flows.items()]
    daily = spark.createDataFrame(rows, "pool string, day string, inflow decimal(38,8), outflow decimal(38,8), price double")
    out = {r.day: (r.outflow, r.uncovered, r.cost) for r in match_first_in_first_out(daily, ("pool",), "day").collect()}
    expected = {d: (o, u, c) for d, (o, u, _, c) in queue_gains(flows, price).items()}
    assert out.keys() == expected.keys() and expected["1"][1] == 30 and expected["3"][1] == 20 and expected["4"][1] == 5
    assert all(out[d][:2] == expected[d][:2] and math.isclose(out[d][2], expected[d][2]) for d in out)


def test_matching_deals_and_sorts_its_rows_once_a_pass(spark, capsys):
    """A task's memory grows with each further sort and copy of the rows."""
    daily = spark.range(9).selectExpr("id % 2 pool", "cast(id as string) day", "cast(id as decimal(38,8)) inflow", "cast(1 as decimal(38,8)) outflow", "1D price")
    match_first_in_first_out(daily, ("pool",), "day").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count(" Sort [") == 2 and "unboundedfollowing" not in plan


@pytest.mark.parametrize("level", [99, 95.5, 0])
def test_value_at_risk_matches_sorted_outcomes(spark, odd_dir, level):
    known = plainly.rates(spark, odd_dir)
    filled = {(r.day, r.target_currency): r.rate_sgd for r in rates.fill_rate_gaps(spark, odd_dir).collect()}
    days, latest = sorted({d for d, _ in known}), max(d for d, _ in filled)
    held = defaultdict(lambda: defaultdict(Fraction))
    for account, code, _, leg, amount in plainly.legs(spark, odd_dir, known):
        held[account][code] += amount if leg == "deposit" else -amount
    moves = {
        c: [filled[before, c] / filled[after, c] - 1 if (before, c) in filled else 0.0 for before, after in zip(days, days[1:])]
        for c in {code for _, code in filled}
    }
    rank = math.ceil((len(days) - 1) * (100 - Fraction(str(level))) / 100)
    want = {}
    for account, codes in held.items():
        values = {c: float(v) / filled[latest, c] for c, v in codes.items()}
        outcomes = sorted(sum(v * moves[c][i] for c, v in values.items()) for i in range(len(days) - 1))
        want[account,] = sum(values.values()), -outcomes[rank - 1]
    plainly.assert_rows(positions.account_value_at_risk(spark, odd_dir, level).collect(), want, 1)
