"""What accounts gain, and may lose, on the currencies they hold.

Both jobs first add up legs per account, currency and day with partial aggregation, so
an account with a large share of all lines is combined inside each task, and look up
rates for those sums only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.config import BROADCAST_BYTE_LIMIT, PIVOT_CURRENCY
from fxledger.functions.amounts import amount_as_decimal
from fxledger.operators.conversion import attach_leg_rate, rate_lookup
from fxledger.operators.legs import statement_legs
from fxledger.operators.lots import match_first_in_first_out
from fxledger.operators.rate_series import fill_forward
from fxledger.operators.replies import current_rates
from fxledger.session import keep
from fxledger.sources.tables import read_table

#: Outcomes that one task holds at once.
OUTCOMES_HELD = 4_000_000


def _priced_flows(spark: SparkSession, tables_dir: str, rates: DataFrame, positive_only: bool) -> DataFrame:
    """Per account, currency (trimmed text) and value day: deposits, withdrawals (exact)
    and the day's units-per-SGD `rate`.  Days without a usable rate are left out."""
    legs = statement_legs(read_table(spark, tables_dir, "bank_txn"), keep=("account_no",))
    amount = amount_as_decimal("amount_text")
    legs = legs.select("account_no", F.trim("currency").alias("currency"), "value_date", "leg", amount.alias("amount")).where(
        F.col("value_date").isNotNull() & F.col("currency").isNotNull() & F.col("amount").isNotNull()
    )
    if positive_only:
        legs = legs.where("amount > 0")

    def total(leg: str):
        return F.coalesce(F.sum(F.when(F.col("leg") == leg, F.col("amount"))), F.lit(0)).cast("decimal(38,8)")

    daily = legs.groupBy("account_no", "currency", "value_date").agg(total("deposit").alias("deposits"), total("withdrawal").alias("withdrawals"))
    priced = attach_leg_rate(daily, rate_lookup(rates), "currency", "rate")
    return priced.where("rate != 0")


def realized_fx_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, foreign currency and day with withdrawals: what the withdrawn money
    was worth in SGD that day against the days it was deposited, first in, first out.

    `uncovered` is the part that no deposit up to that day accounts for; it has neither
    proceeds nor cost.  Legs without an SGD amount, and amounts of 0 or less, don't
    count."""
    rates = current_rates(read_table(spark, tables_dir, "fx_responses"))
    flows = _priced_flows(spark, tables_dir, rates, positive_only=True).where(F.col("currency") != PIVOT_CURRENCY)
    daily = flows.select(
        "account_no", "currency", "value_date", F.col("deposits").alias("inflow"), F.col("withdrawals").alias("outflow"), F.col("rate").alias("price")
    )
    matched = match_first_in_first_out(daily, ("account_no", "currency"), "value_date")
    proceeds = (F.col("outflow") - F.col("uncovered")).cast("double") / F.col("price")
    return matched.select(
        "account_no",
        "currency",
        "value_date",
        F.col("outflow").alias("withdrawn"),
        "uncovered",
        proceeds.alias("proceeds_sgd"),
        F.col("cost").alias("cost_sgd"),
        (proceeds - F.col("cost")).alias("gain_sgd"),
    )


def rate_moves(rates: DataFrame) -> DataFrame:
    """Per code, `moves`: for every day with rates but the first, by what share a value in
    that currency changed in the reporting currency since the day before with rates.
    A code keeps its last rate where a day lacks it, and has not moved before its
    second day.  Days are in order, the same for all codes."""
    days = rates.select("run_date").distinct()
    filled = fill_forward(rates).select(F.col("day").alias("run_date"), "target_currency", "rate_sgd").join(days, "run_date")
    before = F.lag("rate_sgd").over(Window.partitionBy("target_currency").orderBy("run_date"))
    moved = filled.select("run_date", "target_currency", "rate_sgd", F.coalesce(F.try_divide(before, F.col("rate_sgd")) - 1, F.lit(0.0)).alias("move"))
    return moved.groupBy("target_currency").agg(
        F.max_by("rate_sgd", "run_date").alias("latest_rate"), F.array_sort(F.collect_list(F.struct("run_date", "move")))["move"].alias("moves")
    )


def account_value_at_risk(spark: SparkSession, tables_dir: str, level: float = 99) -> DataFrame:
    """Per account: the SGD value of its positions at the latest rates, and the one-day
    loss on them that the rates' past daily moves would have exceeded in only
    100 - `level` percent of days.

    Each past day's moves are one scenario.  The moves are a matrix of codes and days,
    which doesn't grow with accounts or lines; tasks multiply their accounts' positions
    by it, so no outcome leaves a task."""
    rates = keep(current_rates(read_table(spark, tables_dir, "fx_responses")), "current-rates")
    flows = _priced_flows(spark, tables_dir, rates, positive_only=False)
    positions = flows.groupBy("account_no", "currency").agg(F.sum(F.col("deposits") - F.col("withdrawals")).cast("double").alias("position"))
    moves = keep(rate_moves(rates), "rate-moves")
    held = moves.agg(F.coalesce(F.sum(F.size("moves") + 1), F.lit(0))).first()[0] * 8
    if held > BROADCAST_BYTE_LIMIT:
        raise ValueError(f"{held} bytes of rate moves are too many to send to every task: choose fewer days or codes")
    codes = moves.select(F.trim("target_currency").alias("code"), "latest_rate", "moves").collect()
    days = max((len(c.moves) for c in codes), default=1) - 1
    matrix = np.zeros((len(codes), days))
    for row, code in zip(matrix, codes):  # a code that came later has fewer days, the last ones
        n = min(len(code.moves), days)
        row[days - n :] = code.moves[len(code.moves) - n :]
    number = {c.code: i for i, c in enumerate(codes)}
    latest = np.array([c.latest_rate for c in codes])
    rank = math.ceil(days * (100 - Fraction(str(level))) / 100)

    def outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, OUTCOMES_HELD // max(days, 1))
        for batch in batches:
            for part in (batch.slice(at, step) for at in range(0, len(batch), step)):
                values = np.zeros((len(part), len(codes)))
                for i, held in enumerate(part.column("positions").to_pylist()):
                    for p in held:
                        code = number[p["currency"]]
                        values[i, code] = p["position"] / latest[code]
                if 0 < rank <= days:
                    lost = pa.array(-np.partition(values @ matrix, rank - 1, axis=1)[:, rank - 1])
                else:
                    lost = pa.nulls(len(part), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("account_no"), pa.array(values.sum(axis=1)), lost], names=["account_no", "value_sgd", "var_sgd"])

    by_account = positions.groupBy("account_no").agg(F.collect_list(F.struct("currency", "position")).alias("positions"))
    return by_account.mapInArrow(outcomes, "account_no string, value_sgd double, var_sgd double")
