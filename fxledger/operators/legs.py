"""Statement legs as rows, converted to SGD at the day's rate.

A statement line has a withdrawal leg and a deposit leg.  Reports that treat
both alike turn each line into two leg rows (a projection, no shuffle), look
the rate up once per leg row with a single broadcast join, and aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.amounts import amount_as_double
from fxledger.functions.dates import statement_day
from fxledger.operators.conversion import rate_lookup
from fxledger.operators.joins import lookup_join


def statement_legs(statement: DataFrame, keep: tuple[str, ...] = ("txn_id", "account_no")) -> DataFrame:
    """One row per line and leg: ``keep`` columns, ``value_date`` (ISO day or NULL),
    ``leg``, ``amount_text`` and ``currency`` (raw text)."""
    legs = F.array(
        *[
            F.struct(F.lit(leg).alias("leg"), F.col(amt).alias("amount_text"), F.col(ccy).alias("currency"))
            for leg, amt, ccy in (
                ("withdrawal", "withdrawal_amt", "withdrawal_currency"),
                ("deposit", "deposit_amt", "deposit_currency"),
            )
        ]
    )
    return statement.select(*keep, statement_day("value_date").alias("value_date"), F.inline(legs))


def legs_in_sgd(legs: DataFrame, rates: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Add ``rate`` (units per SGD on the leg's day, matched on the currency trimmed
    of ASCII spaces, case-sensitive) and ``amount_sgd`` (amount / rate in double
    precision; NULL without a rate).  ``rates`` must hold one row per day and code
    for the result to keep one row per leg."""
    keyed = legs.withColumn("_leg_ccy", F.trim("currency"))
    cond = [F.col("value_date") == F.col("_rate_day"), F.col("_leg_ccy") == F.col("_rate_ccy")]
    joined = lookup_join(keyed, rate_lookup(rates), cond, "left", broadcast=broadcast)
    return joined.select(
        *legs.columns,
        F.col("_rate").alias("rate"),
        F.try_divide(amount_as_double("amount_text"), F.col("_rate")).alias("amount_sgd"),
    )
