"""Attaching day rates to statement legs and converting amounts.

Each leg looks up the rate table on ``run_date = value_date`` and the currency
trimmed of ASCII spaces (case-sensitive; NULL never matches).  Every matching
rate row gives one output row, so duplicate rate keys multiply lines, leg by
leg; no match gives a NULL rate.

Two arithmetic modes:

``compat``     the historical job: ``float(rate) * float(amount)`` in 32-bit
               floats, where the rate is units of the currency per one SGD.
               Multiplying by that rate does **not** give SGD amounts; the mode
               exists so that its published numbers can be reproduced.
``corrected``  true SGD values: ``amount / rate`` in double precision, NULL
               when the rate is NULL or zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.amounts import amount_as_double, amount_as_float
from fxledger.operators.joins import lookup_join, settle

COMPAT = "compat"
CORRECTED = "corrected"

# (currency column, rate column, amount column, converted column) per leg.
LEG_COLUMNS = (
    ("withdrawal_currency", "withdrawal_sgd", "withdrawal_amt", "withdrawal_sgd_amt"),
    ("deposit_currency", "deposit_sgd", "deposit_amt", "deposit_sgd_amt"),
)


def rate_lookup(rates: DataFrame, rate_column: str = "rates_base_sgd") -> DataFrame:
    """The three columns a leg lookup needs, keyed for the join."""
    return rates.select(
        F.col("run_date").alias("_rate_day"),
        F.trim(F.col("target_currency")).alias("_rate_ccy"),
        F.col(rate_column).alias("_rate"),
    )


def attach_leg_rate(
    clean: DataFrame,
    lookup: DataFrame,
    currency: str,
    out: str,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join one leg's rate as column ``out``; see the module docstring."""
    keyed = clean.withColumn("_leg_ccy", F.trim(F.col(currency)))
    cond = [F.col("value_date") == F.col("_rate_day"), F.col("_leg_ccy") == F.col("_rate_ccy")]
    joined = lookup_join(keyed, lookup, cond, "left", broadcast=broadcast)
    return joined.select(*clean.columns, F.col("_rate").alias(out))


def attach_rates(
    clean: DataFrame,
    rates: DataFrame,
    legs: tuple[tuple[str, str], ...] = tuple((c, r) for c, r, _, _ in LEG_COLUMNS),
    broadcast: bool | None = None,
) -> DataFrame:
    """Attach each leg's rate in turn (withdrawal first).  The lookup is computed
    once; both legs read the same written rows, so Spark reuses its broadcast."""
    lookup = rate_lookup(rates)
    if broadcast is None:
        lookup, broadcast = settle(lookup)
    out = clean
    for currency, rate_col in legs:
        out = attach_leg_rate(out, lookup, currency, rate_col, broadcast)
    return out


def converted_amounts(with_rates: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Append ``deposit_sgd_amt`` then ``withdrawal_sgd_amt``."""
    if mode not in (COMPAT, CORRECTED):
        raise ValueError(f"unknown conversion mode {mode!r}")

    def amount(rate_col: str, amt_col: str):
        if mode == COMPAT:
            return F.col(rate_col).cast("float") * amount_as_float(amt_col)
        return F.try_divide(amount_as_double(amt_col), F.col(rate_col))

    return with_rates.select(
        "*",
        amount("deposit_sgd", "deposit_amt").alias("deposit_sgd_amt"),
        amount("withdrawal_sgd", "withdrawal_amt").alias("withdrawal_sgd_amt"),
    )


def convert(clean: DataFrame, rates: DataFrame, mode: str = COMPAT, broadcast: bool | None = None) -> DataFrame:
    """Attach both legs' rates and convert their amounts."""
    return converted_amounts(attach_rates(clean, rates, broadcast=broadcast), mode)
