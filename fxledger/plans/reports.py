"""SGD reports over statement lines converted at the ingested daily rates.

Every report converts legs with true SGD arithmetic (amount / units-per-SGD) at
the value date's current reply, and aggregates with partial (map-side)
aggregation, so a hot account or day is combined inside each task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.functions.amounts import amount_as_double
from fxledger.operators.asof import resolve_prior_rates
from fxledger.operators.conversion import attach_leg_rate, rate_lookup
from fxledger.operators.joins import lookup_join
from fxledger.operators.legs import legs_in_sgd, statement_legs
from fxledger.operators.replies import current_rates
from fxledger.sources.tables import read_table


def converted_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement leg with its SGD amount at the ingested rate of its value date."""
    legs = statement_legs(read_table(spark, tables_dir, "bank_txn"))
    return legs_in_sgd(legs, current_rates(read_table(spark, tables_dir, "fx_responses")))


def _sum_or_zero(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def monthly_currency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value month, leg and currency (trimmed text): legs with an amount and
    the sum of their SGD amounts (NULL when none converts)."""
    legs = converted_legs(spark, tables_dir).where(F.col("amount_text").isNotNull())
    return legs.groupBy(
        F.substring("value_date", 1, 7).alias("month"), "leg", F.trim("currency").alias("currency")
    ).agg(F.count(F.lit(1)).alias("legs"), F.sum("amount_sgd").alias("amount_sgd"))


def account_monthly_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and value month: SGD withdrawals, SGD deposits, and legs with an
    amount that could not be converted."""
    legs = converted_legs(spark, tables_dir)
    is_w = F.col("leg") == F.lit("withdrawal")
    return legs.groupBy("account_no", F.substring("value_date", 1, 7).alias("month")).agg(
        _sum_or_zero(F.when(is_w, F.col("amount_sgd"))).alias("withdrawals_sgd"),
        _sum_or_zero(F.when(~is_w, F.col("amount_sgd"))).alias("deposits_sgd"),
        F.count(F.when(F.col("amount_text").isNotNull() & F.col("amount_sgd").isNull(), F.lit(1))).alias("unconverted"),
    )


def top_accounts_by_volume(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest SGD volume of both legs, ties broken by
    the smaller account number.  Spark keeps a running top-k per task instead of
    sorting all accounts."""
    volume = converted_legs(spark, tables_dir).groupBy("account_no").agg(F.sum("amount_sgd").alias("volume_sgd"))
    order = [F.col("volume_sgd").desc_nulls_last(), F.col("account_no").asc()]
    top = volume.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "account_no", "volume_sgd")


def daily_converted_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value date: lines, SGD withdrawals, SGD deposits and net flow."""
    legs = converted_legs(spark, tables_dir).where(F.col("value_date").isNotNull())
    is_w = F.col("leg") == F.lit("withdrawal")
    totals = legs.groupBy("value_date").agg(
        F.count(F.when(is_w, F.lit(1))).alias("txns"),
        _sum_or_zero(F.when(is_w, F.col("amount_sgd"))).alias("withdrawals_sgd"),
        _sum_or_zero(F.when(~is_w, F.col("amount_sgd"))).alias("deposits_sgd"),
    )
    return totals.withColumn("net_sgd", F.col("deposits_sgd") - F.col("withdrawals_sgd"))


def _daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, currency (trimmed text) and value day: deposits minus withdrawals
    in native units.  Legs without a day, an amount or a currency are left out."""
    legs = statement_legs(read_table(spark, tables_dir, "bank_txn"), keep=("account_no",))
    sign = F.when(F.col("leg") == F.lit("deposit"), F.lit(1.0)).otherwise(F.lit(-1.0))
    signed = legs.select(
        "account_no",
        "value_date",
        F.trim("currency").alias("currency"),
        (sign * amount_as_double("amount_text")).alias("signed"),
    ).where(
        F.col("value_date").isNotNull() & F.col("signed").isNotNull() & (F.col("currency") != F.lit(""))
    )
    return signed.groupBy("account_no", "currency", "value_date").agg(F.sum("signed").alias("net_native"))


def account_currency_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, currency (trimmed text) and value day: the day's net flow in
    that currency (deposits minus withdrawals, native units), the open position
    after it (running sum over the account's days in that currency), the day's
    units-per-SGD rate and the open position's SGD value at that rate (NULL
    without a usable rate).  Legs without a day, an amount or a currency are left
    out.

    Legs are summed per account, currency and day first, with map-side partial
    aggregation, so a hot account is combined inside each task before the shuffle
    and the running sum's window sorts at most one row per day for each account
    and currency.  The rate lookup then joins only those daily rows."""
    daily = _daily_flows(spark, tables_dir)
    rates = rate_lookup(current_rates(read_table(spark, tables_dir, "fx_responses")))
    daily = attach_leg_rate(daily, rates, "currency", "rate")
    running = Window.partitionBy("account_no", "currency").orderBy("value_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    open_native = F.sum("net_native").over(running)
    return daily.select(
        "account_no",
        "currency",
        "value_date",
        "net_native",
        open_native.alias("open_native"),
        "rate",
        F.try_divide(open_native, F.col("rate")).alias("exposure_sgd"),
    )


def position_revaluation(spark: SparkSession, tables_dir: str, lookback_days: int = 7) -> DataFrame:
    """Per account, currency and value day: the SGD gain or loss on the position
    carried in from the account's previous day in that currency, from the move of
    the rate between the two days.

    Each day is valued at the latest usable rate on or before it (``rate_date``), at
    most ``lookback_days`` back, so the move across days without rates is counted on
    the next day that has one.  The position does not change between flow days, so
    the revaluations of a priced series add up to its whole revaluation.  NULL on an
    account's first day in a currency and where either day has no rate in reach."""
    rates = current_rates(read_table(spark, tables_dir, "fx_responses")).where(F.col("rates_base_sgd") > 0)
    prior = resolve_prior_rates(rates.withColumn("target_currency", F.trim("target_currency")), lookback_days).select(
        F.col("value_date").alias("_v"), F.col("target_currency").alias("_c"), "rate_date", F.col("rates_base_sgd").alias("rate")
    )
    daily = _daily_flows(spark, tables_dir)
    priced = lookup_join(daily, prior, [F.col("value_date") == F.col("_v"), F.col("currency") == F.col("_c")], "left")
    by_day = Window.partitionBy("account_no", "currency").orderBy("value_date")
    carried = F.sum("net_native").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    previous = F.lag("rate").over(by_day)
    return priced.select(
        "account_no",
        "currency",
        "value_date",
        carried.alias("carried_native"),
        previous.alias("previous_rate"),
        "rate_date",
        "rate",
        (carried / F.col("rate") - carried / previous).alias("revaluation_sgd"),
    )
