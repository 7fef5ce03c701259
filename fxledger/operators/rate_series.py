"""Daily rate series per currency.

Inputs are current rates: one row per day and code (``run_date,
target_currency, rates_base_usd, rates_base_sgd``).  Series operations run as
window functions partitioned by currency; a partition holds one currency's
days, which the calendar bounds, whatever the statement volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_averages(rates: DataFrame) -> DataFrame:
    """Mean SGD-based rate and number of days per month and code."""
    return rates.groupBy(F.substring("run_date", 1, 7).alias("month"), "target_currency").agg(
        F.avg("rates_base_sgd").alias("avg_rate_sgd"), F.count(F.lit(1)).alias("days")
    )


def cross_rates(rates: DataFrame, from_code: str, to_code: str) -> DataFrame:
    """Per day holding both codes: units of ``to_code`` per one ``from_code``."""
    pair = rates.where(F.col("target_currency").isin(from_code, to_code))
    per_day = pair.groupBy("run_date").agg(
        F.max(F.when(F.col("target_currency") == F.lit(from_code), F.col("rates_base_usd"))).alias("_from"),
        F.max(F.when(F.col("target_currency") == F.lit(to_code), F.col("rates_base_usd"))).alias("_to"),
    )
    return per_day.where(F.col("_from").isNotNull() & F.col("_to").isNotNull()).select(
        "run_date", F.try_divide(F.col("_to"), F.col("_from")).alias("units_per_from")
    )


def with_previous(rates: DataFrame) -> DataFrame:
    """Each day's SGD-based rate with the code's previous available day and rate,
    and the percent change between them."""
    w = Window.partitionBy("target_currency").orderBy("run_date")
    prev_day = F.lag("run_date").over(w)
    prev_rate = F.lag("rates_base_sgd").over(w)
    pct = F.lit(100.0) * (F.try_divide(F.col("rate_sgd"), F.col("prev_rate_sgd")) - F.lit(1.0))
    return rates.select(
        "run_date",
        "target_currency",
        F.col("rates_base_sgd").alias("rate_sgd"),
        prev_day.alias("prev_run_date"),
        prev_rate.alias("prev_rate_sgd"),
    ).withColumn("pct_change", pct)


def spikes(rates: DataFrame, threshold_pct: float) -> DataFrame:
    """Day-over-day moves larger than ``threshold_pct`` percent."""
    return with_previous(rates).where(F.abs(F.col("pct_change")) > F.lit(threshold_pct)).select(
        "run_date", "target_currency", "prev_run_date", "pct_change"
    )


def fill_forward(rates: DataFrame) -> DataFrame:
    """A complete daily calendar per code: every day from the earliest to the latest
    day of ``rates`` on which the code has been seen carries the code's latest
    rate on or before it.  Each rate row expands over the days until the code's
    next rate day, so the work is one row per output row and no calendar is
    crossed with the code list."""
    day = F.try_to_date(F.col("run_date"), "yyyy-MM-dd")
    valid = rates.select("run_date", "target_currency", "rates_base_sgd", day.alias("_d")).where(F.col("_d").isNotNull())
    last_day = valid.agg(F.max("_d").alias("_last"))
    w = Window.partitionBy("target_currency").orderBy("_d")
    spans = valid.withColumn("_next", F.lead("_d").over(w)).join(F.broadcast(last_day), how="inner")
    until = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_last"))
    return spans.select(
        F.explode(F.sequence(F.col("_d"), until)).alias("_day"),
        "target_currency",
        F.col("run_date").alias("source_date"),
        F.col("rates_base_sgd").alias("rate_sgd"),
    ).select(F.date_format("_day", "yyyy-MM-dd").alias("day"), "target_currency", "source_date", "rate_sgd")
