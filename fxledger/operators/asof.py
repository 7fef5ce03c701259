"""Latest rate on or before a day, within a lookback window.

Instead of searching backwards from every statement line, the rate side is
resolved once: each rate stands for the days from its own until the code's next
rate, at most ``lookback`` days on.  The result has one row per value day and
code -- its size follows the calendar and the code list, not the statement -- and
statement legs then find their rate with one equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resolve_prior_rates(rates: DataFrame, lookback_days: int) -> DataFrame:
    """``value_date, target_currency, rate_date, rates_base_sgd`` where ``rate_date``
    is the latest ``run_date`` with ``rate_date <= value_date <= rate_date + lookback``
    holding the code.  ``rates`` has one row per day and code."""
    day = F.try_to_date(F.col("run_date"), "yyyy-MM-dd")
    by_code = Window.partitionBy("target_currency").orderBy("_d", "run_date")
    spans = (
        rates.select("run_date", "target_currency", "rates_base_sgd", day.alias("_d"))
        .where(F.col("_d").isNotNull())
        .withColumn("_until", F.least(F.date_add("_d", lookback_days), F.date_sub(F.lead("_d").over(by_code), 1)))
        .where(F.col("_until") >= F.col("_d"))
    )
    return spans.select(
        F.explode(F.sequence("_d", "_until")).alias("_v"), "target_currency", F.col("run_date").alias("rate_date"), "rates_base_sgd"
    ).select(F.date_format("_v", "yyyy-MM-dd").alias("value_date"), "target_currency", "rate_date", "rates_base_sgd")
