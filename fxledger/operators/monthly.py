"""Forecasts of monthly totals.

A month is forecast as the median of the latest months, which one large payment doesn't
move.  How many of them helps depends on the series: few where totals drift, many where
they only scatter.  Each forecast uses the number that would have missed by least in the
months before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.session import keep

#: Numbers of latest months to choose from; the first repeats the month before.
MONTHS_USED = (1, 3, 6, 12, 24, 60)
#: Latest months whose forecasts are judged.
JUDGED_MONTHS = 12


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def next_month(totals: DataFrame, series: tuple[str, ...]) -> DataFrame:
    """The month after the latest one, for each series of `totals` (its columns, month
    as its first day, total as a double; one row for each month with any).

    Months without a row have a total of 0, from the first to the latest month of all
    series.  Returns expected; error and naive_error, the mean absolute errors over the
    latest twelve months (NULL where there is only one month), each forecast knowing
    the months before it alone."""
    totals = keep(totals, "monthly-totals")
    first, last = totals.agg(F.min("month"), F.max("month")).first()
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month")))
    every = totals.select(*series).distinct().select(*series, calendar.alias("month"))
    filled = every.join(totals, [*series, "month"], "left").withColumn("total", F.coalesce("total", F.lit(0.0)))
    order = Window.partitionBy(*series).orderBy("month")
    medians = [_median(F.collect_list("total").over(order.rowsBetween(1 - n, 0))) for n in MONTHS_USED]
    forecast = filled.withColumn("medians", F.array(*medians)).withColumn("earlier", F.lag("medians").over(order))
    missed = [F.abs(F.col("earlier")[k] - F.col("total")) for k in range(len(MONTHS_USED))]
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    ranked = F.array(*(F.struct(F.avg(m).over(so_far).alias("missed"), F.col("medians")[k].alias("median")) for k, m in enumerate(missed)))
    learned = forecast.withColumn("expected", F.array_min(ranked)["median"])
    judged = learned.withColumn("error", F.abs(F.lag("expected").over(order) - F.col("total"))).withColumn("naive_error", missed[0])
    since = F.add_months(F.lit(last).cast("date"), 1 - JUDGED_MONTHS)
    recent = [F.avg(F.when(F.col("month") >= since, F.col(c))).alias(c) for c in ("error", "naive_error")]
    return judged.groupBy(*series).agg(
        F.add_months(F.max("month"), 1).alias("month"), F.max_by("expected", "month").alias("expected"), *recent
    )
