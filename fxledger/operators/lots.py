"""First-in, first-out matching of what went out with what had come in.

Instead of keeping a queue of lots, both sides are laid along one line: the running
total of a pool's inflows.  Each inflow covers a stretch of that line, and so does the
covered part of each outflow, in order.  Where stretches overlap, that outflow used that
inflow.  All of it is window functions over sums per pool and day, so a pool with
millions of entries needs one row a day here.  The rows are dealt by pool once and sorted
twice, by day and along the line, whatever the number of entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_first_in_first_out(daily: DataFrame, pool: tuple[str, ...], day: str) -> DataFrame:
    """How each day's outflow of a pool is covered by earlier and same-day inflows.

    `daily` has one row per pool and day with `inflow` and `outflow` (exact, 0 or more)
    and `price`, units per one of the reporting currency.  What is in stock is used
    oldest first; an outflow beyond the stock stays uncovered for good.  Returns, for
    days with an outflow: the pool's columns, the day, `outflow`, `uncovered`, `price`
    and `cost`, the covered amount at the prices of the inflows that it used."""
    so_far = Window.partitionBy(*pool).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(column: str):
        # Two digits short of the widest decimal, so that differences keep all eight places.
        return F.sum(column).over(so_far).cast("decimal(36,8)")

    totals = daily.select(*pool, day, "inflow", "outflow", "price", total("inflow").alias("in_total"), total("outflow").alias("out_total"))
    # By how much outflows have ever run ahead of inflows: all that was never covered.
    ahead = F.greatest(F.max(F.col("out_total") - F.col("in_total")).over(so_far), F.lit(0))
    totals = totals.withColumn("short_total", ahead.cast("decimal(36,8)"))
    before = F.coalesce(F.lag("short_total").over(Window.partitionBy(*pool).orderBy(day)), F.lit(0))
    totals = totals.withColumn("uncovered", (F.col("short_total") - before).cast("decimal(38,8)"))
    side = F.explode(F.array_compact(F.array(F.when(F.col("inflow") > 0, F.lit("in")), F.when(F.col("outflow") > 0, F.lit("out")))))
    stretches = totals.withColumn("side", side)
    is_in, is_out = F.col("side") == "in", F.col("side") == "out"
    covered_total = (F.col("out_total") - F.col("short_total")).cast("decimal(36,8)")
    stretches = stretches.withColumn("end", F.when(is_in, F.col("in_total")).otherwise(covered_total))
    # From the line's end to its start, what a stretch belongs to has always been seen before.
    back = Window.partitionBy(*pool).orderBy(F.desc("end"), F.desc("side"), F.desc(day))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = F.struct(day, F.col("outflow").cast("decimal(38,8)").alias("outflow"), "uncovered", "price")
    used = stretches.select(
        *pool,
        (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("amount"),
        F.last(F.when(is_in, F.col("price")), ignorenulls=True).over(seen).alias("in_price"),
        F.last(F.when(is_out, out), ignorenulls=True).over(seen).alias("out"),
    ).where(F.col("out").isNotNull())
    cost = F.sum(F.when(F.col("amount") > 0, F.col("amount").cast("double") / F.col("in_price")))
    return used.select(*pool, "out.*", "amount", "in_price").groupBy(*pool, day, "outflow", "uncovered", "price").agg(F.coalesce(cost, F.lit(0.0)).alias("cost"))
