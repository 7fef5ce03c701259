"""Following chains of rows of any length: the row before, running totals, last values.

A window over a chain sorts the whole chain in one task, which an account with a tenth
of all lines doesn't allow.  `in_slices` sorts the rows over all tasks, so a long chain
lies in several slices.  What the other functions look for is found by a window within
the slice, or else carried over from the chain's slices before it, of which only one
summary row each is compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.session import keep

SLICE = "_slice"


def in_slices(rows: DataFrame, chain: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """The rows with the number of their slice.  `order` tells all rows of a chain apart.
    Written once, so that every later step sees the same slices; rows may be left out
    afterwards."""
    return keep(rows.repartitionByRange(*chain, *order).withColumn(SLICE, F.spark_partition_id()), "slices")


def _carried(rows: DataFrame, chain: tuple[str, ...], summary: Column, combined: Callable[[Column], Column]) -> DataFrame:
    """The rows with `_carried`: the summaries of the chain's earlier slices, combined."""
    earlier = Window.partitionBy(*chain).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    summaries = rows.groupBy(*chain, SLICE).agg(summary.alias("_summary"))
    return rows.join(summaries.select(*chain, SLICE, combined(F.col("_summary")).over(earlier).alias("_carried")), [*chain, SLICE], "left")


def with_previous(rows: DataFrame, chain: tuple[str, ...], order: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """Rows in slices with `previous`, a struct of `columns` of the row before, NULL for
    the first row of each chain."""
    found = _carried(rows, chain, F.max_by(F.struct(*columns), F.struct(*order)), F.last)
    within = F.lag(F.struct(*columns)).over(Window.partitionBy(*chain, SLICE).orderBy(*order))
    return found.select(*rows.columns, F.coalesce(within, "_carried").alias("previous"))


def with_running(rows: DataFrame, chain: tuple[str, ...], order: tuple[str, ...], column: str, name: str) -> DataFrame:
    """Rows in slices with the sum of `column` over the chain up to and with each row."""
    found = _carried(rows, chain, F.sum(column), F.sum)
    so_far = Window.partitionBy(*chain, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(column).over(so_far) + F.coalesce("_carried", F.lit(0))
    return found.select(*rows.columns, total.cast(rows.schema[column].dataType).alias(name))


def with_last(rows: DataFrame, chain: tuple[str, ...], order: tuple[str, ...], column: str, name: str) -> DataFrame:
    """Rows in slices with the chain's last value of `column` that is not NULL, up to and
    with each row."""
    newest = F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order)))
    found = _carried(rows, chain, newest, lambda c: F.last(c, ignorenulls=True))
    so_far = Window.partitionBy(*chain, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return found.select(*rows.columns, F.coalesce(F.last(column, ignorenulls=True).over(so_far), "_carried").alias(name))


def filled_months(rows: DataFrame, chain: tuple[str, ...], month: str, until: str) -> DataFrame:
    """One row per chain and month (a first day, DATE) from `rows`, which has at most one,
    repeated for the months up to the chain's next row, or up to `until` (yyyy-MM-dd)."""
    following = F.lead(month).over(Window.partitionBy(*chain).orderBy(month))
    last = F.coalesce(F.add_months(following, -1), F.lit(until).cast("date"))
    spans = rows.withColumn("_last", last).where(F.col("_last") >= F.col(month))
    return spans.withColumn(month, F.explode(F.sequence(month, "_last", F.expr("interval 1 month")))).drop("_last")
