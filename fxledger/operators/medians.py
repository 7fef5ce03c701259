"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.operators.chain import in_slices, with_running


def group_medians(rows: DataFrame, group: tuple[str, ...], value: str, times: str) -> DataFrame:
    """Per group, the `median` of `value`, each counted `times` times; the mean of the
    middle two where their number is even.

    Equal values are added up first.  The distinct ones are sorted over all tasks, and
    running counts tell which of them lie in the middle, so no task holds a group."""
    counted = rows.groupBy(*group, value).agg(F.sum(times).alias("_n"))
    upto = with_running(in_slices(counted, group, (value,)), group, (value,), "_n", "_upto")
    sizes = upto.groupBy(*group).agg(F.sum("_n").alias("_all"))

    def ranked(rank: str):
        return F.max(F.when((F.col("_upto") >= F.expr(rank)) & (F.col("_upto") - F.col("_n") < F.expr(rank)), F.col(value)))

    middle = (ranked("(_all + 1) div 2") + ranked("_all div 2 + 1")) / 2
    return upto.join(sizes, list(group)).groupBy(*group).agg(middle.alias("median"))
