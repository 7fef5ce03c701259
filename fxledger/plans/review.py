"""Transactions that somebody should look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators.medians import group_medians
from fxledger.plans.reports import converted_legs
from fxledger.session import keep

#: Makes the median distance from the median comparable to a standard deviation.
NORMAL_SPREAD = 0.6745


def unusual_transactions(spark: SparkSession, tables_dir: str, limit: float = 3.5) -> DataFrame:
    """Withdrawals and deposits far above what their account usually moves on that side,
    such as frauds and typing errors.

    Amounts are compared by their logarithms, in SGD.  `score` is the distance from the
    account's median in units of the usual distance; `usual_sgd` is the median amount.
    Medians aren't moved by the very amounts that are looked for."""
    legs = converted_legs(spark, tables_dir).where(F.col("amount_sgd") > 0)
    legs = keep(legs.select("txn_id", "account_no", "value_date", "leg", "amount_sgd", F.log("amount_sgd").alias("size")), "sized-legs")
    side = ("account_no", "leg")
    sizes = keep(legs.groupBy(*side, "size").agg(F.count(F.lit(1)).alias("times")), "sizes")
    centres = keep(group_medians(sizes, side, "size", "times").withColumnRenamed("median", "centre"), "centres")
    distances = sizes.join(centres, list(side)).withColumn("distance", F.abs(F.col("size") - F.col("centre")))
    spreads = group_medians(distances, side, "distance", "times").withColumnRenamed("median", "spread")
    usual = centres.join(spreads.where("spread > 0"), list(side))
    score = F.lit(NORMAL_SPREAD) * (F.col("size") - F.col("centre")) / F.col("spread")
    scored = legs.join(usual, list(side)).withColumn("score", score).where(F.col("score") > limit)
    return scored.select("txn_id", "account_no", "value_date", "leg", "amount_sgd", F.exp("centre").alias("usual_sgd"), "score")
