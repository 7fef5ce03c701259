"""Next-day rate forecasts from the daily rate history.

Daily rates move almost at random, so a forecast starts from the last rate and adds
only as much of the recent drift as has helped before.  The drift is the slope of a
least-squares line through the log of the SGD-based rate over the last ``window``
observed days.  Each currency learns its weight from its own past one-day errors; a
weight of 0, the naive forecast (tomorrow equals today), wins unless another is
clearly better.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Shares of the drift to choose from; the first is the naive forecast.
DRIFT_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
# A weight above 0 must lower the past error by at least this share.
LEAST_GAIN = 0.01
# A backtest learns weights on this share of a currency's days and judges the rest.
LEARNED_SHARE = 0.6


def fitted_history(history: DataFrame, window: int) -> DataFrame:
    """Per code and day: the rate, the day number ``x``, and the ``slope`` of log rate
    against day number over the ``n`` (at most ``window``) days ending on that day."""
    day = F.try_to_date(F.col("run_date"), "yyyy-MM-dd")
    valid = history.select(
        "run_date", "target_currency", "rate_sgd", F.unix_date(day).cast("double").alias("x")
    ).where(F.col("x").isNotNull() & (F.col("rate_sgd") > 0))
    w = Window.partitionBy("target_currency").orderBy("x").rowsBetween(-(window - 1), 0)
    slope = F.regr_slope(F.log("rate_sgd"), F.col("x")).over(w)
    return valid.select("*", F.count(F.lit(1)).over(w).alias("n"), F.coalesce(slope, F.lit(0.0)).alias("slope"))


def one_day_errors(fitted: DataFrame, window: int) -> DataFrame:
    """For every day that follows a full window: ``errors``, the absolute error of the
    forecast made on the code's previous day under each of ``DRIFT_WEIGHTS``."""
    w = Window.partitionBy("target_currency").orderBy("x")
    steps = fitted.select(
        "target_currency",
        "x",
        "rate_sgd",
        F.lag("rate_sgd").over(w).alias("last_rate"),
        F.lag("n").over(w).alias("last_n"),
        (F.lag("slope").over(w) * (F.col("x") - F.lag("x").over(w))).alias("drift"),
    ).where(F.col("last_n") == window)
    errors = [F.abs(F.col("last_rate") * F.exp(F.col("drift") * k) - F.col("rate_sgd")) for k in DRIFT_WEIGHTS]
    return steps.select("target_currency", "x", F.array(*errors).alias("errors"))


def learned_weights(steps: DataFrame) -> DataFrame:
    """Per code: ``choice``, the place in ``DRIFT_WEIGHTS`` (from 0) with the smallest
    mean error."""
    means = [F.avg(F.col("errors")[k]) / (1 - LEAST_GAIN if k else 1) for k in range(len(DRIFT_WEIGHTS))]
    ranked = F.array(*[F.struct(mean.alias("error"), F.lit(k).alias("choice")) for k, mean in enumerate(means)])
    return steps.groupBy("target_currency").agg(F.array_min(ranked)["choice"].alias("choice"))


def next_day(history: DataFrame, window: int = 30) -> DataFrame:
    """One forecast per currency for the day after its last observation.  A currency
    without a full window of days keeps its last rate."""
    fitted = fitted_history(history, window)
    last = fitted.groupBy("target_currency").agg(F.max_by(F.struct("run_date", "rate_sgd", "slope", "n"), F.col("x")).alias("l"))
    weights = learned_weights(one_day_errors(fitted, window))
    weight = F.array(*[F.lit(k) for k in DRIFT_WEIGHTS])[F.coalesce("choice", F.lit(0))]
    return last.join(weights, "target_currency", "left").select(
        "target_currency",
        F.col("l.run_date").alias("last_run_date"),
        F.col("l.rate_sgd").alias("last_rate_sgd"),
        F.date_format(F.date_add(F.col("l.run_date").cast("date"), 1), "yyyy-MM-dd").alias("forecast_date"),
        (F.col("l.rate_sgd") * F.exp(weight * F.col("l.slope"))).alias("forecast_rate_sgd"),
        F.col("l.n").cast("int").alias("days_used"),
    )


def backtest(history: DataFrame, window: int = 30) -> DataFrame:
    """Per currency: mean absolute one-day-ahead error of the forecast and of the naive
    forecast over its later days, with the weight learned on the earlier ones."""
    order = Window.partitionBy("target_currency").orderBy("x")
    steps = one_day_errors(fitted_history(history, window), window).withColumn("_at", F.percent_rank().over(order))
    weights = learned_weights(steps.where(F.col("_at") < LEARNED_SHARE))
    later = steps.where(F.col("_at") >= LEARNED_SHARE).join(weights, "target_currency")
    return later.groupBy("target_currency").agg(
        F.avg(F.col("errors")[F.col("choice")]).alias("model_mae"),
        F.avg(F.col("errors")[0]).alias("naive_mae"),
        F.count(F.lit(1)).alias("days"),
    )
