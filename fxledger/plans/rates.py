"""Jobs over the rate store and the ingested daily rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.config import RATE_COLUMNS
from fxledger.functions.dates import utc_stamp
from fxledger.operators import forecast, rate_series
from fxledger.operators.joins import lookup_join
from fxledger.operators.replies import current_rates, latest_per_day, ok_replies
from fxledger.sources import rate_store
from fxledger.sources.catalog import publish_view, register_table
from fxledger.sources.tables import read_table, table_path

# Column declarations of a published rate store; run_date is its partition column.
RATE_STORE_DDL = (
    "target_currency STRING, rates_base_sgd DOUBLE, rates_base_usd DOUBLE, "
    "updated_at STRING, year STRING, month STRING, run_date STRING"
)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_rates(read_table(spark, tables_dir, "fx_responses"))


def read_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored rate row, repeats included, in stored order and types."""
    return rate_store.read_rate_store(spark, table_path(tables_dir, "stored_rates"))


def publish_store(spark: SparkSession, store_root: str, database: str = "fxledger", table_name: str = "rates") -> DataFrame:
    """Publish a per-day rate store folder as ``database.table_name``.  The folder is
    registered as an external table of its own (``<table_name>_files``), whose day
    column comes last; the published name is a view of it in stored column order."""
    files = f"{table_name}_files"
    register_table(spark, store_root, database, files, RATE_STORE_DDL, partitioned_by=("run_date",))
    return publish_view(spark, database, table_name, files, RATE_COLUMNS)


def duplicate_rate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day and currency keys stored more than once: rows, distinct stamps, distinct rates."""
    stored = read_store(spark, tables_dir)
    return (
        stored.groupBy("run_date", "target_currency")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("updated_at").alias("updates"),
            F.countDistinct("rates_base_sgd").alias("distinct_rates"),
        )
        .where(F.col("rows") > 1)
    )


def stored_vs_ingested_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For days and codes in both the store and the current ingested rates: the
    latest stored USD rate, the ingested one and their relative difference."""
    stored = read_store(spark, tables_dir).groupBy("run_date", "target_currency").agg(
        F.max_by("rates_base_usd", "updated_at").alias("stored_rate_usd")
    )
    ingested = _current(spark, tables_dir).select(
        F.col("run_date").alias("_d"), F.col("target_currency").alias("_c"), F.col("rates_base_usd").alias("ingested_rate_usd")
    )
    both = lookup_join(stored, ingested, [F.col("run_date") == F.col("_d"), F.col("target_currency") == F.col("_c")], "inner")
    rel = F.try_divide(F.abs(F.col("ingested_rate_usd") - F.col("stored_rate_usd")), F.abs(F.col("stored_rate_usd")))
    return both.select("run_date", "target_currency", "stored_rate_usd", "ingested_rate_usd", rel.alias("rel_diff"))


def stale_rate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days whose rates were written before the day's current usable reply
    arrived, so a refresh would replace them: ``run_date``, ``stored_at`` (the
    day's newest ``updated_at``), ``reply_at`` (the current reply's arrival, UTC,
    to the second like the stored stamps) and its ``request_id``.

    Both sides are reduced to one row per day with partial aggregation before
    they meet, so the join holds days, not rate rows or replies."""
    stored = read_table(spark, tables_dir, "stored_rates").groupBy("run_date").agg(F.max("updated_at").alias("stored_at"))
    replies = ok_replies(read_table(spark, tables_dir, "fx_responses"))
    current = latest_per_day(replies, ("request_id", "received_at")).select(
        "run_date", utc_stamp("received_at").alias("reply_at"), "request_id"
    )
    return (
        stored.join(current, "run_date")
        .where(F.col("reply_at") > F.col("stored_at"))
        .select("run_date", "stored_at", "reply_at", "request_id")
    )


def monthly_average_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean SGD-based rate per currency from the ingested daily rates."""
    return rate_series.monthly_averages(_current(spark, tables_dir))


def cross_rates(spark: SparkSession, tables_dir: str, from_code: str = "EUR", to_code: str = "INR") -> DataFrame:
    """Daily units of ``to_code`` per one ``from_code`` from the USD-based rates."""
    return rate_series.cross_rates(_current(spark, tables_dir), from_code, to_code)


def rate_history_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-currency daily series with the change from the previous available day."""
    return rate_series.with_previous(_current(spark, tables_dir))


def rate_spike_flags(spark: SparkSession, tables_dir: str, threshold_pct: float = 5.0) -> DataFrame:
    """Day-over-day moves beyond ``threshold_pct`` percent."""
    return rate_series.spikes(_current(spark, tables_dir), threshold_pct)


def fill_rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each currency's last known rate carried over days without rates."""
    return rate_series.fill_forward(_current(spark, tables_dir))


def rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily SGD-based rate per code from both sources: the current ingested reply
    where a day has one, else the store's latest non-NULL stored rate."""
    ingested = _current(spark, tables_dir).select("run_date", "target_currency", F.col("rates_base_sgd").alias("rate_sgd"))
    stored = (
        read_store(spark, tables_dir)
        .where(F.col("rates_base_sgd").isNotNull())
        .groupBy("run_date", "target_currency")
        .agg(F.max_by("rates_base_sgd", "updated_at").alias("rate_sgd"))
    )
    ingested_days = ingested.select(F.col("run_date").alias("_d")).distinct()
    older = lookup_join(stored, ingested_days, F.col("run_date") == F.col("_d"), "left_anti")
    return ingested.unionByName(older)


def rate_forecast_next_day(spark: SparkSession, tables_dir: str, window: int = 30) -> DataFrame:
    """Next-day SGD-based rate per currency from a log-linear fit over its last
    ``window`` observed days."""
    return forecast.next_day(rate_history(spark, tables_dir), window)


def rate_forecast_backtest(spark: SparkSession, tables_dir: str, window: int = 30) -> DataFrame:
    """Per currency: mean one-day-ahead error of the forecast and of the naive
    forecast (tomorrow equals today) over the held-out days of the history."""
    return forecast.backtest(rate_history(spark, tables_dir), window)
