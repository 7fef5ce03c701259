"""Fetching rates from the provider, and re-requesting failed days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.config import DEFAULT_URL_TEMPLATE
from fxledger.functions.replies import route
from fxledger.operators.requests import backfill_days
from fxledger.session import run_folder
from fxledger.sources.provider import REPLY_SCHEMA, Transport, fetch_and_store
from fxledger.sources.tables import read_table


def fetch_backfill(
    spark: SparkSession,
    tables_dir: str,
    transport: Transport,
    output: str | None = None,
    template: str = DEFAULT_URL_TEMPLATE,
    parallelism: int = 8,
) -> DataFrame:
    """Fetch every day of the clean backfill list once and store the raw replies."""
    days = backfill_days(read_table(spark, tables_dir, "fetch_requests"))
    return fetch_and_store(days, transport, output or run_folder(spark, "raw-replies"), template, parallelism)


def retry_days(
    spark: SparkSession,
    days: DataFrame,
    transport: Transport,
    root: str,
    max_attempts: int = 3,
    template: str = DEFAULT_URL_TEMPLATE,
    parallelism: int = 8,
) -> DataFrame:
    """Request ``days`` again, then again only those still not usable, until every
    day succeeds or ``max_attempts`` is reached.  Each attempt's replies are
    written to ``root/attempt=<n>`` and read back, which cuts the lineage so the
    loop never re-plans earlier attempts.  Returns one row per day: the number of
    attempts made and the last reply with its route."""
    pending = days.select("run_date").distinct()
    for attempt in range(1, max_attempts + 1):
        got = fetch_and_store(pending, transport, f"{root}/attempt={attempt}", template, parallelism, attempt)
        pending = got.where(route("http_status", "body") != F.lit("ok")).select("run_date")
        if pending.limit(1).count() == 0:
            break
    log = spark.read.schema(REPLY_SCHEMA).parquet(root)
    routed = log.withColumn("route", route("http_status", "body"))
    last = routed.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("http_status", "route", "received_at", "body"), F.col("attempt")).alias("_last"),
    )
    return last.select(
        "run_date",
        "attempts",
        F.col("_last.route").alias("route"),
        (F.col("_last.route") == F.lit("ok")).alias("succeeded"),
        F.col("_last.http_status").alias("http_status"),
        F.col("_last.received_at").alias("received_at"),
        F.col("_last.body").alias("body"),
    )
