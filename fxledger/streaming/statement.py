"""Continuous statement processing: conversion and de-duplication of landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.functions.rows import row_digest
from fxledger.operators.conversion import COMPAT
from fxledger.operators.joins import settle
from fxledger.operators.replies import current_rates
from fxledger.plans.convert import convert_statement
from fxledger.schemas import BANK_TXN, CONVERTED
from fxledger.session import run_folder
from fxledger.sources.rate_store import read_rate_store, replace_days
from fxledger.sources.tables import read_table
from fxledger.streaming.sources import read_stream, run_available, table_glob


def convert_stream(
    spark: SparkSession,
    source: str,
    rates: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Convert statement lines as their files land, in ``compat`` arithmetic, against
    a static rate table.  The file sink and the checkpoint give each landed line
    exactly once in ``output``, across stops and restarts."""
    lines = read_stream(spark, source, "bank_txn", max_files_per_trigger)
    rates, broadcast = settle(rates)
    converted = convert_statement(lines, rates, COMPAT, broadcast=broadcast)
    run_available(
        converted.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    )
    return spark.read.schema(CONVERTED).parquet(output)


def stream_convert_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-convert the statement table at the current ingested rates.  The rates
    are written to a rate store first, so each micro-batch joins files instead of
    re-deriving rates from the replies."""
    root = run_folder(spark, "stream-convert")
    replace_days(current_rates(read_table(spark, tables_dir, "fx_responses")), f"{root}/rates")
    rates = read_rate_store(spark, f"{root}/rates")
    return convert_stream(spark, table_glob(tables_dir, "bank_txn"), rates, f"{root}/out", f"{root}/checkpoint")


def dedupe_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Deliver each distinct statement row once, whichever batch its copies arrive
    in.  The state holds one digest per row seen, in the checkpoint, so restarts
    never deliver a row twice."""
    lines = read_stream(spark, source, "bank_txn", max_files_per_trigger)
    unique = lines.withColumn("_row_key", row_digest()).dropDuplicates(["_row_key"]).drop("_row_key")
    run_available(unique.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint))
    return spark.read.schema(BANK_TXN).parquet(output)


def stream_dedupe_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the statement table and deliver each distinct row once."""
    root = run_folder(spark, "stream-dedupe")
    return dedupe_stream(spark, table_glob(tables_dir, "bank_txn"), f"{root}/out", f"{root}/checkpoint")
