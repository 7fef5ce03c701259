"""Conversion of statement lines that waits for the rates of their day.

Lines and replies arrive as two streams, in any order.  A day's rates are those of the ok
reply received first.  A line whose day has none yet is held; when the reply comes, the
day's lines are converted.  A line waits until a number of days after it was posted; a
reply received later leaves it unconverted.

Lines are written once as they land and once more when their day's first reply changes,
which is when it comes, or when one that was received earlier arrives late.  ``since``,
kept for each day, is the batch of the last such change: older rows of the day are void.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.functions.amounts import amount_as_double
from fxledger.functions.dates import is_iso_day, statement_date, statement_day, utc_day
from fxledger.functions.replies import pivot_rates
from fxledger.operators.replies import ok_replies
from fxledger.session import run_folder
from fxledger.streaming.months import MonthTables, latest_tables, month_of, months_in
from fxledger.streaming.sources import read_stream, run_available, table_glob

LINE = (
    "txn_id string, account_no string, value_date string, waits_until string, withdrawal double, "
    "withdrawal_code string, deposit double, deposit_code string"
)
REPLY = "run_date string, received_at timestamp, request_id bigint, rates map<string,double>"
FIRST_REPLIES = f"{REPLY}, since bigint"
CONVERTED_LINES = f"{LINE}, request_id bigint, withdrawal_sgd_amt double, deposit_sgd_amt double"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def waiting_lines(statement: DataFrame, wait_days: int) -> DataFrame:
    """Statement lines with what their conversion needs.  ``waits_until`` is the last day
    on which a reply may be received; without a readable posting date there is none."""
    return statement.select(
        "txn_id",
        "account_no",
        statement_day("value_date").alias("value_date"),
        F.date_add(statement_date("txn_date"), wait_days).cast("string").alias("waits_until"),
        amount_as_double("withdrawal_amt").alias("withdrawal"),
        F.trim("withdrawal_currency").alias("withdrawal_code"),
        amount_as_double("deposit_amt").alias("deposit"),
        F.trim("deposit_currency").alias("deposit_code"),
    )


def convert_at_first_replies(lines: DataFrame, replies: DataFrame) -> DataFrame:
    """Every line with the reply of its day and its SGD amounts, NULL if none is in time.
    Only adaptive execution decides whether the replies are small enough to broadcast."""
    first = replies.select(F.col("run_date").alias("value_date"), "received_at", "request_id", "rates")
    in_time = utc_day("received_at") <= F.col("waits_until")
    amounts = [
        F.when(in_time, F.try_divide(F.col(leg), F.try_element_at("rates", F.col(f"{leg}_code")))).alias(f"{leg}_sgd_amt")
        for leg in ("withdrawal", "deposit")
    ]
    joined = lines.join(first, "value_date", "left")
    return joined.select(*_names(LINE), F.when(in_time, F.col("request_id")).alias("request_id"), *amounts)


def _live(lines: DataFrame, replies: DataFrame) -> DataFrame:
    """The rows of ``lines`` that no later change of their day's first reply has voided."""
    since = replies.select(F.col("run_date").alias("value_date"), "since")
    return lines.join(since, "value_date", "left").where(F.col("since").isNull() | (F.col("batch") >= F.col("since")))


class AwaitingConversion:
    """One micro-batch of new lines and replies."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Cached as read, a large file would be one large block, which one task reads whole.
        batch = batch.hint("rebalance").persist()
        try:
            self._convert(batch, MonthTables(batch.sparkSession, self.root, batch_id))
        finally:
            batch.unpersist()

    def _convert(self, batch: DataFrame, tables: MonthTables) -> None:
        lines = batch.where(F.col("line").isNotNull()).select("line.*").withColumn("month", month_of("value_date"))
        replies = batch.where(F.col("reply").isNotNull()).select("reply.*").withColumn("month", month_of("run_date"))
        reply_months = months_in(replies)
        known = tables.read("replies", FIRST_REPLIES, reply_months)
        if reply_months:
            self._keep_first(replies, known, tables)
        now = tables.read("replies", FIRST_REPLIES, sorted({*reply_months, *months_in(lines)}))
        changed = now.where(F.col("since") == tables.batch_id).select(F.col("run_date").alias("value_date"))
        held = tables.read("lines", CONVERTED_LINES, reply_months).join(changed, "value_date", "left_semi")
        names = _names(LINE)
        due = lines.select(*names).unionByName(_live(held, known).select(*names))
        converted = convert_at_first_replies(due, now)
        tables.write("lines", converted.withColumn("month", month_of("value_date")), replace=False)
        tables.finish()

    def _keep_first(self, replies: DataFrame, known: DataFrame, tables: MonthTables) -> None:
        columns = [*_names(REPLY)[1:], "since"]
        both = replies.withColumn("since", F.lit(tables.batch_id).cast("bigint")).unionByName(known.drop("batch"))
        # A reply that is delivered twice keeps the batch that it first came with.
        best = F.min_by(F.struct(*columns), F.struct("received_at", "request_id", "since")).alias("best")
        tables.write("replies", both.groupBy("month", "run_date").agg(best).select("month", "run_date", "best.*"), replace=True)


def convert_awaiting_stream(
    spark: SparkSession,
    line_source: str,
    reply_source: str,
    root: str,
    wait_days: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in every line and reply file not processed before, and return all lines.  Both
    streams share one checkpoint, so a restart goes on after the last finished batch."""
    lines = waiting_lines(read_stream(spark, line_source, "bank_txn", max_files_per_trigger), wait_days)
    replies = ok_replies(read_stream(spark, reply_source, "fx_responses", max_files_per_trigger))
    replies = replies.where(is_iso_day("run_date")).select(
        "run_date", "received_at", "request_id", pivot_rates("rate_entries").alias("rates")
    )
    no_line = F.lit(None).cast(f"struct<{LINE.replace(' ', ':').replace(',:', ',')}>")
    no_reply = F.lit(None).cast(replies.select(F.struct("*")).schema[0].dataType)
    arrivals = lines.select(F.struct("*").alias("line"), no_reply.alias("reply")).unionByName(
        replies.select(no_line.alias("line"), F.struct("*").alias("reply"))
    )
    checkpoint = f"{root}/checkpoint"
    run_available(arrivals.writeStream.foreachBatch(AwaitingConversion(root)).option("checkpointLocation", checkpoint))
    return awaited_lines(spark, root)


def awaited_lines(spark: SparkSession, root: str, today: str | None = None) -> DataFrame:
    """The stream's lines.  With a day ``today``, those that still wait for rates on that
    day are left out: the others are converted, or their time limit has passed."""
    tables = latest_tables(spark, root)
    lines = _live(tables.read("lines", CONVERTED_LINES), tables.read("replies", FIRST_REPLIES))
    if today is not None:
        waits = F.col("request_id").isNull() & F.col("value_date").isNotNull() & (F.col("waits_until") >= today)
        lines = lines.where(~F.coalesce(waits, F.lit(False)))
    return lines.select("txn_id", "account_no", "value_date", "request_id", "withdrawal_sgd_amt", "deposit_sgd_amt")


def stream_convert_awaiting_rates(spark: SparkSession, tables_dir: str, wait_days: int = 30) -> DataFrame:
    """Stream the statement and the replies, each line converted at its day's first reply."""
    sources = [table_glob(tables_dir, name) for name in ("bank_txn", "fx_responses")]
    return convert_awaiting_stream(spark, *sources, run_folder(spark, "stream-awaiting"), wait_days)
