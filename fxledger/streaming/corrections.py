"""Monthly SGD flows per account, corrected as a day's rates are fetched again.

Each ok reply gives every account with lines on its day one posting: the day's sums at the
reply's rates, and the reversal of the sums at the rates it replaces.  Replies may arrive in
any order.  One that belongs between two others takes over the earlier reversal, and the
posting of the later one is stated again.  The monthly totals change only by what a batch
posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.functions.amounts import amount_as_double
from fxledger.functions.dates import is_iso_day
from fxledger.functions.replies import pivot_rates
from fxledger.operators.legs import statement_legs
from fxledger.operators.replies import ok_replies
from fxledger.session import keep, run_folder
from fxledger.sources.tables import read_table
from fxledger.streaming.months import MonthTables, latest_tables, month_of, months_in
from fxledger.streaming.sources import read_stream, run_available, table_glob

#: ``previous`` is the reply that this one replaces, ``posted`` the batch of its posting.
REPLIES = (
    "run_date string, received_at timestamp, request_id bigint, rates map<string,double>, previous bigint, posted bigint"
)
#: The changes are what a posting adds to the monthly totals.
POSTINGS = (
    "request_id bigint, run_date string, account_no string, withdrawals_sgd double, deposits_sgd double, "
    "reversed_withdrawals_sgd double, reversed_deposits_sgd double, withdrawals_change double, deposits_change double"
)
SUMS = "account_no string, value_date string, code string, withdrawals double, deposits double, month string"
TOTALS = "account_no string, withdrawals_sgd double, deposits_sgd double"


def daily_sums(statement: DataFrame) -> DataFrame:
    """Per account, value day and currency, the sums of both legs in that currency.  All
    lines of a day share its rates, so a posting needs nothing finer."""
    legs = statement_legs(statement, keep=("account_no",)).where(F.col("value_date").isNotNull())
    amount = amount_as_double("amount_text")
    return legs.groupBy("account_no", "value_date", F.trim("currency").alias("code")).agg(
        *[F.sum(F.when(F.col("leg") == leg, amount)).alias(f"{leg}s") for leg in ("withdrawal", "deposit")]
    )


def order_replies(known: DataFrame, new: DataFrame, batch_id: int) -> DataFrame:
    """All replies of the days, each with the rates it replaces.  ``posted`` becomes this
    batch for new replies and for those that now replace another one; for the latter,
    ``before`` holds the rates that they had replaced so far."""
    new = new.dropDuplicates(["request_id"]).join(known.select("request_id"), "request_id", "left_anti")
    fresh = new.withColumns({"previous": F.lit(None).cast("bigint"), "posted": F.lit(batch_id).cast("bigint")})
    by_receipt = Window.partitionBy("run_date").orderBy("received_at", "request_id")
    is_new = F.col("posted") == batch_id
    earlier = by_receipt.rowsBetween(Window.unboundedPreceding, -1)
    ordered = known.drop("batch").unionByName(fresh).select(
        "month", "run_date", "received_at", "request_id", "rates", "posted", is_new.alias("is_new"),
        F.col("previous").alias("_had"),
        F.lag("request_id").over(by_receipt).alias("previous"),
        F.lag("rates").over(by_receipt).alias("replaced"),
        F.last(F.when(~is_new, F.col("rates")), ignorenulls=True).over(earlier).alias("before"),
    )
    moved = ~F.col("previous").eqNullSafe(F.col("_had"))
    return ordered.withColumn("posted", F.when(moved, F.lit(batch_id)).otherwise(F.col("posted")).cast("bigint"))


def post(replies: DataFrame, sums: DataFrame) -> DataFrame:
    """One posting for each reply and each account with lines on its day."""

    def total(leg: str, rates: str):
        return F.coalesce(F.sum(F.try_divide(F.col(leg), F.try_element_at(rates, F.col("code")))), F.lit(0.0))

    joined = replies.join(sums.drop("month"), F.col("run_date") == F.col("value_date"))
    stated = joined.groupBy("month", "request_id", "run_date", "is_new", "account_no").agg(
        *[
            total(leg, rates).alias(f"{name}{leg}")
            for leg in ("withdrawals", "deposits")
            for name, rates in (("", "rates"), ("reversed_", "replaced"), ("before_", "before"))
        ]
    )
    columns = [F.col(f"{name}{leg}").alias(f"{name}{leg}_sgd") for name in ("", "reversed_") for leg in ("withdrawals", "deposits")]
    changes = [
        (F.when(F.col("is_new"), F.col(leg)).otherwise(F.col(f"before_{leg}")) - F.col(f"reversed_{leg}")).alias(f"{leg}_change")
        for leg in ("withdrawals", "deposits")
    ]
    return stated.select("month", "request_id", "run_date", "account_no", *columns, *changes)


class CorrectionPostings:
    """One micro-batch of ok replies, posted to the accounts of ``sums_path``."""

    def __init__(self, root: str, sums_path: str):
        self.root = root
        self.sums_path = sums_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = MonthTables(spark, self.root, batch_id)
        new = keep(batch.withColumn("month", month_of("run_date")), "new-replies")
        months = months_in(new)
        if months:
            ordered = keep(order_replies(tables.read("replies", REPLIES, months), new, batch_id), "ordered-replies")
            tables.write("replies", ordered.drop("is_new", "_had", "replaced", "before"), replace=True)
            sums = spark.read.schema(SUMS).parquet(self.sums_path).where(F.col("month").isin(months))
            tables.write("postings", post(ordered.where(F.col("posted") == batch_id), sums), replace=False)
            self._add_up(tables, months)
        tables.finish()

    def _add_up(self, tables: MonthTables, months: list[str]) -> None:
        posted = tables.read("postings", POSTINGS, months).where(F.col("batch") == tables.batch_id)
        changes = posted.select(
            "month", "account_no", F.col("withdrawals_change").alias("withdrawals_sgd"), F.col("deposits_change").alias("deposits_sgd")
        )
        totals = tables.read("totals", TOTALS, months).drop("batch").unionByName(changes)
        sums = [F.sum(name).alias(name) for name in ("withdrawals_sgd", "deposits_sgd")]
        tables.write("totals", totals.groupBy("month", "account_no").agg(*sums), replace=True)


def post_corrections_stream(
    spark: SparkSession, statement: DataFrame, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Post every reply file not processed before, and return all postings.  The statement
    has to be the same in every run; a restart goes on after the last finished batch."""
    sums_path = run_folder(spark, "daily-sums")
    sums = daily_sums(statement).withColumn("month", month_of("value_date"))
    sums.hint("rebalance", "month").write.partitionBy("month").parquet(sums_path)
    replies = ok_replies(read_stream(spark, source, "fx_responses", max_files_per_trigger)).where(is_iso_day("run_date"))
    replies = replies.select("run_date", "received_at", "request_id", pivot_rates("rate_entries").alias("rates"))
    handler = CorrectionPostings(root, sums_path)
    run_available(replies.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/checkpoint"))
    return postings(spark, root)


def postings(spark: SparkSession, root: str) -> DataFrame:
    """Each reply's postings as they were last stated."""
    tables = latest_tables(spark, root)
    last = tables.read("replies", REPLIES).select("request_id", F.col("posted").alias("batch"))
    rows = tables.read("postings", POSTINGS).join(last, ["request_id", "batch"], "left_semi")
    return rows.drop("batch", "month", "withdrawals_change", "deposits_change")


def monthly_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month, SGD withdrawals and deposits at the newest rates."""
    totals = latest_tables(spark, root).read("totals", TOTALS)
    return totals.select("account_no", "month", "withdrawals_sgd", "deposits_sgd")


def rate_correction_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the replies and post them to the accounts of the statement."""
    statement = read_table(spark, tables_dir, "bank_txn")
    return post_corrections_stream(spark, statement, table_glob(tables_dir, "fx_responses"), run_folder(spark, "stream-corrections"))
