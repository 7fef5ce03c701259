"""Money moved between accounts, and money expected to come and go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.functions.amounts import amount_as_decimal
from fxledger.functions.dates import statement_date
from fxledger.functions.rows import row_digest
from fxledger.operators.legs import statement_legs
from fxledger.operators.monthly import next_month
from fxledger.operators.transfers import paired_legs
from fxledger.sources.tables import read_table


def _iso_day(number: str) -> Column:
    return F.date_format(F.date_from_unix_date(number), "yyyy-MM-dd")


def internal_transfers(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Withdrawals and the deposits they became in other accounts: the same currency
    and amount, at most ``days`` days later.  Reports of spending and income leave
    these out.  A statement row given twice counts once, and no leg is in two pairs."""
    rows = read_table(spark, tables_dir, "bank_txn").withColumn("row", row_digest()).dropDuplicates(["row"])
    legs = statement_legs(rows).select(
        F.trim("currency").alias("currency"),
        amount_as_decimal("amount_text").alias("amount"),
        F.unix_date(F.col("value_date").cast("date")).alias("day"),
        (F.col("leg") == "deposit").alias("is_deposit"),
        "txn_id",
        "account_no",
    )
    pairs = paired_legs(legs.where("amount > 0 and currency != '' and day is not null"), days)
    return pairs.select(
        F.col("txn_id").alias("withdrawal_txn_id"),
        F.col("account_no").alias("from_account"),
        _iso_day("day").alias("withdrawal_date"),
        "deposit_txn_id",
        "to_account",
        _iso_day("deposit_day").alias("deposit_date"),
        "currency",
        "amount",
    )


def cash_flow_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's withdrawals and deposits in each currency, in that currency, by
    posting date, so that enough of it is held ready.

    ``error`` is what such forecasts missed by in the latest twelve months, on average;
    ``naive_error`` is the same for repeating the month before."""
    legs = statement_legs(read_table(spark, tables_dir, "bank_txn"), keep=("txn_date",)).select(
        F.trim("currency").alias("currency"),
        "leg",
        F.trunc(statement_date("txn_date"), "month").alias("month"),
        amount_as_decimal("amount_text").alias("amount"),
    )
    counted = legs.where("amount is not null and currency != '' and month is not null")
    totals = counted.groupBy("currency", "leg", "month").agg(F.sum("amount").cast("double").alias("total"))
    return next_month(totals, ("currency", "leg")).withColumn("month", F.date_format("month", "yyyy-MM"))
