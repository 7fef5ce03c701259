"""Jobs over account ledgers, whose lines carry the balance printed after them.

An account's lines follow the day they were posted on, then their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.functions.amounts import ledger_amount
from fxledger.operators.chain import filled_months, in_slices, with_last, with_previous, with_running
from fxledger.operators.joins import lookup_join
from fxledger.operators.replies import current_rates
from fxledger.session import keep
from fxledger.sources.tables import read_table

CHAIN, ORDER = ("account_no",), ("posted_on", "line_id")


def _read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines with exact amounts.  An absent amount is 0, an unreadable one NULL."""

    def amount(name: str) -> Column:
        return F.when(F.col(name).isNull(), F.lit(0).cast("decimal(38,2)")).otherwise(ledger_amount(name)).alias(name.removesuffix("_amt"))

    return read_table(spark, tables_dir, "ledger_lines").select(
        "line_id", "account_no", "currency", "posted_on", amount("withdrawal_amt"), amount("deposit_amt"), ledger_amount("balance_amt").alias("balance")
    )


def _sum(*terms: Column) -> Column:
    """Exact sum; each term is narrowed so that no decimal place is lost."""
    total = terms[0].cast("decimal(36,2)")
    for term in terms[1:]:
        total = (total + term.cast("decimal(36,2)")).cast("decimal(36,2)")
    return total.cast("decimal(38,2)")


def _checked(lines: DataFrame) -> DataFrame:
    """Lines with the one before (`previous`), `gap` (printed minus expected balance,
    NULL if one of the values is unreadable, or for the first line) and `doubled`."""
    compared = ("posted_on", "withdrawal", "deposit", "balance")
    chained = with_previous(in_slices(lines, CHAIN, ORDER), CHAIN, ORDER, compared)
    gap = _sum(F.col("balance"), -F.col("previous.balance"), -F.col("deposit"), F.col("withdrawal"))
    same = F.lit(True)
    for name in compared:
        same = same & (F.col(name) == F.col(f"previous.{name}"))
    return chained.withColumn("gap", gap).withColumn("doubled", F.coalesce((F.col("gap") != 0) & same, F.lit(False)))


def balance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, whether every printed balance is the one before plus the line's
    deposit minus its withdrawal.

    `breaks` are lines where it isn't, `difference` the sum by which they are off, and
    `doubled` those that repeat the line before in everything but the id.  Lines with an
    unreadable value of their own or an unreadable balance before them are `unchecked`;
    a first line follows no other and is neither."""
    lines = _checked(_read_lines(spark, tables_dir))
    is_break = F.col("gap") != 0
    unreadable = F.col("balance").isNull() | F.col("withdrawal").isNull() | F.col("deposit").isNull()
    unchecked = unreadable | (F.col("previous").isNotNull() & F.col("previous.balance").isNull())
    found = lines.groupBy("account_no").agg(
        F.count("*").alias("lines"),
        F.count_if(is_break).alias("breaks"),
        F.count_if("doubled").alias("doubled"),
        F.coalesce(F.sum(F.when(is_break, F.col("gap"))), F.lit(0)).cast("decimal(38,2)").alias("difference"),
        F.min(F.when(is_break, F.struct(*ORDER)))["line_id"].alias("first_break"),
        F.count_if(unchecked).alias("unchecked"),
    )
    agrees = F.when(F.col("breaks") > 0, F.lit(False)).when(F.col("unchecked") == 0, F.lit(True))
    return found.withColumn("agrees", agrees)


def repair_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without its doubled lines, with every balance that can be known and, as
    `missing`, what lost lines must have added just before a line.

    A line that repeats the one before in all but its id is doubled.  An unreadable balance
    becomes the last readable one plus the deposits and minus the withdrawals since, and
    is NULL before the first; unreadable amounts count as 0."""
    kept = _checked(_read_lines(spark, tables_dir)).where("not doubled").drop("previous", "gap", "doubled")
    kept = kept.na.fill(0, ["withdrawal", "deposit"])
    kept = keep(kept.withColumn("flow", _sum(F.col("deposit"), -F.col("withdrawal"))), "kept-lines")
    totals = with_running(kept, CHAIN, ORDER, "flow", "total")
    # What a readable balance holds beyond the total so far is the level that later lines build on.
    levels = with_last(totals.withColumn("own_level", _sum(F.col("balance"), -F.col("total"))), CHAIN, ORDER, "own_level", "level")
    balances = keep(levels.withColumn("balance", F.coalesce("balance", _sum(F.col("level"), F.col("total")))), "balances")
    chained = with_previous(balances, CHAIN, ORDER, ("balance",))
    missing = F.coalesce(_sum(F.col("balance"), -F.col("flow"), -F.col("previous.balance")), F.lit(0).cast("decimal(38,2)"))
    return chained.select("line_id", "account_no", "currency", "posted_on", "withdrawal", "deposit", "balance", missing.alias("missing"))


def month_end_balances_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every account held at each month's end, from its first month to the latest of
    the whole ledger, in its own currency and in SGD.

    A month without a readable balance keeps the last one before, and a day's rates hold
    until the currency's next ones.  Lines are reduced to one row per account and month
    before they are shuffled; the history is spread over months from there."""
    lines = _read_lines(spark, tables_dir).withColumn("month", F.trunc("posted_on", "month"))
    last = F.max_by(F.struct("balance", "currency"), F.when(F.col("balance").isNotNull(), F.struct(*ORDER)))
    monthly = lines.groupBy("account_no", "month").agg(last.alias("last"))
    until = lines.agg(F.max("month").cast("string")).first()[0]
    so_far = Window.partitionBy("account_no").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.last(F.when(F.col("last.balance").isNotNull(), F.col("last")), ignorenulls=True).over(so_far)
    balances = filled_months(monthly.withColumn("last", known), ("account_no",), "month", until)
    rates = current_rates(read_table(spark, tables_dir, "fx_responses"))
    rates = rates.withColumn("rate_month", F.trunc(F.try_to_date("run_date", "yyyy-MM-dd"), "month")).where("rate_month is not null")
    rates = rates.groupBy("target_currency", "rate_month").agg(F.max_by(F.struct("run_date", "rates_base_sgd"), "run_date").alias("rate"))
    rates = filled_months(rates, ("target_currency",), "rate_month", until)
    found = lookup_join(balances, rates, [F.col("last.currency") == F.col("target_currency"), F.col("month") == F.col("rate_month")])
    return found.select(
        "account_no",
        F.date_format("month", "yyyy-MM").alias("month"),
        F.col("last.currency").alias("currency"),
        F.col("last.balance").alias("balance"),
        F.col("rate.run_date").alias("rate_date"),
        F.try_divide(F.col("last.balance").cast("double"), F.col("rate.rates_base_sgd")).alias("balance_sgd"),
    )
