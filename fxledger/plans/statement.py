"""Jobs over bank statements: landing, cleaning, validation and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.config import STATEMENT_COLUMNS
from fxledger.functions.amounts import amount_as_double, amount_as_float
from fxledger.functions.dates import statement_date, statement_day
from fxledger.functions.rows import row_digest
from fxledger.functions.text import blank_to_null, is_blank
from fxledger.operators.joins import lookup_join
from fxledger.operators.legs import statement_legs
from fxledger.operators.replies import ok_replies
from fxledger.operators.statement import RULES, clean_statement, row_copies, rule_checks, split_by_currency, with_reasons
from fxledger.session import run_folder
from fxledger.sources.statement_files import field_count_errors, parse_statement_lines, read_statement_csv
from fxledger.sources.tables import read_table


def _statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_txn")


def land_statement(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    save_mode: str = "errorifexists",
) -> DataFrame:
    """Land the raw statement CSV lines as a Parquet table of text columns, values
    unchanged; by default fail when the target exists."""
    landed = parse_statement_lines(read_table(spark, tables_dir, "statement_lines"))
    output = output or run_folder(spark, "landed-statement")
    landed.write.mode(save_mode).parquet(output)
    return spark.read.parquet(output)


def land_csv(
    spark: SparkSession,
    csv_path: str,
    output: str,
    save_mode: str = "errorifexists",
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Land statement CSV files (header names, every column text, values unchanged)
    as a Parquet folder; by default fail when the target exists.  Naming the files'
    common ``columns`` saves a pass over their text."""
    read_statement_csv(spark, csv_path, columns).write.mode(save_mode).parquet(output)
    return spark.read.parquet(output)


def statement_line_field_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV records whose field count differs from their file's header."""
    return field_count_errors(read_table(spark, tables_dir, "statement_lines"))


def parse_value_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's raw value date and its ISO day (NULL when unreadable)."""
    return _statement(spark, tables_dir).select(
        "txn_id", F.col("value_date").alias("value_date_raw"), statement_day("value_date").alias("value_date")
    )


def blank_withdrawal_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawal currency with blanks turned into NULL, everything else untrimmed."""
    return _statement(spark, tables_dir).select("txn_id", blank_to_null("withdrawal_currency").alias("withdrawal_currency"))


def withdrawals_without_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with no withdrawal currency."""
    return split_by_currency(clean_statement(_statement(spark, tables_dir)))[0]


def withdrawals_with_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines that carry a withdrawal currency."""
    return split_by_currency(clean_statement(_statement(spark, tables_dir)))[1]


def cast_amounts_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both amounts as 32-bit floats, as the compat conversion reads them."""
    return _statement(spark, tables_dir).select(
        "txn_id",
        amount_as_float("withdrawal_amt").alias("withdrawal_amt_f"),
        amount_as_float("deposit_amt").alias("deposit_amt_f"),
    )


def dedupe_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line once (all columns equal, NULL equal to NULL)."""
    return _statement(spark, tables_dir).select(*STATEMENT_COLUMNS).distinct()


def duplicate_statement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines occurring more than once, with their number of copies."""
    return row_copies(_statement(spark, tables_dir).select(*STATEMENT_COLUMNS)).where(F.col("copies") >= 2)


def conflicting_txn_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line ids carried by two or more different lines (such as corrected re-sends).
    Rows are told apart by their digest, so only ids and digests are shuffled."""
    keyed = _statement(spark, tables_dir).select("txn_id", row_digest().alias("_row"))
    copies = keyed.groupBy("txn_id", "_row").agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("txn_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def quarantine_bad_rows(
    spark: SparkSession,
    tables_dir: str,
    landed_output: str | None = None,
    quarantine_output: str | None = None,
) -> DataFrame:
    """Split lines into clean rows (written to the landed table) and a quarantine of
    rows failing validation rules (written with their reasons); every input row
    lands in exactly one of them.  Returns the quarantine's ``txn_id, reasons``."""
    checked = with_reasons(_statement(spark, tables_dir))
    failing = F.size("reasons") > 0
    landed_output = landed_output or run_folder(spark, "landed-clean")
    quarantine_output = quarantine_output or run_folder(spark, "quarantine")
    checked.where(~failing).drop("reasons").write.mode("errorifexists").parquet(landed_output)
    checked.where(failing).write.mode("errorifexists").parquet(quarantine_output)
    return spark.read.parquet(quarantine_output).select("txn_id", "reasons")


def statement_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each rule, all rows, and repeated rows (all rows minus distinct
    rows, counted over row digests)."""
    statement = _statement(spark, tables_dir).select(*STATEMENT_COLUMNS)
    checks = rule_checks(statement)
    counts = statement.agg(
        *[F.count(F.when(checks[r], F.lit(1))).alias(r) for r in RULES],
        F.count(F.lit(1)).alias("total_rows"),
    )
    distinct_rows = statement.select(row_digest().alias("_row")).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    names = [*RULES, "total_rows"]
    per_rule = counts.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("rows")) for n in names]))
    )
    repeated = counts.select("total_rows").unionByName(
        distinct_rows.select((-F.col("distinct_rows")).alias("total_rows"))
    ).agg(F.sum("total_rows").cast("bigint").alias("rows")).select(F.lit("repeated_rows").alias("rule"), "rows")
    return per_rule.unionByName(repeated)


def currency_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per leg and raw currency text, and whether the text (trimmed of ASCII
    spaces) names a code of any usable reply."""
    legs = statement_legs(_statement(spark, tables_dir), keep=())
    counts = legs.groupBy("leg", "currency").agg(F.count(F.lit(1)).alias("rows"))
    codes = (
        ok_replies(read_table(spark, tables_dir, "fx_responses"))
        .select(F.explode(F.col("rate_entries.key")).alias("_code"))
        .distinct()
    )
    joined = lookup_join(counts, codes, F.trim("currency") == F.col("_code"), "left")
    return joined.select("leg", "currency", "rows", F.col("_code").isNotNull().alias("known"))


def late_value_dates(spark: SparkSession, tables_dir: str, lag_days: int = 30) -> DataFrame:
    """Lines whose value date lies more than ``lag_days`` before the posting date."""
    s = _statement(spark, tables_dir).select(
        "txn_id", "account_no", statement_date("txn_date").alias("_t"), statement_date("value_date").alias("_v")
    )
    back = F.datediff("_t", "_v")
    return s.where(F.col("_t").isNotNull() & F.col("_v").isNotNull() & (back > lag_days)).select(
        "txn_id",
        "account_no",
        F.date_format("_t", "yyyy-MM-dd").alias("txn_date"),
        F.date_format("_v", "yyyy-MM-dd").alias("value_date"),
        back.alias("days_back"),
    )


def account_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per account (exact text) and the account's share of all rows."""
    statement = _statement(spark, tables_dir)
    total = statement.agg(F.count(F.lit(1))).scalar()
    return statement.groupBy("account_no").agg(F.count(F.lit(1)).alias("rows")).select(
        "account_no", "rows", (F.col("rows") / total).alias("share")
    )


def approx_distinct_accounts_per_currency(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct accounts per currency (either leg, trimmed text), from
    mergeable HLL sketches: exact while a currency's accounts are few, within
    about 1% (relative standard error at ``lg_config_k = 14``) beyond."""
    legs = statement_legs(_statement(spark, tables_dir), keep=("account_no",)).select(
        "account_no", F.trim("currency").alias("currency")
    ).where(F.col("currency").isNotNull() & (F.col("currency") != F.lit("")))
    return legs.groupBy("currency").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_no", lg_config_k)).cast("double").alias("accounts_est")
    )


def approx_amount_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile withdrawal amounts per currency;
    each estimate is an observed amount within ``1/accuracy`` of its rank."""
    w = _statement(spark, tables_dir).select(
        amount_as_double("withdrawal_amt").alias("amount"), F.trim("withdrawal_currency").alias("currency")
    ).where(F.col("amount").isNotNull() & ~is_blank("currency"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return w.groupBy("currency").agg(q.alias("_q"), F.count(F.lit(1)).alias("n")).select(
        "currency", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "n"
    )
