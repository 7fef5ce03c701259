"""Loading raw statement files: from text lines to lines converted to SGD.

A load folder holds two tables.  `records` has every record of the loaded files, split by
`outcome` into lines with their SGD amounts and quarantined records with their reasons.
`loads` has one row per file, written last: records of a load without such rows were
never finished and are not read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fxledger.config import STATEMENT_COLUMNS
from fxledger.functions.amounts import amount_as_double
from fxledger.functions.csv_text import field_values
from fxledger.functions.dates import statement_day
from fxledger.operators.conversion import rate_lookup
from fxledger.operators.joins import lookup_join, settle
from fxledger.operators.replies import current_rates
from fxledger.operators.statement import with_reasons
from fxledger.session import run_folder
from fxledger.sources.statement_files import records_with_header
from fxledger.sources.tables import read_table

LOADED, QUARANTINED = "loaded", "quarantined"
_TEXTS = ", ".join(f"{c} string" for c in STATEMENT_COLUMNS)
RECORDS = (
    f"file_name string, line_no int, {_TEXTS}, withdrawal_sgd_amt double, deposit_sgd_amt double, reasons array<string>, outcome string, load string"
)
COUNTS = ("records", "loaded", "quarantined", "unconverted", "withdrawals_sgd", "deposits_sgd")
LOADS = (
    "file_name string, records bigint, loaded bigint, quarantined bigint, unconverted bigint, withdrawals_sgd double, deposits_sgd double, load string"
)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _judged(lines: DataFrame) -> DataFrame:
    """Every record with its columns by the file's header, and why it can't be loaded:
    `field_count` if it has more or fewer fields than the header, and the failed rules."""
    records = records_with_header(lines).select("file_name", "line_no", "_names", "_expected", field_values("line").alias("_values"))

    def column(name: str):
        place = F.array_position("_names", F.lit(name)).cast("int")
        return F.when(place > 0, F.try_element_at("_values", place)).alias(name)

    miscounted = F.when(F.size("_values") != F.col("_expected"), F.array(F.lit("field_count"))).otherwise(F.array().cast("array<string>"))
    parsed = records.select("file_name", "line_no", *[column(c) for c in STATEMENT_COLUMNS], miscounted.alias("_miscounted"))
    return with_reasons(parsed).withColumn("reasons", F.concat("_miscounted", "reasons")).drop("_miscounted")


def _priced(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Records with each leg's SGD amount at its value date's rate; NULL if quarantined."""
    lookup, broadcast = settle(rate_lookup(rates))
    out = records.withColumn("_day", F.when(F.size("reasons") == 0, statement_day("value_date")))
    for leg in ("withdrawal", "deposit"):
        on = [F.col("_day") == F.col("_rate_day"), F.trim(f"{leg}_currency") == F.col("_rate_ccy")]
        amount = F.try_divide(amount_as_double(f"{leg}_amt"), F.col("_rate")).alias(f"{leg}_sgd_amt")
        out = lookup_join(out, lookup, on, "left", broadcast=broadcast).select(*out.columns, amount)
    return out.drop("_day")


def load_files(spark: SparkSession, lines: DataFrame, rates: DataFrame, root: str) -> DataFrame:
    """Load the statement files in `lines` (file_name, line_no, line) that the folder
    `root` has no load record of yet, and return the load records of all files.

    Lines are read and priced once: one write feeds both outcomes.  A file is known by its
    name.  If a run is stopped before its load records are written, the next one loads
    its files anew and what it left behind stays unread."""
    done = _read_or_empty(spark, f"{root}/loads", LOADS).select(F.col("file_name").alias("_done"))
    lines = lookup_join(lines, done, F.col("file_name") == F.col("_done"), "left_anti")
    load = uuid.uuid4().hex
    priced = _priced(_judged(lines), rates)
    outcome = F.when(F.size("reasons") == 0, LOADED).otherwise(QUARANTINED)
    priced.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(f"{root}/records/load={load}")
    written = _read_or_empty(spark, f"{root}/records", RECORDS).where(F.col("load") == load)

    def unconverted(leg: str):
        return F.col(f"{leg}_amt").isNotNull() & F.col(f"{leg}_sgd_amt").isNull() & (F.col("outcome") == LOADED)

    counts = written.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("outcome") == LOADED).alias("loaded"),
        F.count_if(F.col("outcome") == QUARANTINED).alias("quarantined"),
        (F.count_if(unconverted("withdrawal")) + F.count_if(unconverted("deposit"))).alias("unconverted"),
        F.sum("withdrawal_sgd_amt").alias("withdrawals_sgd"),
        F.sum("deposit_sgd_amt").alias("deposits_sgd"),
    )
    files = lines.select("file_name").distinct().join(counts, "file_name", "left")
    files.na.fill(0, list(COUNTS)).withColumn("load", F.lit(load)).write.mode("append").parquet(f"{root}/loads")
    return spark.read.schema(LOADS).parquet(f"{root}/loads")


def read_records(spark: SparkSession, root: str, outcome: str = LOADED) -> DataFrame:
    """The loaded or the quarantined records of all finished loads."""
    loads = spark.read.schema(LOADS).parquet(f"{root}/loads").select(F.col("load").alias("_load")).distinct()
    records = _read_or_empty(spark, f"{root}/records", RECORDS).where(F.col("outcome") == outcome)
    unused = ["outcome", "load", "reasons"] if outcome == LOADED else ["outcome", "load", "withdrawal_sgd_amt", "deposit_sgd_amt"]
    return lookup_join(records, loads, F.col("load") == F.col("_load"), "left_semi").drop(*unused)


def load_statement_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load every statement file at the current ingested rates: one row per file with its
    records, how many were loaded and quarantined, legs left without an SGD amount, and
    SGD totals."""
    rates = current_rates(read_table(spark, tables_dir, "fx_responses"))
    lines = read_table(spark, tables_dir, "statement_lines")
    return load_files(spark, lines, rates, root or run_folder(spark, "statement-load")).select("file_name", *COUNTS)
