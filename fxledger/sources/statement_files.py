"""Statement CSV files.

Two forms are read: CSV files on a filesystem (Spark's CSV reader, header names,
every column text), and statement files held as a table of text lines
(``file_name, line_no, line``), parsed on the executors line by line.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.config import STATEMENT_COLUMNS
from fxledger.functions.csv_text import field_count, field_values, strip_line_break
from fxledger.operators.joins import lookup_join
from fxledger.session import keep


def read_statement_csv(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Statement CSV files with a header line: columns named by each file's own
    header, all text, no type inference; a column that a file lacks is NULL there.
    Quoted fields may hold commas; ``""`` is a quote.

    Finding the headers takes a pass over the text of its own.  If ``columns`` names the
    header that all files have, there is none, and a file with another one raises."""
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    if columns:
        return reader.schema(", ".join(f"`{c}` string" for c in columns)).csv(path)
    files = _file_headers(spark, path)
    headers = [r.header for r in files.select("header").distinct().orderBy("header").toLocalIterator()]
    if len(headers) < 2:
        return reader.csv(path)
    # File names only, as many as Spark itself lists to read the folder.
    named = [[_literal_path(r.file_path) for r in files.where(F.col("header") == h).toLocalIterator()] for h in headers]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [reader.csv(names) for names in named])


def _file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Each file's header line.  Lines keep their order within a file's
    first block, so its header is the one with the smallest row number there."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    firsts = (
        lines.where((F.col("file_block_start") == 0) & (strip_line_break("value") != F.lit("")))
        .select("file_path", "value", F.monotonically_increasing_id().alias("row"))
        .groupBy("file_path")
        .agg(F.min_by("value", "row").alias("header"))
    )
    return keep(firsts.select("file_path", strip_line_break("header").alias("header")), "headers")


def _literal_path(uri: str) -> str:
    """A file's address as a path in which no character stands for others."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(uri))


def _usual_names() -> Column:
    return F.array(*[F.lit(c) for c in STATEMENT_COLUMNS])


def _other_headers(lines: DataFrame) -> DataFrame:
    """Headers that differ from the bank's usual columns."""
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_h_file"), field_values("line").alias("_names"), field_count("line").alias("_expected")
    )
    return headers.where(~F.col("_names").eqNullSafe(_usual_names()))


def _records(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") > 1) & (strip_line_break("line") != F.lit("")))


def records_with_header(lines: DataFrame) -> DataFrame:
    """Every non-empty record line with its file's column names and their number.  Only
    files whose header differs from the usual columns are looked up."""
    found = lookup_join(_records(lines), _other_headers(lines), F.col("file_name") == F.col("_h_file"))
    return found.withColumns(
        {"_names": F.coalesce("_names", _usual_names()), "_expected": F.coalesce("_expected", F.lit(len(STATEMENT_COLUMNS)))}
    )


def parse_statement_lines(lines: DataFrame, columns: tuple[str, ...] = STATEMENT_COLUMNS) -> DataFrame:
    """One row per non-empty record line, ``columns`` taken by the header's names:
    an empty field (quoted or not) is NULL, a lone space stays, missing fields are
    NULL and extra fields are dropped."""
    rec = records_with_header(lines).select("_names", field_values("line").alias("_vals"))

    def pick(name: str):
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("_vals"), pos))

    return rec.select(*[pick(c).alias(c) for c in columns])


def field_count_errors(lines: DataFrame) -> DataFrame:
    """Record lines whose field count differs from their file's header."""
    rec = records_with_header(lines).select("file_name", "line_no", field_count("line").alias("fields"), "_expected")
    return rec.where(F.col("fields") != F.col("_expected")).select(
        "file_name", "line_no", "fields", F.col("_expected").alias("expected")
    )
