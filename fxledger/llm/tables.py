"""Reading the text tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger.session import run_folder

#: Rows of megabytes that a reader may load together.
WIDE_ROWS = 8


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str, wide: bool = False) -> DataFrame:
    """The frame written to the shared checkpoint folder and read back: computed
    once, whatever reads it later, and safe when executors are lost.

    Parquet files are read thousands of rows at a time, but never across row groups.
    Where rows hold megabytes each (`wide`), row groups are kept short, so that a task's
    memory doesn't grow with its file."""
    path = run_folder(frame.sparkSession, name)
    writer = frame.write.option("compression", "zstd")
    if wide:
        writer = writer.option("parquet.block.row.count.limit", WIDE_ROWS)
    writer.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
