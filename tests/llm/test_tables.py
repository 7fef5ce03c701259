"""Intermediate results of the text jobs."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fxledger.llm import tables


def test_wide_rows_are_read_few_at_a_time(spark):
    """A reader holds the rows of one row group at most."""
    rows = spark.range(50, numPartitions=1).select("id", F.array_repeat("id", 1000).alias("many"))
    kept = tables.stored(rows, "wide", wide=True)
    (file,) = kept.inputFiles()
    found = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert max(found.row_group(i).num_rows for i in range(found.num_row_groups)) <= tables.WIDE_ROWS
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, rows.collect()))
