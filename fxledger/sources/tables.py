"""Input tables stored as one Parquet dataset per table under a common folder."""

from pyspark.sql import DataFrame, SparkSession

from fxledger.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (any Hadoop filesystem URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema; Catalyst prunes columns and pushes
    filters into the Parquet scan from whatever the caller selects."""
    schema = TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
