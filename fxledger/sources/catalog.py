"""Publishing Parquet folders as catalog tables for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quoted(name: str) -> str:
    """A catalog identifier quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def register_table(
    spark: SparkSession,
    path: str,
    database: str,
    table_name: str,
    columns_ddl: str | None = None,
    partitioned_by: tuple[str, ...] = (),
) -> None:
    """Register the Parquet folder ``path`` as the external table
    ``database.table_name``.  With ``columns_ddl`` the declared types are kept
    (partition values stay text); partitions already on disk are recovered so
    that every day folder is visible.  An existing registration of the same name
    is replaced; dropping an external table never deletes its files."""
    db, name = quoted(database), quoted(table_name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    full = f"{db}.{name}"
    if spark.catalog.tableExists(f"{database}.{table_name}"):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Type'").collect()
        if kind and kind[0][1] != "EXTERNAL":
            raise ValueError(f"{database}.{table_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {full}")
    location = path.replace("'", "\\'")
    schema = f"({columns_ddl})" if columns_ddl else ""
    parts = f"PARTITIONED BY ({', '.join(quoted(c) for c in partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {full} {schema} USING parquet {parts} LOCATION '{location}'")
    if partitioned_by:
        spark.catalog.recoverPartitions(f"{database}.{table_name}")


def publish_view(spark: SparkSession, database: str, view: str, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Publish ``columns`` of ``database.table`` as the view ``database.view`` and
    return all of it.  A view of that name is replaced; a table is left alone."""
    cols = ", ".join(quoted(c) for c in columns)
    name = f"{quoted(database)}.{quoted(view)}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {cols} FROM {quoted(database)}.{quoted(table)}")
    return spark.sql(f"SELECT * FROM {name}")
