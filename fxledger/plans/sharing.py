"""Tables for readers who may not see whose transactions they are."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from fxledger.functions.masking import keyed_token, masked_digits
from fxledger.session import run_folder
from fxledger.sources.catalog import quoted, register_table
from fxledger.sources.tables import read_table


def publish_masked_statement(
    spark: SparkSession,
    tables_dir: str,
    key: str | None = None,
    database: str = "fxledger",
    table_name: str = "masked_statement",
    output: str | None = None,
) -> DataFrame:
    """Publish the statement as a catalog table without account, cheque or reference
    numbers, and answer ``SELECT *`` over it.

    Accounts are named by tokens.  The same secret `key` gives the same tokens in every
    run; without one, a random key is used once and forgotten.  The key is part of the
    job's query plan: keep event logs of this job from the table's readers."""
    if key == "":
        raise ValueError("an empty key protects nothing")
    statement = read_table(spark, tables_dir, "bank_txn")
    masked = statement.select(
        "txn_id",
        keyed_token("account_no", key or secrets.token_hex(32)).alias("account_token"),
        "txn_date",
        masked_digits("transaction_details").alias("transaction_details"),
        "value_date",
        "withdrawal_amt",
        "withdrawal_currency",
        "deposit_amt",
        "deposit_currency",
        "balance_amt",
    )
    output = output or run_folder(spark, "masked-statement")
    masked.write.parquet(output)
    register_table(spark, output, database, table_name)
    return spark.sql(f"SELECT * FROM {quoted(database)}.{quoted(table_name)}")
