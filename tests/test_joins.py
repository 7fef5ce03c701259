from pyspark.sql import functions as F

from fxledger.operators.conversion import COMPAT, convert
from fxledger.operators.joins import lookup_join, settle
from fxledger.operators.statement import clean_statement
from fxledger.plans import reference_sql
from tests.compare import assert_same


def test_sort_merge_join_gives_the_same_conversion(spark, odd_dir):
    statement = spark.read.parquet(f"{odd_dir}/bank_txn.parquet")
    rates = spark.read.parquet(f"{odd_dir}/stored_rates.parquet")
    shuffled = convert(clean_statement(statement), rates, COMPAT, broadcast=False)
    assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
    assert_same(shuffled, reference_sql("converted_transactions"), odd_dir)


def test_lookup_is_written_once_and_measured_in_bytes(spark):
    lookup = spark.createDataFrame([(1, "x" * 100), (2, None)], "k int, v string")
    written, broadcast = settle(lookup, byte_limit=1000)
    assert broadcast and sorted(written.collect()) == sorted(lookup.collect())
    assert "parquet" in written._jdf.queryExecution().executedPlan().toString().lower()
    assert settle(lookup, byte_limit=50)[1] is False
    assert settle(lookup.limit(0), byte_limit=0)[1] is True


def test_hot_key_is_joined_without_copying_the_lookup(spark):
    # made-up facts: one key holds almost every row
    facts = spark.range(20000).select(F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(F.lit(-1)).alias("k"), "id")
    lookup = spark.createDataFrame([(-1, "hot"), (0, "zero")], "lk long, v string")
    joined = lookup_join(facts, lookup, F.col("k") == F.col("lk"), "left", broadcast=False)
    assert joined.count() == 20000
    assert joined.where("v = 'hot'").count() == 19800
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Generate" not in plan and "rand(" not in plan
