from fxledger.plans import reference_sql
from fxledger.streaming import statement as stream_statement
from tests.compare import assert_same


def _land(df, folder, parts, name):
    """Add ``df`` to a landing folder as ``parts`` new files (``name`` documents the step)."""
    df.repartition(parts).write.mode("append").parquet(folder)


def test_dedupe_stream_survives_restarts(spark, odd_dir, scratch):
    t = spark.read.parquet(f"{odd_dir}/bank_txn.parquet")
    a, b = t.randomSplit([0.5, 0.5], seed=3)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    _land(a, landing, 3, "first")
    stream_statement.dedupe_stream(spark, landing, out, ck, max_files_per_trigger=1)
    _land(b, landing, 3, "second")
    _land(a.limit(50), landing, 1, "replayed")  # copies arriving again later
    result = stream_statement.dedupe_stream(spark, landing, out, ck, max_files_per_trigger=2)
    assert_same(result, reference_sql("distinct_statement_rows"), odd_dir)


def test_convert_stream_matches_batch(spark, small_dir, scratch):
    t = spark.read.parquet(f"{small_dir}/bank_txn.parquet")
    a, b = t.randomSplit([0.4, 0.6], seed=5)
    landing = f"{scratch}/landing"
    rates = spark.read.parquet(f"{small_dir}/stored_rates.parquet")
    _land(a, landing, 2, "first")
    stream_statement.convert_stream(spark, landing, rates, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    _land(b, landing, 2, "second")
    out = stream_statement.convert_stream(spark, landing, rates, f"{scratch}/out", f"{scratch}/ck")
    assert_same(out, reference_sql("converted_transactions"), small_dir)
