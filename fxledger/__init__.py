"""fxledger: multi-currency bank statement conversion on Spark.

The package is organised the way a Spark job is read:

* ``functions``  -- ``Column -> Column`` building blocks (date, amount, text,
  reply decoding, CSV tokenising).
* ``sources``    -- readers and writers at the edges (Parquet tables, the
  per-day rate store, statement CSV files, the rate provider).
* ``operators``  -- ``DataFrame -> DataFrame`` steps (reply routing, current
  rates, statement cleaning, rate lookup joins, reports).
* ``plans``      -- end-to-end jobs that read tables, run operators and write
  results; each takes ``(spark, tables_dir, ...)``.
* ``streaming``  -- Structured Streaming jobs with checkpointed progress.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
