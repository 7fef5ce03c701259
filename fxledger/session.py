"""Where jobs keep intermediate and default outputs, and the run stamp.

Jobs that are not given an output location write under the shared folder the
cluster names in ``spark.checkpoint.dir``, in a new sub-folder per run, so every
executor sees the same files and lineage can be cut by reading them back.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/fxledger/{name}-{uuid.uuid4().hex}"


def keep(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once under the checkpoint root and read back, for results
    that several outputs are made from."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_stamp(stamp: str | None = None) -> str:
    """The ``updated_at`` text of a run: ``stamp`` when given, else the current UTC
    time to the second.  Taken once per run, so every row and every task retry
    carries the same value."""
    if stamp is not None:
        return stamp
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def utc_today() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
