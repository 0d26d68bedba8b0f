"""Intermediate tables, and broadcasts whose size is checked first."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a table of a few numbers a row is sent to every executor.
BROADCAST_ROWS = 2_000_000


def run_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder for this run in the folder that ``spark.checkpoint.dir`` names.

    A machine-local folder serves only a local session without that setting;
    on a cluster a missing setting is an error, because executors don't see
    each other's disks.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.gettempdir()
    return os.path.join(shared, f"{name}-{uuid.uuid4().hex}")


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, after seeing to it that Python workers get a thousand rows at a time.

    Spark's usual ten thousand whole texts, with what is computed from them,
    take several hundred MB in each worker.  A setting of the session's own
    stays as it is.
    """
    conf, name = texts.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if conf.get(name, None) in (None, "10000"):
        conf.set(name, "1000")
    return texts


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps don't compute it again."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; otherwise Spark shuffles both sides."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
