"""Session-level settings the jobs rely on.

Jobs never create their own session; the caller passes one.  Two settings
matter for correctness and scale:

* a shared folder (``spark.checkpoint.dir``) for the intermediate tables that
  cut the lineage of long plans, so that a lost executor only recomputes one
  stage; the tables stay there until you delete them;
* adaptive execution, which coalesces small shuffle partitions and splits
  skewed join partitions at run time.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    return value or None


def cut_lineage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    A stage that is read several times (self-joins with its own aggregates)
    is computed once, and a lost executor only recomputes from the written
    table.  That is Parquet: months that repeat take little room, and later
    steps read only their own columns.  Without a configured folder the frame
    is persisted to memory and disk instead, which avoids the recomputation
    but keeps the lineage.  With ``partition_by``, a later step that filters by
    these columns reads only its own files.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{folder.rstrip('/')}/stage-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return shuffled(spark.read.schema(df.schema).parquet(path).select(*df.columns))


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked to be shuffled for its next join, unless that broadcasts a side by name.

    Spark takes a table's size from its files.  Panels and exports repeat
    themselves, so that a few MB of files can hold millions of rows, which
    would otherwise all pass through the driver.
    """
    return df.hint("merge")


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns`` over all of the session's shuffle partitions.

    Adaptive execution merges partitions by their compressed size.  Records
    that compress well would give one task millions of rows to hold at once.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for (AQE on, skew join splitting on)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        # Small dimension tables (dates, role codes) are broadcast explicitly
        # where their size is bounded; let AQE decide for everything else.
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    }
