"""Writing outputs: partitioned Parquet and dated output locations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_date_partitions(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` text columns, zero-padded to 2."""
    d = F.col(date_col)
    return (
        df.withColumn("year", F.year(d).cast("string"))
        .withColumn("month", F.lpad(F.month(d).cast("string"), 2, "0"))
        .withColumn("day", F.lpad(F.dayofmonth(d).cast("string"), 2, "0"))
    )


def write_parquet(
    df: DataFrame, path: str, append: bool = False, partition_cols: Sequence[str] | None = None
) -> bool:
    """Write ``df`` unless it is empty; returns whether anything was written."""
    if df.limit(1).count() == 0:
        return False
    writer = df.write.mode("append" if append else "overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return True


def dated_output_path(prefix: str, domain: str, dataset: str, date: dt.date, version: str = "1.0.0") -> str:
    """``prefix/domain=../dataset=../version=../year=../month=../day=../import_date=yyyyMMdd``."""
    return (
        f"{prefix.rstrip('/')}/domain={domain}/dataset={dataset}/version={version}/year={date.year}"
        f"/month={date.month:02d}/day={date.day:02d}/import_date={date.strftime('%Y%m%d')}"
    )


def run_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the finished runs written under ``path``, ascending."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/run=*/_SUCCESS")
    found = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop)
    return sorted(int(f.getPath().getParent().getName().removeprefix("run=")) for f in found or [])


def latest_run(spark: SparkSession, path: str) -> DataFrame | None:
    """The table of the latest finished run under ``path``, or None before the first."""
    runs = run_numbers(spark, path)
    return spark.read.parquet(f"{path.rstrip('/')}/run={runs[-1]}") if runs else None


def write_run(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next run under ``path``, leaving earlier ones as they are; returns its folder."""
    spark = df.sparkSession
    folder = f"{path.rstrip('/')}/run={max(run_numbers(spark, path), default=0) + 1}"
    df.write.parquet(folder)
    return folder
