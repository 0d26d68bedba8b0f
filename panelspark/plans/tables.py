"""Writing the jobs' results as tables: ``python -m panelspark.plans.tables NAME SOURCES TARGET``.

``NAME`` is a key of ``TABLES``, ``SNAPSHOTS`` or ``PAIRS``, ``SOURCES`` the
folder of the source tables and ``TARGET`` the folder to write to.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelspark.plans import imputation, ingest, panel, ratings, registry, roles, workplace_jobs
from panelspark.session import recommended_conf

#: Jobs with one table, and the column that it is partitioned by.
TABLES = {
    "registry_delta_flatten": (registry.registry_delta_flatten, "import_date"),
    "provider_delta_flatten": (registry.provider_delta_flatten, "import_date"),
    "workplace_ingest": (ingest.workplace_ingest, "import_date"),
    "worker_ingest": (ingest.worker_ingest, "import_date"),
    "clean_worker": (roles.clean_worker, "import_date"),
    "clean_annual_returns": (ingest.clean_annual_returns, None),
    "clean_tracker": (ingest.clean_tracker, None),
    "registry_latest_snapshot": (registry.registry_latest_snapshot, None),
    "merged_ratings": (ratings.merged_ratings, None),
    "benchmark_ratings": (ratings.benchmark_ratings, None),
}
#: Jobs whose months are written once and never again.
SNAPSHOTS = {"registry_full_snapshots": registry.registry_full_snapshots, "provider_full_snapshots": registry.provider_full_snapshots}


def write_table(spark: SparkSession, sources: str, name: str, target: str) -> None:
    """Write the table of one of ``TABLES``, replacing what ``target`` held before."""
    job, partition = TABLES[name]
    rows = job(spark, sources)
    writer = rows.write if partition is None else rows.repartition(partition).write.partitionBy(partition)
    writer.mode("overwrite").parquet(target)


def write_new_snapshots(spark: SparkSession, sources: str, name: str, target: str) -> None:
    """Add the months that ``target`` doesn't have yet, one partition each; those already written stay as they are."""
    rows = SNAPSHOTS[name](spark, sources)
    try:
        written = [r[0] for r in spark.read.parquet(target).select(F.col("snapshot_date").cast("date")).distinct().collect()]
    except AnalysisException:
        written = []
    rows.where(~F.col("snapshot_date").isin(written)).repartition("snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(target)


def coverage_tables(spark: SparkSession, sources: str) -> dict[str, DataFrame]:
    """Coverage of all months, and that of the latest one for those who only need today's."""
    full = panel.coverage_merge(spark, sources)
    latest = panel.register_dates(spark, sources).agg(F.max("snapshot_date").alias("snapshot_date"))
    return {"full": full, "latest": full.join(F.broadcast(latest), "snapshot_date", "left_semi")}


def purge_tables(spark: SparkSession, sources: str) -> dict[str, DataFrame]:
    rows = ingest.workplace_purge_split(spark, sources)
    return {"all": rows, "kept": rows.where("keep")}


def workplace_tables(spark: SparkSession, sources: str) -> dict[str, DataFrame]:
    current, purged = workplace_jobs.clean_workplace_frames(spark, sources)
    return {"current": current, "purged": purged}


def residual_tables(spark: SparkSession, sources: str) -> dict[str, DataFrame]:
    rows = imputation.residuals(spark, sources)
    return {"rows": rows, "summary": imputation.summarise_residuals(rows)}


#: Jobs with two tables, each in a folder of its own under the target.
PAIRS = {"coverage_merge": coverage_tables, "workplace_purge_split": purge_tables, "clean_workplace": workplace_tables, "residual_diagnostics": residual_tables}


def write_job(spark: SparkSession, sources: str, name: str, target: str) -> None:
    if name in PAIRS:
        for part, rows in PAIRS[name](spark, sources).items():
            rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{part}")
    elif name in SNAPSHOTS:
        write_new_snapshots(spark, sources, name, target)
    else:
        write_table(spark, sources, name, target)


def main(arguments: list[str]) -> None:
    name, sources, target = arguments
    builder = SparkSession.builder.appName(f"panelspark {name}")
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    write_job(builder.getOrCreate(), sources, name, target)


if __name__ == "__main__":
    main(sys.argv[1:])
