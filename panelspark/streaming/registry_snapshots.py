"""Full register snapshots kept current as monthly delta files arrive.

Months arrive in order, each in any number of files and batches.  A month stays
open until a later one has been processed; from then on its snapshot is final,
so delivering it again changes nothing.  Rows that come for a closed month are
kept in a table of their own, so that none is lost unseen.

Every micro-batch adds its deltas to a log, partitioned by month.  Then the
months from the open one on are built anew: the last snapshot before them plus
the logged deltas since, expanded to the months each row is current in (one
aggregate, one shuffle), and written as one partition per month.  A manifest
lists the months of each batch; after a crash the stream runs the batch again,
and repeated deltas in the log change nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from panelspark.functions.parsing import parse_compact_date
from panelspark.operators.dedupe import latest_by
from panelspark.sources.registry import REGISTRY_DELTA_SCHEMA

STATE_COLUMNS = ["location_id", "source_import_date", "registration_status", "last_updated"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _done_months(spark: SparkSession, manifest_dir: str, before_batch: int | None = None) -> set:
    """Months with a snapshot, or only those of earlier batches."""
    manifest = _read_or_none(spark, manifest_dir)
    if manifest is None:
        return set()
    if before_batch is not None:
        manifest = manifest.where(F.col("batch") < before_batch)
    return {r["snapshot_date"] for r in manifest.select("snapshot_date").distinct().collect()}


def _process_batch(output_dir: str, manifest_dir: str):
    root = output_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deltas = batch.select(
            "location_id", parse_compact_date("import_date").alias("source_import_date"), "registration_status", "last_updated"
        ).where(F.col("source_import_date").isNotNull())
        # The batch is read for its late rows, its months and its other rows.
        deltas = deltas.persist()
        try:
            # A batch that runs again after a crash must not find its own months closed.
            if done := _done_months(spark, manifest_dir, batch_id):
                late = deltas.where(F.col("source_import_date") < F.lit(max(done)))
                if not late.isEmpty():
                    late.write.mode("overwrite").parquet(f"{root}-late/batch={batch_id}")
                in_time = deltas.where(F.col("source_import_date") >= F.lit(max(done)))
            else:
                in_time = deltas
            first = in_time.agg(F.min("source_import_date")).first()[0]
            if first is not None:
                log = f"{root}-deltas"
                in_time.withColumn("month", F.col("source_import_date")).write.mode("append").partitionBy("month").parquet(log)
                _write_months_from(spark, first, log, output_dir, manifest_dir, batch_id)
        finally:
            deltas.unpersist()

    return handle


def _write_months_from(spark: SparkSession, first: datetime.date, log: str, output_dir: str, manifest_dir: str, batch_id: int) -> None:
    """Build the snapshots of all logged months from ``first`` on."""
    rows = spark.read.parquet(log).where(F.col("month") >= F.lit(first)).select(*STATE_COLUMNS)
    done = _done_months(spark, manifest_dir)
    # Bounded by the calendar.
    months = sorted(r[0] for r in rows.select("source_import_date").distinct().collect())
    if earlier := [m for m in done if m < first]:
        rows = rows.unionByName(spark.read.parquet(f"{output_dir}/snapshot_date={max(earlier).isoformat()}").select(*STATE_COLUMNS))
    # Each row is current in every month on or after its source month until a later delta of the same place replaces it.
    later_months = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: m >= F.col("source_import_date"))
    snaps = latest_by(
        rows.withColumn("snapshot_date", F.explode(later_months)),
        ["location_id", "snapshot_date"],
        ["source_import_date", "last_updated"],
        columns=[c for c in STATE_COLUMNS if c != "location_id"],
    )
    snaps.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(output_dir)
    if new := [(m, batch_id) for m in months if m not in done]:
        spark.createDataFrame(new, "snapshot_date date, batch long").write.mode("append").parquet(manifest_dir)


def start_registry_snapshot_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    manifest_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(REGISTRY_DELTA_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(input_dir).writeStream.foreachBatch(_process_batch(output_dir, manifest_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_snapshots(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select(
        F.col("snapshot_date").cast("date").alias("snapshot_date"), *STATE_COLUMNS
    )


def read_late_rows(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Deltas that came after their month was closed and therefore are in no snapshot; None if there are none."""
    return _read_or_none(spark, f"{output_dir.rstrip('/')}-late")
