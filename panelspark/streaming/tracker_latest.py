"""Latest tracker submission per place and month, kept as files arrive.

Each micro-batch is reduced to its latest submission per key and written as
its own partition (``batch_id``), replacing that partition if the batch is
replayed after a failure; this makes the upsert idempotent.  The keyed table
is read as the latest row per key over all batch partitions, so a late
submission replaces an earlier one however late it arrives, and nothing is
dropped by a time limit.  ``compact`` rewrites the log as one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from panelspark.functions.parsing import ISO_DATE, month_start, parse_date
from panelspark.operators.dedupe import latest_by

TRACKER_SCHEMA = StructType(
    [
        StructField("location_id", StringType()),
        StructField("tracker_kind", StringType()),
        StructField("report_date", StringType()),
        StructField("nurses_employed", StringType()),
        StructField("care_workers_employed", StringType()),
        StructField("non_care_workers_employed", StringType()),
        StructField("agency_staff", StringType()),
        StructField("service_users", StringType()),
        StructField("hours_paid", StringType()),
        StructField("submitted_at", TimestampNTZType()),
    ]
)
KEY = ["location_id", "report_month"]
VALUE_COLUMNS = [f.name for f in TRACKER_SCHEMA.fields if f.name not in ("location_id",)]


def latest_per_key(df: DataFrame) -> DataFrame:
    keyed = df.withColumn("report_month", month_start(parse_date("report_date", ISO_DATE)))
    return latest_by(keyed, KEY, ["submitted_at"], columns=VALUE_COLUMNS)


def _upsert(table_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{table_dir}/batch_id={batch_id}"
        )

    return write_batch


def start_tracker_stream(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(TRACKER_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(input_dir).writeStream.foreachBatch(_upsert(table_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: latest submission per place and month over all batches."""
    log = spark.read.parquet(table_dir)
    return latest_by(log, KEY, ["submitted_at", "batch_id"], columns=VALUE_COLUMNS)


def compact(spark: SparkSession, table_dir: str, snapshot_dir: str) -> None:
    """Write the current keyed table as one snapshot (for readers and archiving)."""
    read_latest(spark, table_dir).write.mode("overwrite").partitionBy("report_month").parquet(snapshot_dir)
