"""Typed workplace table kept current as export files arrive.

The typing is stateless and per row, so the stream is the batch ingest
applied to each micro-batch, written by the file sink.  The file sink's
commit log in the checkpoint folder makes each file land exactly once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelspark.sources.workplace import ingest_workplace

ROLE_CODES = ("01", "02", "07", "08", "10", "22", "25", "41")
WORKPLACE_SCHEMA = StructType(
    [
        StructField("establishment_id", LongType()),
        StructField("import_date", StringType()),
        StructField("location_id", StringType()),
        StructField("organisation_id", LongType()),
        StructField("is_parent", StringType()),
        StructField("main_service", StringType()),
        StructField("total_staff", StringType()),
        StructField("worker_records", StringType()),
        StructField("last_updated", StringType()),
        StructField("last_logged_in", StringType()),
        *[
            StructField(f"jr{code}{m}", StringType())
            for code in ROLE_CODES
            for m in ("emp", "strt", "stop", "vacy")
        ],
    ]
)


def start_workplace_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(WORKPLACE_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    typed = ingest_workplace(reader.parquet(input_dir))
    writer = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("import_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)
