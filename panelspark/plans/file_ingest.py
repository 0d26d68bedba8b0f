"""Loading files as they are delivered: folders of workplace exports, and register records in JSON."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.functions.parsing import DAY_FIRST_DATE, MONTH_FIRST_DATE
from panelspark.sources.files import drift_report, file_headers, read_delimited, reject_if_contains, typed_records
from panelspark.sources.registry import REGISTRY_DELTA_SCHEMA

#: Columns of the register records that are loaded.
RECORD_COLUMNS = [
    "location_id", "import_date", "provider_id", "location_name", "registration_status", "number_of_beds", "services",
    "specialisms", "current_rating", "last_updated",
]
RECORD_SCHEMA = StructType([REGISTRY_DELTA_SCHEMA[c] for c in RECORD_COLUMNS])
#: Main job role of worker exports in which the roles were not filled in.
UNKNOWN_ROLE = ("main_job_role", "-1")


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the export files under ``path`` as text, with the last log-in date day first like the other dates.

    A file in which a main job role is unknown was exported too early, so it
    stops the job.
    """
    rows = reject_if_contains(read_delimited(spark, path), *UNKNOWN_ROLE)
    if "last_logged_in" not in rows.columns:
        return rows
    day = F.when(F.col("last_logged_in").rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date("last_logged_in", MONTH_FIRST_DATE))
    return rows.withColumn("last_logged_in", F.date_format(day, DAY_FIRST_DATE))


def write_exports(spark: SparkSession, source: str, target: str) -> list[str]:
    """Load every folder of export files under ``source`` into a folder of the same relative path under ``target``."""
    files = file_headers(spark, source).select(F.regexp_extract("file", r"^(?:[a-z0-9]+:/*)?(.*)/[^/]*$", 1).alias("folder"))
    root = source.rstrip("/").split(":", 1)[-1].lstrip("/")
    folders = sorted({unquote(r.folder).lstrip("/").removeprefix(root).strip("/") for r in files.distinct().collect()})
    for folder in folders:
        read_exports(spark, f"{source.rstrip('/')}/{folder}".rstrip("/")).write.parquet(f"{target.rstrip('/')}/{folder}".rstrip("/"))
    return folders


def read_register_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Register records from files of JSON lines, the latest per place and month, and a report of fields that they aren't expected to have."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return typed_records(lines, RECORD_SCHEMA, ["location_id", "import_date"], ["last_updated"]), drift_report(lines, REGISTRY_DELTA_SCHEMA)


def write_register_records(spark: SparkSession, source: str, target: str) -> None:
    """Write the typed records and the report of unknown fields."""
    records, drift = read_register_records(spark, source)
    records.write.mode("overwrite").partitionBy("import_date").parquet(f"{target}/records")
    drift.write.mode("overwrite").parquet(f"{target}/unknown_fields")
