"""Yearly worker exports: one row per worker record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.parsing import (
    DAY_FIRST_DATE,
    blank_to_null,
    parse_compact_date,
    parse_date,
    to_double,
    trimmed,
)
from panelspark.session import spread
from panelspark.sources.tables import read_table

UNKNOWN_ROLE = "-1"
EMPLOYMENT_STATUSES = ("Permanent", "Temporary", "Pool/Bank", "Agency", "Other")


def read_worker_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "worker_records")


def ingest_workers(raw: DataFrame) -> DataFrame:
    """Typed worker rows, one per input row."""
    return raw.select(
        "worker_id",
        "establishment_id",
        parse_compact_date("import_date").alias("import_date"),
        trimmed("main_job_role").alias("main_job_role"),
        blank_to_null("employment_status").alias("employment_status"),
        to_double("contracted_hours").alias("contracted_hours"),
        parse_date("start_date", DAY_FIRST_DATE).alias("start_date"),
        "last_updated",
    )


def resolve_unknown_roles(workers: DataFrame, role_col: str = "main_job_role") -> DataFrame:
    """Replace unknown roles with the worker's nearest known role in time.

    An unknown role takes the known role of the worker's latest strictly
    earlier export; failing that, of the earliest later export.  Rows of
    workers who never had a known role are dropped.

    The windows are per worker (a worker has one row per yearly export), so
    partitions stay small however skewed the workplaces are.  Several rows of
    one worker on the same date are ordered by their role to make the choice
    deterministic.
    """
    workers = spread(workers, "worker_id", "import_date")
    known = F.when(F.col(role_col) != UNKNOWN_ROLE, F.col(role_col))
    # Per worker and date, one representative known role, so that "earlier"
    # and "later" can be strict with respect to the date.
    per_date = (
        workers.select("worker_id", "import_date", known.alias("_known"))
        .groupBy("worker_id", "import_date")
        .agg(F.min("_known").alias("_known"))
    )
    w = Window.partitionBy("worker_id").orderBy("import_date")
    before = F.last("_known", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("_known", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    fill = per_date.select(
        "worker_id", "import_date", F.coalesce(before, after).alias("_fill")
    )
    return (
        workers.join(fill, ["worker_id", "import_date"], "left")
        .withColumn(role_col, F.coalesce(known, F.col("_fill")))
        .where(F.col(role_col).isNotNull())
        .drop("_fill")
    )


def keep_workers_with_workplace(workers: DataFrame, workplace_keys: DataFrame) -> DataFrame:
    """Worker rows whose (establishment_id, import_date) appear in the workplace export."""
    return workers.join(
        workplace_keys.select("establishment_id", "import_date"), ["establishment_id", "import_date"], "left_semi"
    )


def role_count_maps(workers: DataFrame, role_code: Column) -> DataFrame:
    """Per account and export one map from role code to its number of records, ``role_counts``.

    Counting is a partial aggregate, so the hot account holding a large share
    of all records is collapsed on the map side.  Records without a role code
    count for none.
    """
    counts = workers.groupBy("establishment_id", "import_date", role_code.alias("role_code")).agg(F.count("*").alias("n"))
    pairs = F.collect_list(F.when(F.col("role_code").isNotNull(), F.struct("role_code", "n")))
    return counts.groupBy("establishment_id", "import_date").agg(F.map_from_entries(pairs).alias("role_counts"))


def role_counts_per_workplace(workers: DataFrame, role_codes: DataFrame) -> DataFrame:
    """Workers per (establishment, export, role) with zeros for unreported roles.

    Each account's map of counts is looked up for every role of the small role
    list, so the records are read once and no counts are joined.
    """
    codes = role_codes.select(F.col("role_code").cast("int").alias("role_code")).distinct()
    count = F.coalesce(F.try_element_at("role_counts", F.col("role_code")), F.lit(0))
    maps = role_count_maps(workers, F.col("main_job_role").try_cast("int"))
    return maps.crossJoin(F.broadcast(codes)).withColumn("worker_count", count.cast("bigint")).drop("role_counts")
