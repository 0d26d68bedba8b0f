"""Capacity-tracker submissions: monthly staffing counts per place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.parsing import ISO_DATE, month_start, parse_date, to_int
from panelspark.operators.dedupe import latest_by
from panelspark.sources.tables import read_table

COUNT_COLUMNS = (
    "nurses_employed",
    "care_workers_employed",
    "non_care_workers_employed",
    "agency_staff",
    "service_users",
    "hours_paid",
)
STAFF_COLUMNS = ("nurses_employed", "care_workers_employed", "non_care_workers_employed")
# Plausible range of a single monthly staff count.
COUNT_MIN, COUNT_MAX = 0, 1000


def read_tracker_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tracker_returns")


def total_of(cols) -> Column:
    """Sum of the columns, null if any of them is null."""
    total = None
    for c in cols:
        total = F.col(c) if total is None else total + F.col(c)
    return total


def ingest_tracker(raw: DataFrame) -> DataFrame:
    """Typed tracker rows, one per submission."""
    typed = raw.select(
        "location_id",
        "tracker_kind",
        parse_date("report_date", ISO_DATE).alias("report_date"),
        *[to_int(c).alias(c) for c in COUNT_COLUMNS if c in raw.columns],
        "submitted_at",
    )
    return typed.select(*typed.columns[:-1], total_of(STAFF_COLUMNS).alias("total_employed"), "submitted_at")


def clean_tracker(raw: DataFrame) -> DataFrame:
    """One bounded figure set per place and month, from its latest submission."""
    monthly = raw.withColumn("report_month", month_start(parse_date("report_date", ISO_DATE)))
    latest = latest_by(
        monthly,
        ["location_id", "report_month"],
        ["submitted_at"],
        columns=["tracker_kind", *[c for c in COUNT_COLUMNS if c != "hours_paid"], "submitted_at"],
    )
    bounded = [
        F.when(to_int(c).between(COUNT_MIN, COUNT_MAX), to_int(c)).alias(c)
        for c in COUNT_COLUMNS
        if c != "hours_paid"
    ]
    return latest.select("location_id", "report_month", "tracker_kind", *bounded, "submitted_at").withColumn(
        "total_employed", total_of(STAFF_COLUMNS)
    ).select(
        "location_id",
        "report_month",
        "tracker_kind",
        *[c for c in COUNT_COLUMNS if c != "hours_paid"],
        "total_employed",
        "submitted_at",
    )
