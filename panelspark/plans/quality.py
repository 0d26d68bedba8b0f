"""Data-quality checks of the published tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.parsing import parse_compact_date, trimmed
from panelspark.operators.quality import count_failures, duplicate_key_rows, report, run_rules, write_and_check
from panelspark.plans.panel import REGISTERED, SOCIAL_CARE, merge_panel, register_snapshots, registered_places
from panelspark.plans.registry import registry_delta_flatten, registry_fill_over_time
from panelspark.sources.registry import latest_delta_per_import, read_registry_deltas
from panelspark.sources.tables import read_table
from panelspark.sources.worker import EMPLOYMENT_STATUSES, UNKNOWN_ROLE, read_worker_records

HOURS_MIN, HOURS_MAX = 0.0, 100.0


def validate_panel_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = merge_panel(spark, base_dir)
    expected = registered_places(register_snapshots(spark, base_dir)).agg(F.count("*"))
    rows = count_failures(
        panel,
        {
            "care_home_complete": F.col("care_home").isNull(),
            "care_home_in_set": F.col("care_home").isNotNull() & ~F.col("care_home").isin("Y", "N"),
            "beds_min": (F.col("care_home") == "Y") & (F.col("number_of_beds") < 1),
            "posts_min": F.col("workplace_posts") < 1,
        },
        unique=["location_id", "snapshot_date"],
        expected=expected,
    )
    return report(rows)


def write_validate_panel_rules(spark: SparkSession, base_dir: str, out_path: str) -> None:
    write_and_check(validate_panel_rules(spark, base_dir), out_path)


def validate_worker_records(spark: SparkSession, base_dir: str) -> DataFrame:
    workers = read_worker_records(spark, base_dir)
    codes = read_table(spark, base_dir, "role_codes").select(
        F.col("role_code").cast("string").alias("_code")
    ).distinct()
    role = trimmed("main_job_role")
    staged = workers.join(F.broadcast(codes), role == F.col("_code"), "left")
    hours_text = trimmed("contracted_hours")
    hours = hours_text.try_cast("double")
    present = F.col("contracted_hours").isNotNull() & (hours_text != "")
    rows = count_failures(
        staged,
        {
            "worker_id_complete": F.col("worker_id").isNull(),
            "establishment_id_complete": F.col("establishment_id").isNull(),
            "role_in_set": (role != UNKNOWN_ROLE) & F.col("_code").isNull(),
            "status_in_set": F.col("employment_status").isNotNull()
            & ~F.col("employment_status").isin(*EMPLOYMENT_STATUSES),
            "hours_in_range": present & (hours.isNull() | (hours < HOURS_MIN) | (hours > HOURS_MAX)),
        },
    )
    return report(rows, duplicate_key_rows(workers, ["worker_id", "import_date"]))


def write_validate_worker_records(spark: SparkSession, base_dir: str, out_path: str) -> None:
    write_and_check(validate_worker_records(spark, base_dir), out_path)


def validate_registry_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules of the full register snapshots: unique keys, required columns, status set."""
    from panelspark.plans.registry import registry_full_snapshots

    snaps = registry_full_snapshots(spark, base_dir)
    return run_rules(
        snaps,
        {
            "unique": ["snapshot_date", "location_id"],
            "complete": ["snapshot_date", "location_id", "registration_status"],
            "in_set": {"registration_status": ["Registered", "Deregistered"], "care_home": (["Y", "N"], True)},
            "expression": {"source_not_after_snapshot": "source_import_date <= snapshot_date"},
        },
    )


def validate_clean_tracker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules of the cleaned tracker: one row per place and month, bounded counts."""
    from panelspark.plans.ingest import clean_tracker

    clean = clean_tracker(spark, base_dir)
    counts = ["nurses_employed", "care_workers_employed", "non_care_workers_employed", "agency_staff", "service_users"]
    return run_rules(
        clean,
        {
            "unique": ["location_id", "report_month"],
            "complete": ["location_id", "report_month", "tracker_kind"],
            "min": {c: 0 for c in counts},
            "max": {c: 1000 for c in counts},
            "expression": {
                "total_is_sum": "total_employed is null or "
                "total_employed = nurses_employed + care_workers_employed + non_care_workers_employed"
            },
        },
    )


def validate_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules of the filled-posts estimates: keys, positive estimates, known sources."""
    from panelspark.plans.estimates import ESTIMATE_PRIORITY, estimate_filled_posts

    est = estimate_filled_posts(spark, base_dir)
    return run_rules(
        est,
        {
            "unique": ["location_id", "snapshot_date"],
            "min": {"estimate_filled_posts": 0},
            "in_set": {"estimate_source": ([label for _, label in ESTIMATE_PRIORITY], True)},
            "expression": {"source_when_estimate": "(estimate_filled_posts is null) = (estimate_source is null)"},
        },
    )


ID_LENGTHS = (3, 14)


def validate_clean_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules of the register's registered social-care places, with class, beds and services filled over time."""
    flat = registry_delta_flatten(spark, base_dir).drop("care_home", "number_of_beds", "services_offered")
    types = latest_delta_per_import(read_registry_deltas(spark, base_dir).select("location_id", "import_date", "last_updated", "location_type"))
    types = types.select("location_id", parse_compact_date("import_date").alias("import_date"), "location_type")
    key = ["location_id", "import_date"]
    places = flat.join(registry_fill_over_time(spark, base_dir), key).join(types, key)
    places = places.where((F.col("registration_status") == REGISTERED) & (F.col("location_type") == SOCIAL_CARE))

    def has_blank(column: str):
        return F.exists(column, lambda name: name.isNull() | (name == ""))

    def bad_length(column: str):
        return ~F.length(column).between(*ID_LENGTHS)

    names = ["services_offered", "specialisms_offered", "activities_offered", "registered_manager_names"]
    rows = count_failures(
        places,
        {
            "provider_complete": F.col("provider_id").isNull(),
            "services_complete": F.col("services_offered").isNull(),
            "activities_complete": F.col("activities_offered").isNull(),
            "names_filled": reduce(or_, [F.coalesce(has_blank(c), F.lit(False)) for c in names]),
            "location_id_length": bad_length("location_id"),
            "provider_id_length": bad_length("provider_id"),
            "care_home_in_set": ~F.coalesce(F.col("care_home").isin("Y", "N"), F.lit(False)),
            "beds_min": F.col("number_of_beds") < 0,
        },
    )
    values = places.agg((F.count_distinct("care_home") != 2).cast("int").alias("failing_rows")).select(F.lit("care_home_values").alias("rule"), "failing_rows")
    return report(rows, values)


def write_validate_clean_register(spark: SparkSession, base_dir: str, out_path: str) -> None:
    write_and_check(validate_clean_register(spark, base_dir), out_path)
