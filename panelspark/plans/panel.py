"""The monthly place panel and the jobs built directly on it.

``merge_panel`` is the backbone of the estimates: every registered social
care place at every register snapshot month, with the workplace export and
tracker month aligned as of that date.  Alignment is computed once on the
distinct dates, then applied with equi-joins on (place, aligned date), so
no range join ever touches the large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.parsing import ISO_DATE, blank_to_null, month_start, parse_compact_date, parse_date, to_int
from panelspark.operators.asof import align_dates
from panelspark.plans.registry import full_snapshots
from panelspark.session import shuffled, spread
from panelspark.sources import registry as reg
from panelspark.sources import tracker, workplace

REGISTERED = "Registered"
SOCIAL_CARE = "Social Care Org"

PANEL_COLUMNS = [
    "location_id",
    "snapshot_date",
    "care_home",
    "number_of_beds",
    "workplace_date",
    "establishment_id",
    "total_staff",
    "workplace_posts",
    "tracker_month",
    "tracker_total_employed",
]


def register_snapshots(spark: SparkSession, base_dir: str, extra=(), prepare=None) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir)
    cols = ["provider_id", "registration_status", "location_type", "care_home", "number_of_beds", "local_authority"]
    return full_snapshots(deltas, cols + [c for c in extra if c not in cols], prepare)


def registered_places(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(
        (F.col("registration_status") == REGISTERED) & (F.col("location_type") == SOCIAL_CARE)
    )


def workplace_for_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workplace rows usable for matching: unique location per export, typed."""
    raw = workplace.read_workplace_returns(spark, base_dir)
    typed = raw.select(
        "establishment_id",
        parse_compact_date("import_date").alias("import_date"),
        blank_to_null("location_id").alias("location_id"),
        workplace.total_staff().alias("total_staff"),
        to_int(blank_to_null("worker_records")).alias("worker_records"),
    )
    unique = workplace.remove_duplicate_locations(typed)
    posts, _ = workplace.agreeing_posts()
    return unique.where(F.col("location_id").isNotNull()).select(
        "location_id",
        F.col("import_date").alias("workplace_date"),
        "establishment_id",
        "total_staff",
        posts.alias("workplace_posts"),
    )


def register_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot dates of the register: a one-column scan of the deltas."""
    return reg.read_registry_deltas(spark, base_dir).select(parse_compact_date("import_date").alias("snapshot_date"))


def workplace_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return workplace.read_workplace_returns(spark, base_dir).select(
        parse_compact_date("import_date").alias("workplace_date")
    )


def tracker_months(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tracker.read_tracker_returns(spark, base_dir)
    return raw.select(month_start(parse_date("report_date", ISO_DATE)).alias("tracker_month"))


def enrich_panel(spark: SparkSession, base_dir: str, panel: DataFrame) -> DataFrame:
    """Add the aligned workplace and tracker figures to panel rows.

    The date alignment runs on the distinct dates of the raw files (cheap
    column scans).  The figures take on the panel dates that they are for, so
    that both join on (place, panel date) and the panel is shuffled once, over
    all shuffle partitions: its rows compress so well that few tasks would
    otherwise sort them all.
    """
    wp = workplace_for_panel(spark, base_dir)
    trk = tracker.clean_tracker(tracker.read_tracker_returns(spark, base_dir)).select(
        "location_id", F.col("report_month").alias("tracker_month"), F.col("total_employed").alias("tracker_total_employed")
    )
    dates = register_dates(spark, base_dir)
    wp_dates = align_dates(dates, "snapshot_date", workplace_dates(spark, base_dir), "workplace_date", "workplace_date")
    trk_dates = align_dates(dates, "snapshot_date", tracker_months(spark, base_dir), "tracker_month", "tracker_month")
    key = ["location_id", "snapshot_date"]
    dated = panel.join(F.broadcast(wp_dates), "snapshot_date", "left").join(F.broadcast(trk_dates), "snapshot_date", "left")
    return (
        spread(dated, *key)
        .join(shuffled(wp.join(F.broadcast(wp_dates), "workplace_date").drop("workplace_date")), key, "left")
        .join(shuffled(trk.join(F.broadcast(trk_dates), "tracker_month").drop("tracker_month")), key, "left")
    )


def merged_panel_full(spark: SparkSession, base_dir: str, extra=(), prepare=None) -> DataFrame:
    """The merged panel with the register columns kept for later stages.

    ``prepare`` gets the registered states before they are repeated for every
    month, see ``deltas_to_snapshots``.
    """

    def registered(states: DataFrame) -> DataFrame:
        return registered_places(states) if prepare is None else prepare(registered_places(states))

    return enrich_panel(spark, base_dir, register_snapshots(spark, base_dir, extra, registered))


def merge_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return merged_panel_full(spark, base_dir).select(*PANEL_COLUMNS)


def write_merge_panel(spark: SparkSession, base_dir: str, out_path: str) -> int:
    """Write the panel partitioned by snapshot date and check its row count."""
    panel = merged_panel_full(spark, base_dir)
    panel.select(*PANEL_COLUMNS).write.mode("overwrite").partitionBy("snapshot_date").parquet(out_path)
    written = spark.read.parquet(out_path).count()
    expected = registered_places(register_snapshots(spark, base_dir)).count()
    if written != expected:
        raise ValueError(f"panel has {written} rows, register has {expected}")
    return written


def asof_date_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir).select(parse_compact_date("import_date").alias("register_date"))
    wp = workplace.read_workplace_returns(spark, base_dir).select(
        parse_compact_date("import_date").alias("workplace_date")
    )
    return align_dates(deltas, "register_date", wp, "workplace_date", "aligned_date")


def coverage_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = register_snapshots(spark, base_dir).where(F.col("registration_status") == REGISTERED)
    wp = workplace.read_workplace_returns(spark, base_dir).select(
        "establishment_id",
        parse_compact_date("import_date").alias("aligned_date"),
        blank_to_null("location_id").alias("location_id"),
    )
    accounts = (
        wp.where(F.col("location_id").isNotNull())
        .groupBy("location_id", "aligned_date")
        .agg(F.count_distinct("establishment_id").alias("accounts"))
    )
    dates = align_dates(register_dates(spark, base_dir), "snapshot_date", wp, "aligned_date", "aligned_date")
    return (
        snaps.join(F.broadcast(dates), "snapshot_date", "left")
        .join(accounts, ["location_id", "aligned_date"], "left")
        .select(
            "location_id",
            "snapshot_date",
            "local_authority",
            "aligned_date",
            F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"),
            (F.coalesce(F.col("accounts"), F.lit(0)) > 0).alias("in_workplace_data"),
        )
    )


def coverage_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    cov = coverage_merge(spark, base_dir)
    per_area = cov.groupBy("local_authority", "snapshot_date").agg(
        F.count(F.lit(1)).alias("places"),
        F.count(F.when(F.col("in_workplace_data"), 1)).alias("covered"),
    ).withColumn("coverage", F.col("covered") / F.col("places"))
    w = Window.partitionBy("local_authority").orderBy("snapshot_date")
    return per_area.withColumn("coverage_change", F.col("coverage") - F.lag("coverage").over(w)).select(
        "local_authority", "snapshot_date", "places", "covered", "coverage", "coverage_change"
    )


def area_engagement_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area and month the places that won or lost a workplace account, and those that won one since January.

    A place is compared with its own month before, whatever area it was in
    then.  One that leaves the register counts as no loss.
    """
    place = Window.partitionBy("location_id").orderBy("snapshot_date")
    covered = F.col("in_workplace_data")
    before = F.coalesce(F.lag("in_workplace_data").over(place), F.lit(False))
    changes = coverage_merge(spark, base_dir).select(
        "local_authority", "snapshot_date", (covered & ~before).cast("int").alias("_gain"), (~covered & before).cast("int").alias("_loss")
    )
    monthly = changes.groupBy("local_authority", "snapshot_date").agg(F.sum("_gain").alias("new_registrations"), F.sum("_loss").alias("_lost"))
    year = Window.partitionBy("local_authority", F.year("snapshot_date")).orderBy("snapshot_date")
    return monthly.select(
        "local_authority",
        "snapshot_date",
        (F.col("new_registrations") - F.col("_lost")).alias("accounts_change"),
        "new_registrations",
        F.sum("new_registrations").over(year).alias("new_registrations_ytd"),
    )


def archive_estimates(spark: SparkSession, base_dir: str, run_time=None) -> DataFrame:
    """Annual (April) and recent monthly panel rows, stamped with the run time.

    Recent rows are those from 1 April of the financial year holding the
    latest snapshot; earlier years keep only their April rows.
    """
    panel = merge_panel(spark, base_dir).select("location_id", "snapshot_date")
    stamp = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    latest = panel.agg(F.max("snapshot_date").alias("_m"))
    start = F.make_date(F.year("_m") - F.when(F.month("_m") < 4, 1).otherwise(0), F.lit(4), F.lit(1))
    bounds = latest.select(start.alias("_a"))
    return (
        panel.crossJoin(F.broadcast(bounds))
        .where((F.col("snapshot_date") >= F.col("_a")) | (F.month("snapshot_date") == 4))
        .select(
            "location_id",
            "snapshot_date",
            F.date_format(stamp, "dd").alias("archive_day"),
            F.date_format(stamp, "MM").alias("archive_month"),
            F.date_format(stamp, "yyyy").alias("archive_year"),
            F.date_format(stamp, "yyyy-MM-dd HH:mm").alias("archive_timestamp"),
        )
    )


def write_archive(df: DataFrame, out_path: str) -> None:
    df.write.mode("append").partitionBy("archive_year", "archive_month", "archive_day", "archive_timestamp").parquet(
        out_path
    )


def provider_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    from panelspark.sources.annual import clean_annual_returns, read_annual_returns

    panel = merged_panel_full(spark, base_dir)
    returns = (
        clean_annual_returns(read_annual_returns(spark, base_dir))
        .groupBy("location_id")
        .agg(F.avg("people_directly_employed").alias("_return_mean"))
    )
    return (
        panel.join(returns, "location_id", "left")
        .groupBy("provider_id", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("locations"),
            F.count("establishment_id").alias("with_account"),
            F.count("workplace_posts").alias("with_posts"),
            F.sum("number_of_beds").cast("bigint").alias("beds"),
            F.count("_return_mean").alias("return_count"),
            F.sum("_return_mean").alias("return_sum"),
        )
    )
