"""Cleaning the merged panel before imputation.

``clean_panel`` repairs the place class and capacity, keeps one workplace
posts figure, removes workplace figures reported for a whole provider by one
account, clamps implausible care-home posts-per-bed ratios per capacity band,
and cleans tracker totals (ratio bounds, long repetitions, distance from the
place's own median).  Each step adds a column; the raw figures stay so that
every change can be traced through a filtering-rule label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.parsing import parse_compact_date
from panelspark.operators.outliers import null_far_from_median, null_long_repetitions
from panelspark.plans.grouped_providers import (
    history_of,
    mark_whole_providers,
    only_accounts,
    return_means,
    stated_posts,
    whole_provider_rows,
    write_grouped_provider_history,
)
from panelspark.plans.ingest import repeat_limit_days
from panelspark.plans.panel import enrich_panel, merged_panel_full, registered_places
from panelspark.plans.registry import bed_band, fill_over_time, full_snapshots, primary_service
from panelspark.session import cut_lineage, shuffled, spread
from panelspark.sources.registry import read_registry_deltas

# Winsorising care-home posts per bed.
WINSOR_PERCENTILES = (0.025, 0.975)
WINSOR_MIN_RATIO_FLOOR = 0.75
WINSOR_MAX_RATIO_FLOOR = 5.0
# Tracker care-home staff per bed outside these bounds is implausible.
TRACKER_RATIO_BOUNDS = (0.66, 6.0)
LONGITUDINAL_QUANTILE = 0.999

POPULATED, MISSING = "populated", "missing data"


def panel_with_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged panel keeping the register columns that tell double registrations."""
    return merged_panel_full(spark, base_dir, extra=["postal_code", "registration_date"])


def repair_classes(states: DataFrame) -> DataFrame:
    """Fill class, beds and services over time, derive the primary service, fill beds.

    ``states`` has a row for each state of a place in the register, and in
    ``months`` the number of months that it lasted.
    """
    filled = fill_over_time(states, "location_id", "source_import_date", ["care_home", "number_of_beds", "services_offered"])
    filled = filled.withColumn("primary_service_type", primary_service("services_offered"))
    place = Window.partitionBy("location_id")
    known = (F.col("care_home") == "Y") & F.col("number_of_beds").isNotNull()
    beds = F.sum(F.when(known, F.col("number_of_beds").cast("double") * F.col("months"))).over(place)
    mean_beds = (beds / F.sum(F.when(known, F.col("months"))).over(place)).cast("int")
    fill = (F.col("care_home") == "Y") & F.col("number_of_beds").isNull()
    return filled.withColumn("number_of_beds", F.when(fill, mean_beds).otherwise(F.col("number_of_beds"))).withColumn(
        "beds_band", bed_band()
    )


def repaired_panel(spark: SparkSession, base_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """The merged panel with repaired classes and capacity.

    Only registered states count.  They are repaired before they are repeated
    for every month, so that the panel carries no more than its own columns.
    ``facts`` has one row per place, and joins there too.
    """
    deltas = read_registry_deltas(spark, base_dir).withColumn("services_offered", F.transform("services", lambda s: s["name"]))
    columns = ["provider_id", "registration_status", "location_type", "care_home", "number_of_beds", "services_offered"]

    def repair(states: DataFrame) -> DataFrame:
        repaired = repair_classes(registered_places(states)).drop("registration_status", "location_type", "last_updated", "services_offered")
        return repaired if facts is None else repaired.join(shuffled(facts), "location_id", "left")

    return enrich_panel(spark, base_dir, full_snapshots(deltas, columns, prepare=repair))


def flag_grouped_providers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The repaired panel with ``grouped_provider``, whether a place's account reports for its whole provider, and its history.

    The panel is dealt by place.
    """
    panel = cut_lineage(repaired_panel(spark, base_dir, return_means(spark, base_dir)))
    hits = cut_lineage(whole_provider_rows(stated_posts(spark, base_dir, only_accounts(panel))))
    flagged = mark_whole_providers(spread(panel, "location_id"), hits).withColumnRenamed("whole_provider", "grouped_provider").drop("locations")
    return flagged, history_of(hits, panel)


def winsorise_posts_per_bed(df: DataFrame, posts: str, out: str) -> DataFrame:
    """Clamp care-home posts per bed to per-band bounds.

    Expected posts = beds x mean ratio of the band; the standardised residual
    (x - e) / sqrt(e) is compared with its 2.5% and 97.5% percentiles over
    care homes of the same primary service class.  The bounds of a band are
    the smallest and largest ratio among in-range rows, but the lower is at
    least 0.75 and the upper at least 5.0.  Percentiles are approximate (relative rank error 1e-4) so
    that no class is gathered into one task.
    """
    ch = (F.col("care_home") == "Y") & F.col(posts).isNotNull() & (F.col("number_of_beds") > 0)
    ratio = F.try_divide(F.col(posts), F.col("number_of_beds"))
    # Means, percentiles and bounds only read the homes with known posts: written once, what led to them isn't repeated.
    homes = cut_lineage(df.where(ch).select("beds_band", "primary_service_type", "number_of_beds", posts, ratio.alias("_ratio")))
    band_mean = homes.groupBy("beds_band").agg(F.avg("_ratio").alias("_band_mean"))
    homes = homes.join(F.broadcast(band_mean), "beds_band", "left")
    expected = F.col("number_of_beds") * F.col("_band_mean")
    homes = homes.withColumn("_resid", F.when(expected > 0, F.try_divide(F.col(posts) - expected, F.sqrt(expected))))
    lo_p, hi_p = WINSOR_PERCENTILES
    cuts = homes.groupBy("primary_service_type").agg(
        F.percentile_approx("_resid", lo_p, 10000).alias("_lo"), F.percentile_approx("_resid", hi_p, 10000).alias("_hi")
    )
    homes = homes.join(F.broadcast(cuts), "primary_service_type", "left")
    in_range = (F.col("_resid") >= F.col("_lo")) & (F.col("_resid") <= F.col("_hi"))
    bounds = (
        homes.where(in_range)
        .groupBy("beds_band")
        .agg(F.min("_ratio").alias("_min_r"), F.max("_ratio").alias("_max_r"))
        .select(
            "beds_band",
            F.greatest("_min_r", F.lit(WINSOR_MIN_RATIO_FLOOR)).alias("_min_r"),
            F.greatest("_max_r", F.lit(WINSOR_MAX_RATIO_FLOOR)).alias("_max_r"),
        )
    )
    staged = df.join(F.broadcast(bounds), "beds_band", "left")
    clamped = F.least(F.greatest(ratio, F.col("_min_r")), F.col("_max_r")) * F.col("number_of_beds")
    return staged.withColumn(out, F.when(ch & F.col("_min_r").isNotNull(), clamped).otherwise(F.col(posts))).drop("_min_r", "_max_r")


def clean_tracker_totals(df: DataFrame) -> DataFrame:
    """Tracker totals: ratio bounds for care homes, repetition and median rules.

    Give ``df`` dealt by place over enough partitions, see ``spread``.
    """
    lo, hi = TRACKER_RATIO_BOUNDS
    ratio = F.try_divide(F.col("tracker_total_employed"), F.col("number_of_beds"))
    bounded = F.when(
        (F.col("care_home") != "Y") | F.col("number_of_beds").isNull() | (F.col("number_of_beds") <= 0) | ratio.between(lo, hi),
        F.col("tracker_total_employed"),
    )
    staged = df.withColumn("_trk", bounded).withColumn(
        "_kind", F.when(F.col("care_home") == "Y", "care_home").otherwise("community")
    )
    staged = null_long_repetitions(
        staged, ["location_id"], "snapshot_date", "_trk", repeat_limit_days("_trk", "_kind"), "_days", "_trk2"
    )
    staged = null_far_from_median(
        staged, ["location_id"], ["_kind"], "_trk2", LONGITUDINAL_QUANTILE, "_median", "tracker_total_employed_cleaned"
    )
    return staged.drop("_trk", "_trk2", "_days", "_median", "_kind")


def clean_panel_frames(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    flagged, history = flag_grouped_providers(spark, base_dir)
    staged = flagged.withColumn(
        "_posts_ungrouped", F.when(~F.col("grouped_provider"), F.col("workplace_posts"))
    )
    staged = winsorise_posts_per_bed(staged, "_posts_ungrouped", "workplace_posts_cleaned")
    staged = staged.withColumn(
        "workplace_posts_rule",
        F.when(F.col("workplace_posts").isNull(), MISSING)
        .when(F.col("grouped_provider"), "nulled: grouped provider")
        .when(F.col("workplace_posts_cleaned") != F.col("workplace_posts"), "winsorised")
        .otherwise(POPULATED),
    ).drop("_posts_ungrouped")
    cleaned = clean_tracker_totals(staged)
    return cleaned, history


def clean_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned, _ = clean_panel_frames(spark, base_dir)
    return cleaned.select(
        "location_id",
        "snapshot_date",
        "provider_id",
        "care_home",
        "primary_service_type",
        "number_of_beds",
        "beds_band",
        "establishment_id",
        "workplace_posts",
        "workplace_posts_cleaned",
        "workplace_posts_rule",
        "grouped_provider",
        "return_mean",
        "tracker_total_employed",
        "tracker_total_employed_cleaned",
    )


def grouped_provider_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows with posts nulled where one account reports for a whole provider."""
    flagged, _ = flag_grouped_providers(spark, base_dir)
    return flagged.select(
        "location_id",
        "snapshot_date",
        "provider_id",
        "care_home",
        "workplace_posts",
        "grouped_provider",
        F.when(~F.col("grouped_provider"), F.col("workplace_posts")).alias("workplace_posts_cleaned"),
    )


def write_clean_panel(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the cleaned panel by month, and add this run's version of the history of whole-provider accounts."""
    clean_panel(spark, base_dir).write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{out_path}/panel")
    write_grouped_provider_history(spark, base_dir, f"{out_path}/grouped_providers")


def winsorise_ratio_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = cut_lineage(repaired_panel(spark, base_dir))
    out = winsorise_posts_per_bed(panel, "workplace_posts", "workplace_posts_winsorised")
    return out.where(F.col("care_home") == "Y").select(
        "location_id",
        "snapshot_date",
        "primary_service_type",
        "number_of_beds",
        "beds_band",
        "workplace_posts",
        "workplace_posts_winsorised",
    )


def dual_registration_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per care-home site registered twice in the same month.

    Two care-home registrations at the same cleaned postcode and provider in
    one snapshot month are one site: their workplace figures are shared
    (the known figure fills the missing one) and the registration with the
    earliest registration date is kept (ties: smaller place id).
    """
    panel = panel_with_register(spark, base_dir).withColumn(
        "_site", F.upper(F.regexp_replace("postal_code", r"\s", ""))
    ).withColumn("_reg", parse_compact_date("registration_date"))
    site = ["snapshot_date", "_site", "provider_id"]
    is_ch = (F.col("care_home") == "Y") & F.col("_site").isNotNull()
    # Only care homes share: another service at the address has staff of its own.
    w = Window.partitionBy(*site, "care_home")
    shared = panel.withColumn(
        "workplace_posts",
        F.when(is_ch, F.coalesce(F.col("workplace_posts"), F.max("workplace_posts").over(w))).otherwise(
            F.col("workplace_posts")
        ),
    ).withColumn(
        "tracker_total_employed",
        F.when(is_ch, F.coalesce(F.col("tracker_total_employed"), F.max("tracker_total_employed").over(w))).otherwise(
            F.col("tracker_total_employed")
        ),
    )
    rank = F.row_number().over(Window.partitionBy(*site, F.col("care_home")).orderBy(F.col("_reg").asc_nulls_last(), "location_id"))
    kept = shared.withColumn("_rank", F.when(is_ch, rank).otherwise(F.lit(1))).where(F.col("_rank") == 1)
    return kept.select(
        "location_id",
        "snapshot_date",
        "provider_id",
        "care_home",
        "postal_code",
        "number_of_beds",
        "workplace_posts",
        "tracker_total_employed",
    )
