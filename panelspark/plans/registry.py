"""Register jobs: typed deltas, full snapshots and the cleaned register."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.parsing import parse_compact_date
from panelspark.operators.dedupe import latest_by
from panelspark.operators.snapshots import delta_states, deltas_to_snapshots
from panelspark.session import shuffled
from panelspark.sources import registry as reg

SNAPSHOT_COLUMNS = [
    "snapshot_date",
    "location_id",
    "source_import_date",
    "provider_id",
    "registration_status",
    "care_home",
    "number_of_beds",
    "postal_code",
    "last_updated",
]

# Capacity bands on bed counts: left-closed lower bounds of bands 0..8.
BED_BAND_LOWER_BOUNDS = [0, 1, 3, 5, 10, 15, 20, 25, 50]

# Services that make a place a care home, in order of precedence.
CARE_HOME_SERVICES = [
    ("Care home with nursing", "care_home_with_nursing"),
    ("Care home without nursing", "care_home_only"),
]
NON_RESIDENTIAL = "non_residential"

# Specialisms classified per place.
SPECIALISMS = [
    ("Dementia", "specialism_dementia"),
    ("Learning disabilities", "specialism_learning_disabilities"),
    ("Mental health", "specialism_mental_health"),
]


def full_snapshots(
    deltas: DataFrame, columns: Sequence[str], prepare: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Full register snapshots holding ``columns`` of each place's latest delta.

    Only the requested columns enter the de-duplication payload, so the heavy
    nested rating and contact structures are not carried unless asked for.
    ``prepare`` works on the states before they are repeated for every month,
    see ``deltas_to_snapshots``.
    """
    typed = _dated_deltas(deltas, columns)
    # Dates straight from the delta files: a one-column scan, not a re-run of
    # the de-duplication above.
    dates = deltas.select(parse_compact_date("import_date").alias("source_import_date"))
    return deltas_to_snapshots(
        typed, "location_id", "source_import_date", snapshot_dates=dates, delta_dates=dates, prepare=prepare
    )


def _dated_deltas(deltas: DataFrame, columns: Sequence[str]) -> DataFrame:
    cols = [c for c in columns if c not in ("location_id", "import_date", "last_updated")]
    one = latest_by(
        deltas.select("location_id", "import_date", "last_updated", *cols),
        ["location_id", "import_date"],
        ["last_updated"],
    )
    return one.withColumn("source_import_date", parse_compact_date("import_date")).drop("import_date")


def register_states(deltas: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``full_snapshots`` with one row for all the months that a state lasted, see ``delta_states``."""
    dates = deltas.select(parse_compact_date("import_date").alias("source_import_date"))
    return delta_states(_dated_deltas(deltas, columns), "location_id", "source_import_date", dates, dates)


def registry_full_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir)
    snaps = full_snapshots(
        deltas, ["provider_id", "registration_status", "care_home", "number_of_beds", "postal_code"]
    )
    return snaps.select(*SNAPSHOT_COLUMNS)


def registry_delta_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.flatten_deltas(reg.read_registry_deltas(spark, base_dir))


def provider_delta_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.flatten_provider_deltas(reg.read_provider_deltas(spark, base_dir))


def provider_full_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_provider_deltas(spark, base_dir)
    one = latest_by(
        deltas.select(
            "provider_id",
            "import_date",
            "provider_name",
            "brand_id",
            "registration_status",
            F.coalesce(F.size("location_ids"), F.lit(0)).cast("int").alias("location_count"),
        ),
        ["provider_id", "import_date"],
        [F.col("provider_name")],
    ).withColumn("source_import_date", parse_compact_date("import_date"))
    dates = deltas.select(parse_compact_date("import_date").alias("source_import_date"))
    snaps = deltas_to_snapshots(
        one.drop("import_date"), "provider_id", "source_import_date", snapshot_dates=dates, delta_dates=dates
    )
    return snaps.select(
        "snapshot_date",
        "provider_id",
        "source_import_date",
        "provider_name",
        "brand_id",
        "registration_status",
        "location_count",
    )


def latest_rows(deltas: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per place the delta with the greatest import date, then last_updated."""
    cols = [c for c in columns if c not in ("location_id",)]
    return latest_by(
        deltas.select("location_id", "import_date", "last_updated", *[c for c in cols if c not in ("import_date", "last_updated")]),
        ["location_id"],
        [parse_compact_date("import_date"), F.col("last_updated")],
    )


def registry_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir)
    last = deltas.agg(F.max(parse_compact_date("import_date")).alias("snapshot_date"))
    rows = latest_rows(deltas, ["registration_status", "deregistration_date", "location_type"])
    return rows.crossJoin(last).select(
        "snapshot_date",
        "location_id",
        "registration_status",
        parse_compact_date("deregistration_date").alias("deregistration_date"),
        "location_type",
    )


def retention_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep recent snapshot dates and only quarter months before them.

    The cut-off is the start of the financial year (1 April) containing the
    latest date, minus two years.
    """
    dates = reg.read_registry_deltas(spark, base_dir).select(
        parse_compact_date("import_date").alias("import_date")
    ).where("import_date is not null").distinct()
    latest = dates.agg(F.max("import_date").alias("_t"))
    fy_start = F.make_date(
        F.year("_t") - F.when(F.month("_t") < 4, 1).otherwise(0), F.lit(4), F.lit(1)
    )
    cutoff = latest.select(F.add_months(fy_start, -24).alias("_c"))
    return (
        dates.crossJoin(cutoff)
        .where((F.col("import_date") >= F.col("_c")) | F.month("import_date").isin(1, 4, 7, 10))
        .select("import_date")
    )


def imputed_registration_dates(deltas: DataFrame) -> DataFrame:
    """Registration date per delta row, repaired from the place's own history.

    A date is valid when present and not after the place's first import.  A
    row without a valid date takes the place's smallest valid date, else the
    first import date.
    """
    typed = deltas.select(
        "location_id",
        parse_compact_date("import_date").alias("import_date"),
        parse_compact_date("registration_date").alias("registration_date"),
    )
    w = Window.partitionBy("location_id")
    first_import = F.min("import_date").over(w)
    staged = typed.withColumn("_first", first_import)
    valid = F.when(F.col("registration_date") <= F.col("_first"), F.col("registration_date"))
    staged = staged.withColumn("_valid", valid)
    return staged.withColumn(
        "imputed_registration_date",
        F.coalesce(F.col("_valid"), F.min("_valid").over(w), F.col("_first")),
    ).drop("_first", "_valid")


def registration_date_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputed_registration_dates(reg.read_registry_deltas(spark, base_dir))


def fill_over_time(df: DataFrame, partition: str, time_col: str, columns: Sequence[str]) -> DataFrame:
    """Fill nulls from the nearest earlier, else nearest later, non-null value."""
    rows = Window.partitionBy(partition)
    before = rows.orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The later rows come first here, so that the last value seen is the nearest one.
    after = rows.orderBy(F.col(time_col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(before), F.last(c, ignorenulls=True).over(after)) for c in columns}
    )


def registry_fill_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir)
    one = latest_by(
        deltas.select("location_id", "import_date", "last_updated", "care_home", "number_of_beds", "services"),
        ["location_id", "import_date"],
        ["last_updated"],
    ).select(
        "location_id",
        parse_compact_date("import_date").alias("import_date"),
        "care_home",
        "number_of_beds",
        reg.service_names().alias("services_offered"),
    )
    return fill_over_time(one, "location_id", "import_date", ["care_home", "number_of_beds", "services_offered"])


def primary_service(services_col: str | Column = "services_offered"):
    """Primary service class from the list of service names."""
    expr = F.lit(NON_RESIDENTIAL)
    for name, label in reversed(CARE_HOME_SERVICES):
        expr = F.when(F.coalesce(F.array_contains(services_col, name), F.lit(False)), label).otherwise(expr)
    return expr


def primary_service_type(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir)
    staged = deltas.select(
        "location_id",
        parse_compact_date("import_date").alias("import_date"),
        F.transform("services", lambda s: s["name"]).alias("_names"),
    ).withColumn("primary_service_type", primary_service("_names"))
    care = F.col("primary_service_type").isin(*[label for _, label in CARE_HOME_SERVICES])
    return staged.select(
        "location_id",
        "import_date",
        "primary_service_type",
        F.when(care, "Y").otherwise("N").alias("care_home_realigned"),
    )


def specialism_columns(names_col: str = "_names"):
    cols = []
    for name, out in SPECIALISMS:
        has = F.coalesce(F.array_contains(F.col(names_col), name), F.lit(False))
        cols.append(
            F.when(has & (F.size(names_col) == 1), "specialist")
            .when(has, "generalist")
            .otherwise("other")
            .alias(out)
        )
    return cols


def specialism_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir)
    return deltas.select(
        "location_id",
        parse_compact_date("import_date").alias("import_date"),
        F.transform("specialisms", lambda s: s["name"]).alias("_names"),
    ).select("location_id", "import_date", *specialism_columns())


def bed_band(beds_col: str = "number_of_beds", care_home_col: str = "care_home"):
    """Capacity band (0..8 as double) of a care home; non-care-homes get 0."""
    beds = F.col(beds_col)
    band = None
    for i, lower in reversed(list(enumerate(BED_BAND_LOWER_BOUNDS))):
        band = F.when(beds >= lower, float(i)) if band is None else band.when(beds >= lower, float(i))
    return F.when(F.col(care_home_col) == "N", 0.0).otherwise(band)


def bed_count_band(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir)
    return deltas.select("location_id", "import_date", "number_of_beds", bed_band().alias("beds_band"))


def care_home_status_count(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir)
    return deltas.groupBy("location_id").agg(
        (
            F.count_distinct("care_home") + F.max(F.when(F.col("care_home").isNull(), 1).otherwise(0))
        ).cast("int").alias("status_count")
    )


def missing_beds_group_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = full_snapshots(reg.read_registry_deltas(spark, base_dir), ["care_home", "number_of_beds"])
    means = (
        snaps.where(F.col("care_home") == "Y")
        .groupBy("location_id")
        .agg(F.avg("number_of_beds").alias("_mean"))
    )
    fill = (F.col("care_home") == "Y") & F.col("number_of_beds").isNull()
    return snaps.join(means, "location_id", "left").select(
        "location_id",
        "snapshot_date",
        "care_home",
        F.when(fill, F.col("_mean").cast("int")).otherwise(F.col("number_of_beds")).alias("beds_filled"),
    )


def whole_months(later, earlier):
    """Whole calendar months from ``earlier`` to ``later`` (day of month counts)."""
    return F.floor(F.months_between(later, earlier, roundOff=False)).cast("int")


def months_stepped(later, earlier):
    """Number of monthly steps from ``earlier`` that stay on or before ``later``.

    Steps keep the start day, clamped to the month end (31 Jan -> 29 Feb).
    """
    total = (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    return F.when(F.add_months(earlier, total) > later, total - 1).otherwise(total).cast("int")


def age_and_dormancy_dates(deltas: DataFrame, states: DataFrame) -> DataFrame:
    """``states`` with ``registered_on`` and ``dormant_before``, the last month in which an earlier state was dormant."""
    # Per place: first import and smallest valid registration date over all rows.
    typed = deltas.select(
        "location_id",
        parse_compact_date("import_date").alias("_d"),
        parse_compact_date("registration_date").alias("_r"),
    ).withColumn("_first", F.min("_d").over(Window.partitionBy("location_id")))
    history = typed.groupBy("location_id").agg(
        F.min("_first").alias("_first"),
        F.min(F.when(F.col("_r") <= F.col("_first"), F.col("_r"))).alias("_min_valid"),
    )
    own = parse_compact_date("registration_date")
    earlier = Window.partitionBy("location_id").orderBy("source_import_date").rowsBetween(Window.unboundedPreceding, -1)
    return states.join(shuffled(history), "location_id", "left").withColumns(
        {
            "registered_on": F.coalesce(F.when(own <= F.col("_first"), own), F.col("_min_valid"), F.col("_first")),
            "dormant_before": F.max(F.when(F.col("dormancy") == "Y", F.col("until"))).over(earlier),
        }
    ).drop("_first", "_min_valid")


def months_since() -> dict[str, Column]:
    """Months from the dates of ``age_and_dormancy_dates`` to a row's ``snapshot_date``, both months counted."""
    month, start = F.col("snapshot_date"), F.col("registered_on")
    registered = F.when(month < start, 1).otherwise(months_stepped(month, start) + 1)
    dormant = F.when(F.col("dormancy") == "Y", 1).otherwise(months_stepped(month, F.col("dormant_before")) + 1)
    return {"months_registered": registered.cast("int"), "months_since_dormant": dormant.cast("int")}


def registration_age_and_dormancy(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir)
    snaps = full_snapshots(deltas, ["dormancy", "registration_date"], prepare=lambda states: age_and_dormancy_dates(deltas, states))
    return snaps.withColumns(months_since()).select("location_id", "snapshot_date", "months_registered", "months_since_dormant")


def provider_name_join(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir)
    providers = reg.read_provider_deltas(spark, base_dir)
    latest = latest_by(
        providers.select("provider_id", parse_compact_date("import_date").alias("_d"), "provider_name", "brand_id"),
        ["provider_id"],
        ["_d"],
        columns=["provider_name", "brand_id"],
    )
    return deltas.select(
        "location_id", parse_compact_date("import_date").alias("import_date"), "provider_id"
    ).join(latest, "provider_id", "left").select("location_id", "import_date", "provider_id", "provider_name", "brand_id")
