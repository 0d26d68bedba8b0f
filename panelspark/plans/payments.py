"""Direct payments: yearly recipients per local area and those employing staff.

The payment table is small (one row per area and year), but the jobs are
written as ordinary per-area windows so they keep working when the areas are
finer or the history longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.parsing import parse_compact_date
from panelspark.operators.asof import align_dates
from panelspark.operators.timeseries import extrapolate_by_model, interpolate_linear
from panelspark.sources.tables import read_table

PROPORTION = "proportion_employing_staff"
ROLLING_YEARS = 3
# Share of carers receiving direct payments who employ staff (survey value).
CARERS_EMPLOYING_SHARE = 0.0063872289536592
# Service users employing self-employed staff per service user (survey value).
SELF_EMPLOYED_PER_SERVICE_USER = 0.0179487641096729
# Numbers of staff in survey answers that are plausible, least and most.
PLAUSIBLE_STAFF = (1, 9)
# Published staff per employer of survey years without usable answers.
PUBLISHED_STAFF = {2011: 1.98, 2012: 1.98, 2013: 1.98, 2015: 2.0, 2016: 2.01, 2018: 1.96}
# A proportion further than this from its area's mean is an outlier.
OUTLIER_DISTANCE = 0.3
# An area's only known proportion is implausible outside these bounds.
SINGLE_VALUE_BOUNDS = (0.15, 0.85)
TOTALS = ["su_dpr_salt", "su_dpr_year_end", "carer_dpr_year_end", "dprs_adass", "dprs_employing_staff_adass"]


def read_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payment_returns")


def rolling_mean(df: DataFrame, value: str, out: str = "rolling_mean", rows: int = ROLLING_YEARS) -> DataFrame:
    """Mean of non-null values over the current and previous rows of an area."""
    w = Window.partitionBy("area").orderBy("year").rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(out, F.avg(value).over(w))


def payment_rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_payments(spark, base_dir).select("area", "year", PROPORTION)
    return rolling_mean(df, PROPORTION)


def payment_interpolation(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_payments(spark, base_dir).select("area", "year", PROPORTION)
    return interpolate_linear(df, ["area"], "year", PROPORTION, "interpolated", keep_known=True).select(
        "area", "year", "interpolated"
    )


def payment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_payments(spark, base_dir)
    return df.groupBy("year").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).cast("float").alias(c) for c in TOTALS]
    )


def remove_proportion_outliers(df: DataFrame, value: str = PROPORTION, out: str = PROPORTION) -> DataFrame:
    """Null implausible proportions of recipients employing staff.

    Removed: values outside [0, 1]; an area's only value when it lies outside
    the single-value bounds; values further than ``OUTLIER_DISTANCE`` from the
    mean of the area's values.
    """
    w = Window.partitionBy("area")
    v = F.col(value)
    staged = df.withColumn("_n", F.count(value).over(w)).withColumn("_mean", F.avg(value).over(w))
    lo, hi = SINGLE_VALUE_BOUNDS
    outlier = (
        (v < 0)
        | (v > 1)
        | ((F.col("_n") == 1) & ((v < lo) | (v > hi)))
        | (F.abs(v - F.col("_mean")) > OUTLIER_DISTANCE)
    )
    return staged.withColumn(out, F.when(~outlier, v)).drop("_n", "_mean")


def proportion_outlier_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_payments(spark, base_dir).select("area", "year", PROPORTION)
    return remove_proportion_outliers(df.withColumnRenamed(PROPORTION, "_raw"), "_raw", PROPORTION).select(
        "area", "year", F.col("_raw").alias("proportion_reported"), PROPORTION
    )


def prepare_payments(df: DataFrame) -> DataFrame:
    """Service-user proportion employing staff, on the right base.

    Some areas count carers in their survey base.  When the survey base is
    closer to service users plus carers than to service users alone, the
    carers employing staff are taken out before dividing by service users.
    """
    total = F.col("su_dpr_year_end") + F.col("carer_dpr_year_end")
    closer_to_total = F.abs(F.col("dprs_adass") - total) < F.abs(F.col("dprs_adass") - F.col("su_dpr_year_end"))
    su_employing = F.when(
        closer_to_total,
        F.col("dprs_employing_staff_adass") - F.col("carer_dpr_year_end") * CARERS_EMPLOYING_SHARE,
    ).otherwise(F.col("dprs_employing_staff_adass"))
    base = F.when(closer_to_total, F.col("su_dpr_year_end")).otherwise(F.col("dprs_adass"))
    staged = df.withColumn("includes_carers", F.coalesce(closer_to_total, F.lit(False))).withColumn(
        "_derived", F.try_divide(su_employing, base)
    )
    staged = staged.withColumn("_chosen", F.coalesce(F.col("_derived"), F.col(PROPORTION)))
    cleaned = remove_proportion_outliers(staged, "_chosen", "proportion_cleaned")
    filled = interpolate_linear(cleaned, ["area"], "year", "proportion_cleaned", "proportion_filled", keep_known=True)
    return filled.drop("_derived", "_chosen")


def direct_payments_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_payments(read_payments(spark, base_dir))


def estimate_payments(prepared: DataFrame) -> DataFrame:
    """Estimated service users employing staff per area and year.

    Proportion: known, else ratio extrapolation following the national mean,
    else interpolation, else the national mean of the year, else that of all
    years; smoothed by a three-year rolling mean and applied to service users
    during the year.  No proportion exceeds 1.
    """
    yearly = prepared.groupBy("year").agg(F.avg("proportion_cleaned").alias("_national"))
    overall = yearly.agg(F.coalesce(F.avg("_national"), F.lit(0.0)).alias("_overall"))
    yearly = yearly.crossJoin(F.broadcast(overall)).select("year", F.coalesce("_national", "_overall").alias("_national"))
    staged = prepared.join(F.broadcast(yearly), "year", "left")
    staged = extrapolate_by_model(staged, ["area"], "year", "proportion_cleaned", "_national", "_extrap")
    staged = staged.withColumn("_extrap", F.least("_extrap", F.lit(1.0)))
    estimate = F.coalesce(
        F.col("proportion_cleaned"), F.col("_extrap"), F.col("proportion_filled"), F.col("_national")
    )
    source = (
        F.when(F.col("proportion_cleaned").isNotNull(), "reported")
        .when(F.col("_extrap").isNotNull(), "extrapolation")
        .when(F.col("proportion_filled").isNotNull(), "interpolation")
        .when(F.col("_national").isNotNull(), "national mean")
    )
    staged = staged.withColumn("estimated_proportion", estimate).withColumn("estimate_source", source)
    staged = rolling_mean(staged, "estimated_proportion", "rolling_proportion")
    employing = F.col("su_dpr_salt") * F.col("rolling_proportion")
    self_employed = F.col("su_dpr_salt") * SELF_EMPLOYED_PER_SERVICE_USER
    return staged.select(
        "area",
        "year",
        "su_dpr_salt",
        "estimated_proportion",
        "estimate_source",
        "rolling_proportion",
        employing.alias("service_users_employing_staff"),
        self_employed.alias("service_users_with_self_employed_staff"),
        (employing + self_employed).alias("total_employing_staff"),
    )


def direct_payments_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimate_payments(prepare_payments(read_payments(spark, base_dir)))


def posts_per_employer(survey: DataFrame) -> DataFrame:
    """Posts per person who employs their own staff: ``year`` and ``posts_per_employer``.

    A survey describes the year before it.  Its ratio is the mean of plausible
    answers, or where it has none the published one.  The result is the mean of
    the ratios of a year and the two years before, as far as they exist.
    """
    answers = survey.where(F.col("total_staff").between(*PLAUSIBLE_STAFF)).groupBy("year").agg(F.avg("total_staff").alias("_answered"))
    published = survey.sparkSession.createDataFrame(list(PUBLISHED_STAFF.items()), "year int, _published double")
    ratios = answers.join(published, "year", "full_outer").select((F.col("year") - 1).alias("year"), F.coalesce("_answered", "_published").alias("_ratio"))
    # One row a year; the window spans years, not rows, because some have no ratio.
    recent = Window.orderBy("year").rangeBetween(-(ROLLING_YEARS - 1), 0)
    return ratios.select(F.col("year").cast("int").alias("year"), F.avg("_ratio").over(recent).alias("posts_per_employer"))


def filled_posts_per_employer(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_per_employer(read_table(spark, base_dir, "employer_survey"))


def with_posts(estimates: DataFrame, per_employer: DataFrame) -> DataFrame:
    """Estimates per area and year with ``personal_assistant_filled_posts``; null in years without a ratio."""
    return estimates.join(F.broadcast(per_employer), "year", "left").withColumn(
        "personal_assistant_filled_posts", F.col("total_employing_staff") * F.col("posts_per_employer")
    )


def national_summary(estimates: DataFrame) -> DataFrame:
    """Yearly totals over all areas; nulls don't count, and a year without any figure has 0."""
    totals = {
        "total_dprs": "su_dpr_salt",
        "service_user_dprs": "su_dpr_salt",
        "service_users_employing_staff": "service_users_employing_staff",
        "service_users_with_self_employed_staff": "service_users_with_self_employed_staff",
        "total_dprs_employing_staff": "total_employing_staff",
        "total_personal_assistant_filled_posts": "personal_assistant_filled_posts",
    }
    return estimates.groupBy("year").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).cast("float").alias(name) for name, c in totals.items()])


def direct_payments_national_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return national_summary(with_posts(direct_payments_estimate(spark, base_dir), filled_posts_per_employer(spark, base_dir)))


def write_direct_payments(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the yearly ratios, the estimates per area and year, and their national summary."""
    per_employer = filled_posts_per_employer(spark, base_dir)
    per_employer.write.mode("overwrite").parquet(f"{out_path}/posts_per_employer")
    with_posts(direct_payments_estimate(spark, base_dir), per_employer).write.mode("overwrite").parquet(f"{out_path}/estimates")
    national_summary(spark.read.parquet(f"{out_path}/estimates")).write.mode("overwrite").parquet(f"{out_path}/national_summary")


def area_apportionment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split each area's recipients employing staff over health-board areas.

    Shares are postcode counts per health-board area within the local area at
    the directory release in force at the end of the financial year.  The
    share table is an aggregate of the directory (one row per release, area
    and board), so the payment rows join it on equality.
    """
    payments = read_payments(spark, base_dir).select("area", "year", "dprs_employing_staff_adass")
    directory = read_table(spark, base_dir, "postcode_directory").select(
        "postcode", parse_compact_date("import_date").alias("release"), "local_authority", "icb_code"
    )
    # The error is in a filter, so it is raised whichever columns are read.
    repeated = F.raise_error(F.concat(F.lit("postcode repeated within a release: "), F.col("postcode")))
    # It hangs on the count: a filter on the postcode alone would be applied before counting.
    dup = directory.groupBy("release", "postcode").count().where(F.when(F.col("count") > 1, repeated).otherwise(F.lit(False)))
    per_board = directory.groupBy("release", "local_authority", "icb_code").agg(F.count(F.lit(1)).alias("_n_icb"))
    per_area = directory.groupBy("release", "local_authority").agg(F.count(F.lit(1)).alias("_n_la"))
    shares = per_board.join(per_area, ["release", "local_authority"]).select(
        "release", F.col("local_authority").alias("area"), "icb_code", (F.col("_n_icb") / F.col("_n_la")).alias("share")
    )
    year_end = payments.select("year").distinct().withColumn("_end", F.make_date(F.col("year") + 1, F.lit(3), F.lit(31)))
    aligned = align_dates(year_end, "_end", directory, "release", "release").join(year_end, "_end").select("year", "release")
    staged = payments.join(F.broadcast(aligned), "year", "left")
    out = staged.join(shares, ["release", "area"], "left").select(
        "area",
        "year",
        "icb_code",
        "share",
        (F.col("dprs_employing_staff_adass") * F.col("share")).alias("apportioned"),
    )
    guard = dup.select(
        F.lit(None).cast("string").alias("area"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("string").alias("icb_code"),
        F.lit(None).cast("double").alias("share"),
        F.lit(None).cast("double").alias("apportioned"),
    )
    return out.unionByName(guard)
