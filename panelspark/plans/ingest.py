"""Ingest jobs: one typed, cleaned table per raw source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.parsing import blank_to_null, parse_compact_date, to_int, trimmed
from panelspark.operators.dedupe import latest_by
from panelspark.operators.outliers import null_far_from_median, null_long_repetitions
from panelspark.operators.timeseries import null_unchanged
from panelspark.sources import annual, tracker, worker, workplace
from panelspark.sources.tables import read_table

# Days a tracker total may repeat before it is treated as stale, by size.
# Care homes: (lower bound of the value, limit in days), checked in order.
CARE_HOME_REPEAT_LIMITS = [(250, 65), (50, 125), (10, 155), (None, 370)]
COMMUNITY_REPEAT_LIMITS = [(50, 65), (10, 125), (None, 250)]
CARE_HOME_KIND = "care_home"


def workplace_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return workplace.ingest_workplace(workplace.read_workplace_returns(spark, base_dir))


def worker_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return worker.ingest_workers(worker.read_worker_records(spark, base_dir))


def annual_return_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return annual.ingest_annual_returns(annual.read_annual_returns(spark, base_dir))


def tracker_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracker.ingest_tracker(tracker.read_tracker_returns(spark, base_dir))


def clean_tracker(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracker.clean_tracker(tracker.read_tracker_returns(spark, base_dir))


def clean_annual_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return annual.clean_annual_returns(annual.read_annual_returns(spark, base_dir))


def large_single_submission_nulling(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = annual.read_annual_returns(spark, base_dir).select(
        "location_id", "submission_date", "people_directly_employed"
    )
    return annual.null_large_single_submissions(raw)


def agreeing_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = workplace.read_workplace_returns(spark, base_dir)
    typed = raw.select(
        "establishment_id",
        "import_date",
        workplace.total_staff().alias("total_staff"),
        to_int(blank_to_null("worker_records")).alias("worker_records"),
    )
    return workplace.with_agreeing_posts(typed)


def workplace_duplicate_location_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = workplace.read_workplace_returns(spark, base_dir)
    typed = raw.select(
        "establishment_id",
        parse_compact_date("import_date").alias("import_date"),
        blank_to_null("location_id").alias("location_id"),
    )
    return workplace.remove_duplicate_locations(typed).select("establishment_id", "import_date", "location_id")


def workplace_purge_split(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = workplace_ingest(spark, base_dir).select(
        "establishment_id", "import_date", "organisation_id", "is_parent", "last_updated"
    )
    return workplace.purge_split(typed).select(
        "establishment_id", "import_date", "organisation_id", "org_last_updated", "purge_date", "keep"
    )


def wide_roles_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = workplace.read_workplace_returns(spark, base_dir).withColumn(
        "import_date", parse_compact_date("import_date")
    )
    return workplace.roles_to_rows(raw)


def role_group_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workplace row and job group, totals of each per-role measure.

    The role-to-group mapping is a small fixed table.  It is folded into a
    single map value and broadcast to every row, so the totals are computed
    row by row with array functions: no shuffle and no row identifiers.  A
    role column whose code the mapping lacks fails the job.
    """
    raw = workplace.read_workplace_returns(spark, base_dir)
    roles = workplace.role_columns(raw)
    codes = read_table(spark, base_dir, "role_codes")
    mapping = codes.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("role_code").cast("int"), F.col("job_group")))).alias("_map"),
        F.array_sort(F.collect_set("job_group")).alias("_groups"),
    )
    measures = ["employed", "starters", "leavers", "vacancies"]
    by_role: dict[int, dict[str, str]] = {}
    for c, code, measure in roles:
        by_role.setdefault(code, {})[measure] = c
    entries = F.array(
        *[
            F.struct(
                F.lit(code).alias("code"),
                *[
                    (to_int(blank_to_null(m[k])) if k in m else F.lit(None).cast("int")).alias(k)
                    for k in measures
                ],
            )
            for code, m in sorted(by_role.items())
        ]
    )
    staged = raw.select(
        "establishment_id", parse_compact_date("import_date").alias("import_date"), entries.alias("_roles")
    ).crossJoin(F.broadcast(mapping))
    unknown = F.exists("_roles", lambda r: F.element_at(F.col("_map"), r["code"]).isNull())
    checked = staged.where(
        F.when(unknown, F.raise_error(F.lit("a role column has no role code"))).otherwise(F.lit(True))
    ).withColumn("job_group", F.explode("_groups"))

    def total(measure: str):
        values = F.filter(
            F.transform(
                F.filter("_roles", lambda r: F.element_at(F.col("_map"), r["code"]) == F.col("job_group")),
                lambda r: r[measure].cast("bigint"),
            ),
            lambda v: v.isNotNull(),
        )
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v))

    return checked.select(
        "establishment_id", "import_date", "job_group", *[total(m).alias(m) for m in measures]
    )


def postcode_directory_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    directory = read_table(spark, base_dir, "postcode_directory").withColumn(
        "import_date", parse_compact_date("import_date")
    )
    latest_date = directory.agg(F.max("import_date").alias("current_import_date"))
    current = latest_by(
        directory.join(F.broadcast(latest_date), F.col("import_date") == F.col("current_import_date")),
        ["postcode"],
        [F.col("local_authority")],
        columns=["current_import_date", "local_authority", "region", "icb_code"],
    ).select(
        "postcode",
        "current_import_date",
        F.col("local_authority").alias("current_local_authority"),
        F.col("region").alias("current_region"),
        F.col("icb_code").alias("current_icb_code"),
    )
    return directory.join(current, "postcode", "left").select(
        "postcode",
        "import_date",
        "local_authority",
        "region",
        "icb_code",
        "rural_urban",
        "current_import_date",
        "current_local_authority",
        "current_region",
        "current_icb_code",
    )


def repeated_values_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_tracker(spark, base_dir).select("location_id", "report_month", "total_employed")
    return null_unchanged(clean, ["location_id"], "report_month", "total_employed", "total_employed_deduplicated")


def _size_limit(value, limits):
    expr = None
    for lower, days in limits:
        cond = value >= lower if lower is not None else F.lit(True)
        expr = F.when(cond, days) if expr is None else expr.when(cond, days)
    return expr


def repeat_limit_days(value_col: str = "total_employed", kind_col: str = "tracker_kind"):
    v = F.col(value_col)
    return F.when(F.col(kind_col) == CARE_HOME_KIND, _size_limit(v, CARE_HOME_REPEAT_LIMITS)).otherwise(
        _size_limit(v, COMMUNITY_REPEAT_LIMITS)
    )


def repetition_limit_nulling(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_tracker(spark, base_dir).select("location_id", "report_month", "tracker_kind", "total_employed")
    out = null_long_repetitions(clean, ["location_id"], "report_month", "total_employed", repeat_limit_days())
    return out.select("location_id", "report_month", "total_employed", "days_repeated", "cleaned")


def longitudinal_outlier_nulling(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_tracker(spark, base_dir).select("location_id", "report_month", "tracker_kind", "total_employed")
    out = null_far_from_median(clean, ["location_id"], ["tracker_kind"], "total_employed", q=0.999)
    return out.select("location_id", "report_month", "tracker_kind", "total_employed", "location_median", "cleaned")
