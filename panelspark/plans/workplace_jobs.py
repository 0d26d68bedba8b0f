"""Workplace cleaning and register reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.parsing import parse_compact_date
from panelspark.operators.dedupe import latest_by
from panelspark.plans.registry import latest_rows
from panelspark.sources import registry as reg
from panelspark.sources import workplace

# Plausible range of a workplace's total staff and worker-record counts.
COUNT_MIN, COUNT_MAX = 1, 3000
# Main service codes of care homes in the workplace exports.
MAIN_SERVICE_LABELS = {"1": "Care home services with nursing", "2": "Care home services without nursing"}
OTHER_SERVICE_LABEL = "Other services"
UNKNOWN_SERVICE = "-1"


def clean_workplace_frames(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current and purged workplace rows.

    Repeated (account, export) rows keep their most recently updated copy;
    rows are split by organisation-level recency; in the current rows a
    register location id claimed by several accounts in one export is
    dropped; counts outside the plausible range become null and the main
    service gets its label.
    """
    typed = workplace.ingest_workplace(workplace.read_workplace_returns(spark, base_dir))
    one = latest_by(typed, ["establishment_id", "import_date"], ["last_updated", "last_logged_in"])
    split = workplace.purge_split(one)
    bounded = split.withColumn(
        "total_staff", F.when(F.col("total_staff").between(COUNT_MIN, COUNT_MAX), F.col("total_staff"))
    ).withColumn(
        "worker_records", F.when(F.col("worker_records").between(COUNT_MIN, COUNT_MAX), F.col("worker_records"))
    )
    label = F.when(F.col("main_service") == UNKNOWN_SERVICE, F.lit(None).cast("string"))
    for code, text in MAIN_SERVICE_LABELS.items():
        label = label.when(F.col("main_service") == code, text)
    labelled = bounded.withColumn(
        "main_service", F.when(F.col("main_service") != UNKNOWN_SERVICE, F.col("main_service"))
    ).withColumn("main_service_label", label.otherwise(F.when(F.col("main_service").isNotNull(), OTHER_SERVICE_LABEL)))
    posts, source = workplace.agreeing_posts()
    labelled = labelled.withColumn("posts", posts).withColumn("posts_source", source)
    current = workplace.remove_duplicate_locations(labelled.where("keep"))
    purged = labelled.where(~F.col("keep"))
    return current, purged


def clean_workplace(spark: SparkSession, base_dir: str) -> DataFrame:
    current, _ = clean_workplace_frames(spark, base_dir)
    return current.select(
        "establishment_id", "import_date", "location_id", "organisation_id", "is_parent", "main_service",
        "main_service_label", "total_staff", "worker_records", "posts", "posts_source", "last_updated", "purge_date",
    )


def reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue tickets for accounts whose register location is deregistered or unknown.

    Accounts of the latest export with a register id are checked against the
    latest register state.  Single sites get one ticket per account; parent
    organisations get one ticket listing how many of their accounts have an
    issue.
    """
    wp = workplace.ingest_workplace(workplace.read_workplace_returns(spark, base_dir)).select(
        "establishment_id", "import_date", "location_id", "organisation_id", "is_parent"
    )
    latest = wp.agg(F.max("import_date").alias("import_date"))
    current = wp.join(F.broadcast(latest), "import_date").where(F.col("location_id").isNotNull()).dropDuplicates(
        ["establishment_id", "location_id"]
    )
    register = latest_rows(reg.read_registry_deltas(spark, base_dir), ["registration_status", "deregistration_date"]).select(
        "location_id", "registration_status", parse_compact_date("deregistration_date").alias("deregistration_date")
    )
    checked = current.join(register, "location_id", "left").withColumn(
        "issue",
        F.when(F.col("registration_status").isNull(), "location not in register").when(
            F.col("registration_status") == "Deregistered", "location deregistered"
        ),
    ).where(F.col("issue").isNotNull())
    parents = (
        current.where(F.col("is_parent") == F.lit(True)).select("organisation_id").distinct().withColumn("_has_parent", F.lit(True))
    )
    tagged = checked.join(parents, "organisation_id", "left")
    singles = tagged.where(F.col("_has_parent").isNull()).select(
        F.lit("single site").alias("ticket_type"), "organisation_id", "establishment_id", "location_id", "issue",
        "deregistration_date", F.lit(1).cast("bigint").alias("accounts"),
    )
    orgs = tagged.where(F.col("_has_parent")).groupBy("organisation_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.concat_ws("; ", F.array_sort(F.collect_set("issue"))).alias("issue"),
        F.max("deregistration_date").alias("deregistration_date"),
    ).select(
        F.lit("parent organisation").alias("ticket_type"), "organisation_id",
        F.lit(None).cast("bigint").alias("establishment_id"), F.lit(None).cast("string").alias("location_id"),
        "issue", "deregistration_date", "accounts",
    )
    return singles.unionByName(orgs)
