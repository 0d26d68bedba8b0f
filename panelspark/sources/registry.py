"""The register of care places: monthly change deltas.

The deltas are read with an explicit nested schema, so that a file missing a
field yields nulls instead of a different schema, and extra fields are
ignored.  ``flatten_deltas`` types the dates and turns the nested service,
specialism, activity and contact structures into plain name lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from panelspark.functions.parsing import parse_compact_date
from panelspark.operators.dedupe import latest_by
from panelspark.sources.tables import read_table

KEY_QUESTIONS = StructType([StructField("name", StringType()), StructField("rating", StringType())])

CURRENT_RATING = StructType(
    [
        StructField("overall_rating", StringType()),
        StructField("report_date", StringType()),
        StructField("key_questions", ArrayType(KEY_QUESTIONS)),
    ]
)

HISTORIC_RATING = StructType(
    [
        StructField("report_date", StringType()),
        StructField("overall_rating", StringType()),
        StructField("key_questions", ArrayType(KEY_QUESTIONS)),
    ]
)

CONTACT = StructType(
    [
        StructField("family_name", StringType()),
        StructField("given_name", StringType()),
        StructField("roles", ArrayType(StringType())),
        StructField("title", StringType()),
    ]
)

REGISTRY_DELTA_SCHEMA = StructType(
    [
        StructField("location_id", StringType()),
        StructField("provider_id", StringType()),
        StructField("location_name", StringType()),
        StructField("location_type", StringType()),
        StructField("registration_status", StringType()),
        StructField("registration_date", StringType()),
        StructField("deregistration_date", StringType()),
        StructField("care_home", StringType()),
        StructField("dormancy", StringType()),
        StructField("number_of_beds", IntegerType()),
        StructField("postal_code", StringType()),
        StructField("local_authority", StringType()),
        StructField(
            "services",
            ArrayType(StructType([StructField("name", StringType()), StructField("description", StringType())])),
        ),
        StructField("specialisms", ArrayType(StructType([StructField("name", StringType())]))),
        StructField(
            "regulated_activities",
            ArrayType(
                StructType(
                    [
                        StructField("name", StringType()),
                        StructField("code", StringType()),
                        StructField("contacts", ArrayType(CONTACT)),
                    ]
                )
            ),
        ),
        StructField("current_rating", CURRENT_RATING),
        StructField("historic_ratings", ArrayType(HISTORIC_RATING)),
        StructField("last_updated", TimestampType()),
        StructField("import_date", StringType()),
    ]
)

PROVIDER_DELTA_SCHEMA = StructType(
    [
        StructField("provider_id", StringType()),
        StructField("provider_name", StringType()),
        StructField("ownership_type", StringType()),
        StructField("brand_id", StringType()),
        StructField("registration_status", StringType()),
        StructField("local_authority", StringType()),
        StructField("location_ids", ArrayType(StringType())),
        StructField("import_date", StringType()),
    ]
)


def read_registry_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "registry_deltas", schema=REGISTRY_DELTA_SCHEMA)


def read_provider_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "provider_deltas", schema=PROVIDER_DELTA_SCHEMA)


def empty_to_null(arr):
    """An empty array is as unknown as a missing one."""
    return F.when(F.size(arr) > 0, arr)


def service_names(services_col: str = "services"):
    """Names of the services in array order; null or empty gives null."""
    return empty_to_null(F.transform(F.col(services_col), lambda s: s["name"]))


def specialism_names(col: str = "specialisms"):
    return empty_to_null(F.transform(F.col(col), lambda s: s["name"]))


def activity_names(col: str = "regulated_activities"):
    return empty_to_null(F.transform(F.col(col), lambda a: a["name"]))


def manager_names(col: str = "regulated_activities"):
    """Distinct 'given family' names over all contacts, sorted; none gives null."""
    contacts = F.flatten(F.transform(F.col(col), lambda a: F.coalesce(a["contacts"], F.array())))
    names = F.transform(
        F.filter(contacts, lambda c: c["given_name"].isNotNull() & c["family_name"].isNotNull()),
        lambda c: F.concat_ws(" ", c["given_name"], c["family_name"]),
    )
    return empty_to_null(F.array_sort(F.array_distinct(names)))


def latest_delta_per_import(deltas: DataFrame) -> DataFrame:
    """One delta row per (location_id, import_date): the latest ``last_updated``."""
    return latest_by(deltas, ["location_id", "import_date"], ["last_updated"])


def flatten_deltas(deltas: DataFrame) -> DataFrame:
    """Typed, flattened register deltas: one row per place and delta month."""
    return latest_delta_per_import(deltas).select(
        "location_id",
        parse_compact_date("import_date").alias("import_date"),
        "provider_id",
        "location_name",
        "registration_status",
        parse_compact_date("registration_date").alias("registration_date"),
        parse_compact_date("deregistration_date").alias("deregistration_date"),
        "care_home",
        "number_of_beds",
        "postal_code",
        service_names().alias("services_offered"),
        specialism_names().alias("specialisms_offered"),
        activity_names().alias("activities_offered"),
        manager_names().alias("registered_manager_names"),
        "last_updated",
    )


def flatten_provider_deltas(deltas: DataFrame) -> DataFrame:
    """Typed provider deltas: one row per provider and delta month."""
    one = latest_by(deltas, ["provider_id", "import_date"], [F.to_json(F.struct(*[F.col(c) for c in deltas.columns]))])
    return one.select(
        "provider_id",
        parse_compact_date("import_date").alias("import_date"),
        "provider_name",
        "ownership_type",
        "brand_id",
        "registration_status",
        "local_authority",
        F.coalesce(F.size("location_ids"), F.lit(0)).cast("int").alias("location_count"),
    )
