"""Quarterly workplace exports.

Every measure arrives as text.  ``ingest_workplace`` types a raw export:
trimmed strings with blanks as null, parsed dates, integer counts with the
"not known" sentinel removed, and per-role columns typed in place.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.parsing import (
    DAY_FIRST_DATE,
    MONTH_FIRST_DATE,
    blank_to_null,
    parse_compact_date,
    parse_date,
    to_int,
    trimmed,
)
from panelspark.operators.dedupe import drop_claimed_keys
from panelspark.sources.tables import read_table

# Total staff value meaning "not known" in the exports.
TOTAL_STAFF_UNKNOWN = "999"
# Register location ids are at most this long; longer values are corrupt.
MAX_LOCATION_ID_LENGTH = 14
# Per-role measure columns: jrNNemp, jrNNstrt, jrNNstop, jrNNvacy.
ROLE_COLUMN = re.compile(r"^jr(\d{2})(emp|strt|stop|vacy)$")
ROLE_MEASURES = {"emp": "employed", "strt": "starters", "stop": "leavers", "vacy": "vacancies"}


def read_workplace_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workplace_returns")


def clean_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces by underscores and drop brackets in column names."""
    return df.toDF(*[re.sub(r"[()\[\]]", "", c).replace(" ", "_") for c in df.columns])


def role_columns(df: DataFrame) -> list[tuple[str, int, str]]:
    """(column, role code, measure) for every per-role column present."""
    out = []
    for c in df.columns:
        m = ROLE_COLUMN.match(c)
        if m:
            out.append((c, int(m.group(1)), ROLE_MEASURES[m.group(2)]))
    return out


def total_staff(c: str | Column = "total_staff") -> Column:
    t = blank_to_null(c)
    return F.when(t != TOTAL_STAFF_UNKNOWN, to_int(t))


def location_id(c: str | Column = "location_id") -> Column:
    t = blank_to_null(c)
    return F.when(F.length(t) <= MAX_LOCATION_ID_LENGTH, t)


def ingest_workplace(raw: DataFrame) -> DataFrame:
    """Typed workplace rows, one per input row (repeats kept)."""
    raw = clean_column_names(raw)
    roles = {c for c, _, _ in role_columns(raw)}
    typed = {
        "import_date": parse_compact_date("import_date"),
        "location_id": location_id(),
        "is_parent": F.when(trimmed("is_parent") == "1", True).when(trimmed("is_parent") == "0", False),
        "main_service": blank_to_null("main_service"),
        "total_staff": total_staff(),
        "worker_records": to_int(blank_to_null("worker_records")),
        "last_updated": parse_date(blank_to_null("last_updated"), DAY_FIRST_DATE),
        "last_logged_in": parse_date(blank_to_null("last_logged_in"), MONTH_FIRST_DATE),
    }
    cols = []
    for c, dtype in raw.dtypes:
        if c in typed:
            cols.append(typed[c].alias(c))
        elif c in roles:
            cols.append(to_int(blank_to_null(c)).alias(c))
        elif dtype == "string":
            cols.append(blank_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def remove_duplicate_locations(workplace: DataFrame) -> DataFrame:
    """Drop rows whose register location id is claimed twice in one export.

    Expects typed rows (trimmed ``location_id``, parsed ``import_date``).
    Rows without a location id are kept.
    """
    return drop_claimed_keys(workplace, ["location_id", "import_date"])


def agreeing_posts(total: str | Column = "total_staff", records: str | Column = "worker_records"):
    """One posts figure from total staff and worker records when they agree.

    Returns ``(posts, source)`` columns.  Values below 1 are unknown.  Equal
    counts of at least 3 are taken as they are; close counts (absolute
    difference under 5 or relative difference under 10%) are averaged.
    """
    t = F.col(total) if isinstance(total, str) else total
    w = F.col(records) if isinstance(records, str) else records
    t = F.when(t >= 1, t)
    w = F.when(w >= 1, w)
    both = t.isNotNull() & w.isNotNull()
    equal = both & (t == w) & (w >= 3)
    diff = F.abs(t - w)
    close = both & (t >= 3) & (w >= 3) & ((diff < 5) | (diff / ((t + w) / 2.0) < 0.1))
    posts = F.when(equal, w.cast("double")).when(close, (t + w) / 2.0)
    source = F.when(equal, F.lit("worker records and total staff")).when(
        close, F.lit("average of total staff and worker records")
    )
    return posts, source


def with_agreeing_posts(workplace: DataFrame, out: str = "posts", source_out: str = "posts_source") -> DataFrame:
    posts, source = agreeing_posts()
    return workplace.withColumn(out, posts).withColumn(source_out, source)


def purge_split(workplace: DataFrame, months: int = 24) -> DataFrame:
    """Flag rows recent enough to keep, judging parents at organisation level.

    ``org_last_updated`` is the latest update over rows of the same
    organisation and export; a parent account uses it, other accounts their
    own ``last_updated``.  A row is kept when that date is within ``months``
    calendar months of the export date.
    """
    org = workplace.groupBy("organisation_id", "import_date").agg(F.max("last_updated").alias("org_last_updated"))
    org = org.select(F.col("organisation_id").alias("_org"), F.col("import_date").alias("_imp"), "org_last_updated")
    # Accounts without an organisation form one group per export, as in a
    # grouped window; the join is null-safe for that reason.
    cond = F.col("organisation_id").eqNullSafe(F.col("_org")) & F.col("import_date").eqNullSafe(F.col("_imp"))
    joined = workplace.join(org, cond, "left").drop("_org", "_imp")
    purge = F.when(F.col("is_parent") == F.lit(True), F.col("org_last_updated")).otherwise(F.col("last_updated"))
    return (
        joined.withColumn("purge_date", purge)
        .withColumn(
            "keep",
            F.coalesce(F.col("purge_date") >= F.add_months(F.col("import_date"), -months), F.lit(False)),
        )
    )


def roles_to_rows(workplace: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per workplace row and role code with typed role measures, and the columns ``keep`` of the workplace row."""
    by_role: dict[int, dict[str, str]] = {}
    for c, code, measure in role_columns(workplace):
        by_role.setdefault(code, {})[measure] = c
    entries = []
    for code in sorted(by_role):
        m = by_role[code]
        entries.append(
            F.struct(
                F.lit(code).alias("role_code"),
                *[
                    (to_int(blank_to_null(m[k])) if k in m else F.lit(None).cast("int")).alias(k)
                    for k in ("employed", "starters", "leavers", "vacancies")
                ],
            )
        )
    columns = ["establishment_id", "import_date", *keep]
    return workplace.select(*columns, F.explode(F.array(*entries)).alias("_r")).select(*columns, "_r.*")
