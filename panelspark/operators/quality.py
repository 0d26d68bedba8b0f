"""Data-quality rules evaluated in one pass.

A rule is a name and a predicate that is true on a failing row.  All row
rules of a table are counted in a single aggregate; key uniqueness is a
grouped count.  The report has one row per rule with the number of failing
rows and whether the rule passed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RuleFailure(Exception):
    """Raised when a quality report holds a failed rule."""


def count_failures(
    df: DataFrame, rules: Mapping[str, Column], unique: Sequence[str] = (), expected: DataFrame | None = None
) -> DataFrame:
    """The failing rows of every rule, counted while ``df`` is read once.

    With ``unique`` key columns, ``key_unique`` counts the rows that share
    their key; with ``expected``, the one number in it is the number of rows
    that ``row_count`` compares with.
    """
    failing = {f"r{i}": F.count(F.when(pred, 1)) for i, pred in enumerate(rules.values())}
    names = dict(zip(rules, map(F.col, failing)))
    if unique:
        keyed = df.groupBy(*unique).agg(F.count("*").alias("_rows"), *[c.alias(r) for r, c in failing.items()])
        repeated = F.sum(F.when(F.col("_rows") > 1, F.col("_rows")))
        sums = {"_rows": F.sum("_rows"), "_repeated": repeated, **{r: F.sum(r) for r in failing}}
        counts = keyed.agg(*[F.coalesce(c, F.lit(0)).alias(r) for r, c in sums.items()])
        names["key_unique"] = F.col("_repeated")
    else:
        counts = df.agg(F.count("*").alias("_rows"), *[c.alias(r) for r, c in failing.items()])
    if expected is not None:
        counts = counts.crossJoin(expected.toDF("_expected"))
        names["row_count"] = F.abs(F.col("_rows") - F.col("_expected"))
    entries = F.array(*[F.struct(F.lit(name).alias("rule"), count.alias("failing_rows")) for name, count in names.items()])
    return counts.select(F.explode(entries).alias("_r")).select("_r.rule", "_r.failing_rows")


def duplicate_key_rows(df: DataFrame, keys: Sequence[str], rule: str = "key_unique") -> DataFrame:
    """Rows whose key occurs more than once (every such row counted)."""
    return (
        df.groupBy(*keys)
        .count()
        .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("failing_rows"))
        .select(F.lit(rule).alias("rule"), "failing_rows")
    )


def report(*parts: DataFrame) -> DataFrame:
    """Union of rule counts with the pass flag."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "rule", F.col("failing_rows").cast("bigint").alias("failing_rows"), (F.col("failing_rows") == 0).alias("passed")
    )


def write_and_check(report_df: DataFrame, out_path: str) -> None:
    """Write the report, then raise if any rule failed."""
    report_df.write.mode("overwrite").parquet(out_path)
    written = report_df.sparkSession.read.parquet(out_path)
    failed = [r["rule"] for r in written.where(~F.col("passed")).select("rule").collect()]
    if failed:
        raise RuleFailure(f"data-quality rules failed: {', '.join(sorted(failed))}")


def _rule_predicates(df: DataFrame, kind: str, arg) -> dict[str, Column]:
    """Failing-row predicates of one configured rule kind."""
    if kind == "complete":
        return {f"{c}_complete": F.col(c).isNull() for c in arg}
    if kind == "in_set":
        out = {}
        for c, spec in arg.items():
            values, allow_null = (spec, False) if not isinstance(spec, tuple) else spec
            pred = ~F.col(c).isin(*values)
            out[f"{c}_in_set"] = F.coalesce(pred, F.lit(not allow_null))
        return out
    if kind == "min":
        return {f"{c}_min": F.col(c) < v for c, v in arg.items()}
    if kind == "max":
        return {f"{c}_max": F.col(c) > v for c, v in arg.items()}
    if kind == "expression":
        return {name: ~F.coalesce(F.expr(sql), F.lit(False)) for name, sql in arg.items()}
    raise ValueError(f"unknown rule kind: {kind}")


def run_rules(df: DataFrame, rules: Mapping[str, object], expected_rows: int | None = None) -> DataFrame:
    """Evaluate a rule dictionary in one pass and return the report.

    Kinds: ``complete`` (columns without nulls), ``unique`` (key columns),
    ``in_set`` (column -> allowed values, or (values, allow_null)), ``min`` /
    ``max`` (nulls pass), ``expression`` (name -> SQL that must hold),
    ``row_count`` (expected rows), ``types`` (column -> Spark type string),
    ``distinct_max`` (column -> maximum distinct values).  An unknown kind
    raises ``ValueError``.
    """
    row_rules: dict[str, Column] = {}
    parts, unique = [], list(rules.get("unique", ()))
    for kind, arg in rules.items():
        if kind in ("complete", "in_set", "min", "max", "expression"):
            row_rules.update(_rule_predicates(df, kind, arg))
        elif kind == "unique":
            continue  # counted together with the row rules
        elif kind == "row_count":
            parts.append(
                df.agg(F.abs(F.count(F.lit(1)) - F.lit(int(arg))).alias("failing_rows")).select(
                    F.lit("row_count").alias("rule"), "failing_rows"
                )
            )
        elif kind == "types":
            actual = dict(df.dtypes)
            bad = [c for c, t in arg.items() if actual.get(c) != t]
            parts.append(
                df.sparkSession.createDataFrame([("types", len(bad))], "rule string, failing_rows bigint")
            )
        elif kind == "distinct_max":
            for c, limit in arg.items():
                parts.append(
                    df.agg(F.greatest(F.count_distinct(c) - F.lit(int(limit)), F.lit(0)).alias("failing_rows")).select(
                        F.lit(f"{c}_distinct_max").alias("rule"), "failing_rows"
                    )
                )
        else:
            raise ValueError(f"unknown rule kind: {kind}")
    if row_rules or unique:
        parts.insert(0, count_failures(df, row_rules, unique))
    if expected_rows is not None:
        parts.append(
            df.agg(F.abs(F.count(F.lit(1)) - F.lit(int(expected_rows))).alias("failing_rows")).select(
                F.lit("expected_rows").alias("rule"), "failing_rows"
            )
        )
    return report(*parts)


def relative_difference_rows(actual: DataFrame, expected: DataFrame, keys, column: str, tolerance: float = 1e-5) -> DataFrame:
    """Rows whose ``column`` differs from the expected value by more than a relative tolerance."""
    joined = actual.select(*keys, F.col(column).alias("_a")).join(
        expected.select(*keys, F.col(column).alias("_e")), list(keys), "full_outer"
    )
    off = F.abs(F.col("_a") - F.col("_e")) > tolerance * F.greatest(F.abs("_e"), F.lit(1e-12))
    missing = F.col("_a").isNull() != F.col("_e").isNull()
    return joined.where(off | missing)
