"""Reading raw files: Parquet with a fixed schema, delimited text, JSON records.

Sources drift: files miss columns, add new ones, or arrive as text with an
unknown delimiter.  These readers give each job a fixed set of typed
columns, so downstream plans never depend on what a particular file held.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from panelspark.operators.dedupe import latest_by

DELIMITERS = (",", "|")


class EmptySourceError(ValueError):
    """Raised when a source folder holds no rows."""


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns: missing ones as typed nulls, extras dropped.

    Struct columns are conformed field by field, so a missing nested field is
    inserted as null.
    """

    def fit(col, have, want):
        if isinstance(want, StructType) and isinstance(have, StructType):
            names = {f.name: f.dataType for f in have.fields}
            return F.struct(
                *[
                    (fit(col[f.name], names[f.name], f.dataType) if f.name in names else F.lit(None).cast(f.dataType)).alias(
                        f.name
                    )
                    for f in want.fields
                ]
            )
        return col.cast(want)

    present = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            (fit(F.col(f.name), present[f.name], f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    columns: Sequence[str] | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Parquet with an optional fixed schema and column list.

    With ``merge_schema`` the file footers are combined into one schema (new
    columns from later files are added).  An empty source is an error.
    """
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    df = reader.parquet(path)
    if schema is not None:
        df = conform(df, schema)
    if columns is not None:
        df = df.select(*columns)
    if df.limit(1).count() == 0:
        raise EmptySourceError(f"no rows in {path}")
    return df


def without_complex_columns(df: DataFrame) -> DataFrame:
    """Drop struct, array and map columns (for flat validation reads)."""
    return df.select(*[f.name for f in df.schema.fields if not isinstance(f.dataType, (StructType, ArrayType, MapType))])


def clean_column_names(df: DataFrame) -> DataFrame:
    """Spaces become underscores; brackets are removed."""
    return df.toDF(*[re.sub(r"[()\[\]]", "", c).replace(" ", "_") for c in df.columns])


def separator_of(header: Column) -> Column:
    """Comma or pipe: the one that is more frequent outside the quoted names of a header line."""
    names = F.regexp_replace(header, '"[^"]*"', "")
    count = {d: F.length(names) - F.length(F.replace(names, F.lit(d), F.lit(""))) for d in DELIMITERS}
    comma, pipe = (count[d] for d in DELIMITERS)
    return F.when(pipe > comma, "|").otherwise(",")


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Each file under ``path`` with its ``header`` line and ``separator``.

    Only the first block of a file is looked at, and its first line is all that
    leaves a task.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    first = lines.where("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("file"), "value")
    return first.groupBy("file").agg(F.first("value").alias("header")).withColumn("separator", separator_of(F.col("header")))


def read_delimited(spark: SparkSession, path: str, schema: StructType | None = None, keep_path: bool = False) -> DataFrame:
    """All delimited text files under ``path``, whatever their separator, order of columns and number.

    The separator is found for each file.  Values may be quoted, with quotes in
    them doubled, and then hold separators and line breaks.  Without a schema
    every column is text, as it is written; an empty value is null.  With one,
    columns go by name and values that don't fit their type become null.
    ``keep_path`` adds ``source_file``.  Files with the same header are read
    together, so there are as many reads as different headers.
    """
    layouts: dict[tuple[str, str], list[str]] = {}
    for row in file_headers(spark, path).collect():
        layouts.setdefault((row.separator, row.header), []).append(row.file)
    if not layouts:
        raise EmptySourceError(f"no files with a header in {path}")
    reader = spark.read.option("header", "true").option("multiLine", "true").option("quote", '"').option("escape", '"')
    parts = []
    for (separator, _), files in sorted(layouts.items()):
        df = clean_column_names(reader.option("sep", separator).csv(sorted(files)))
        df = df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns], *([F.col("_metadata.file_path").alias("source_file")] if keep_path else []))
        parts.append(df)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if schema is None:
        return rows
    typed = [(F.col(f.name).try_cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    return rows.select(*typed, *(["source_file"] if keep_path else []))


def reject_if_contains(df: DataFrame, column: str, value: str) -> DataFrame:
    """Fail when ``column`` (if present) holds ``value``; otherwise pass rows on.

    The check is part of the plan: any action on the result raises.
    """
    if column not in df.columns:
        return df
    bad = F.col(column) == F.lit(value)
    return df.where(
        F.when(bad, F.raise_error(F.concat(F.lit(f"{column} holds the value {value}: "), F.col(column)))).otherwise(F.lit(True))
    )


def fitted(value: Column, kind: DataType) -> Column:
    """``value`` without null structs: they become structs of nulls, as elements of lists too. Other nulls stay."""
    if isinstance(kind, StructType):
        return F.struct(*[fitted(value[f.name], f.dataType).alias(f.name) for f in kind.fields])
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, (StructType, ArrayType)):
        return F.transform(value, lambda element: fitted(element, kind.elementType))
    return value


def unknown_fields(record: Column, schema: StructType, prefix: str = "") -> Column:
    """Fields of a JSON record that ``schema`` lacks, at any depth: an array of ``field`` (its path) and ``sample``."""
    fields = F.from_json(record, "map<string,string>")
    known = [f.name for f in schema.fields]
    extra = F.filter(F.map_entries(fields), lambda e: ~e.key.isin(known))
    found = [F.transform(extra, lambda e: F.struct(F.concat(F.lit(prefix), e.key).alias("field"), e.value.alias("sample")))]

    def in_elements(elements: Column, kind: StructType, below: str) -> Column:
        return F.flatten(F.transform(elements, lambda element: unknown_fields(element, kind, below)))

    for f in schema.fields:
        below = f"{prefix}{f.name}."
        if isinstance(f.dataType, StructType):
            found.append(unknown_fields(fields[f.name], f.dataType, below))
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            found.append(in_elements(F.from_json(fields[f.name], "array<string>"), f.dataType.elementType, below))
    none = F.array().cast("array<struct<field:string,sample:string>>")
    return F.concat(*[F.coalesce(part, none) for part in found])


def typed_records(lines: DataFrame, schema: StructType, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Records of JSON lines (column ``value``) in the columns of ``schema``, the latest by ``order`` for each of ``keys``.

    A missing list gives an empty one and a missing struct one of nulls; null
    elements of lists become structs of nulls.  Records without the first key
    are left out.
    """
    parsed = lines.select(F.from_json("value", schema).alias("r")).select("r.*").where(F.col(keys[0]).isNotNull())

    def column(name: str, kind: DataType) -> Column:
        return F.coalesce(fitted(F.col(name), kind), F.array().cast(kind)) if isinstance(kind, ArrayType) else fitted(F.col(name), kind)

    return latest_by(parsed, keys, order).select(*[column(f.name, f.dataType).alias(f.name) for f in schema.fields])


def drift_report(lines: DataFrame, schema: StructType) -> DataFrame:
    """Every field of JSON lines that ``schema`` doesn't know: ``field``, ``records`` with it and a ``sample`` value."""
    found = lines.select(F.explode(unknown_fields(F.col("value"), schema)).alias("u"))
    return found.groupBy("u.field").agg(F.count("*").alias("records"), F.min("u.sample").alias("sample"))
