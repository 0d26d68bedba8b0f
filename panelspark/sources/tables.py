"""Reading the source tables.

Each source is one Parquet dataset under a base folder, named after the
table.  Readers select only the columns a job needs so that the scan prunes
columns, and leave filters to Catalyst so that they reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    schema=None,
) -> DataFrame:
    """Read one source table, optionally with an explicit schema and columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df
