"""Column-level helpers shared by all sources and operators."""

from panelspark.functions.parsing import (
    blank_to_null,
    parse_date,
    to_double,
    to_int,
    trimmed,
)

__all__ = ["blank_to_null", "parse_date", "to_double", "to_int", "trimmed"]
