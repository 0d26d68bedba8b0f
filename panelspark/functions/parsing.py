"""Parsing of raw text columns.

Every source delivers measures and dates as text.  These helpers turn them
into typed columns without ever raising under ANSI mode: a value that does
not parse becomes null, which downstream operators treat as "unknown".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats used by the sources.
COMPACT_DATE = "yyyyMMdd"
ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "dd/MM/yyyy"
MONTH_FIRST_DATE = "MM/dd/yyyy"
ANNUAL_RETURN_DATE = "dd-MMM-yy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters treated as surrounding white space.
WHITE_SPACE = " \t\n\r\f\v"


def trimmed(c: str | Column) -> Column:
    """Trim surrounding white space (spaces, tabs and line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string turned into null."""
    t = trimmed(c)
    return F.when(t != "", t)


def to_int(c: str | Column) -> Column:
    """Trimmed text as a 32-bit integer; anything non-numeric gives null."""
    return _try_cast(trimmed(c), "int")


def to_long(c: str | Column) -> Column:
    return _try_cast(trimmed(c), "bigint")


def to_double(c: str | Column) -> Column:
    """Trimmed text as a double; anything non-numeric gives null."""
    return _try_cast(trimmed(c), "double")


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def parse_date(c: str | Column, fmt: str) -> Column:
    """Parse text with a fixed pattern; unparseable or null text gives null."""
    return F.try_to_date(trimmed(c), fmt)


def parse_compact_date(c: str | Column) -> Column:
    """Dates written as ``yyyyMMdd`` (import dates of every source)."""
    return parse_date(c, COMPACT_DATE)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date column."""
    return F.trunc(_col(c), "month")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (may be negative)."""
    return F.datediff(_col(later), _col(earlier))
