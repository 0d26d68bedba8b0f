"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` file in this folder is an independent statement of one
query's result over the raw source tables, registered as views under their
table names.  Files that start from the merged panel write ``/*panel*/``
after ``WITH``; it expands to the common table expressions of
``_panel.sql``.  ``(/*NAME*/)`` stands for another statement.  The tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

import re
from importlib import resources

PANEL_MARK = "/*panel*/"
OTHER_STATEMENT = re.compile(r"\(/\*(\w+)\*/\)")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _panel_ctes() -> str:
    lines = [ln for ln in _read("_panel").splitlines() if not ln.startswith("--")]
    return "\n".join(lines)


def reference_sql(name: str) -> str:
    sql = _read(name)
    if PANEL_MARK in sql:
        sql = sql.replace(PANEL_MARK, _panel_ctes())
    return OTHER_STATEMENT.sub(lambda other: f"({reference_sql(other[1])})", sql)


def all_reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            name = entry.name[:-4]
            out[name] = reference_sql(name)
    return out
