"""Reference SQL: each report restated in plain SQL over the raw tables.

``reference_sql(name)`` returns one statement: the star schema of
``sql/star_schema.sql`` as common table expressions, followed by the query of
``sql/<name>.sql``. The statements are written for DuckDB with the raw tables
registered as views under their names; tests run them to cross-check the
Spark jobs on small data.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _text(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star_schema")


def reference_sql(name: str) -> str:
    """Full statement for ``name``: the star schema CTEs, then the query."""
    query = _text(name).replace("{run_checks}", _text("run_checks"))  # the refresh reports on these
    prelude = _text("star_schema")
    if query.lower().startswith("with "):
        return f"with {prelude},\n{query[5:]}"
    return f"with {prelude}\n{query}"
