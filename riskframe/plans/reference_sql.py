"""Reference SQL beside the jobs: for queries whose result can be stated in
plain SQL, a DuckDB query over the same tables (registered as views under
their names) states what the Spark job must return. Tests compare the two."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    """The reference SQL statement of a query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have a reference SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
