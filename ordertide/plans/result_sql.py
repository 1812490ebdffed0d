"""Plain SQL statements of what several queries return, for cross-checking.

Each ``sql/<query>.sql`` file states a query's result over views named after
the input tables, in a dialect that DuckDB and other SQL engines accept.
The Spark jobs are the product; the statements are independent checks.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def result_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
