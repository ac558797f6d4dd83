"""Reference SQL for the exact queries, one file per query, in DuckDB's dialect.

Each file states what its query returns over the five source tables registered as views
under their own names. The test suite runs them in DuckDB and compares with Spark's result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
