"""Reference SQL (DuckDB dialect) that states what some queries return, one ``.sql`` file per query.

Each file reads the delivered tables by name and computes the query's full result independently of the
Spark plan; the tests run both and compare them row for row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    """Query name → DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
