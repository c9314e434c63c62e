"""DuckDB SQL that states the expected result of many jobs, used to test
them. Each file under ``sql/`` is named after the query it checks and reads
the tables as views named after them."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
