"""Reference SQL (DuckDB dialect) stating what each report returns, one .sql file per report
in ``molarwatch/plans/sql``, over the raw tables registered as views under their names."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
