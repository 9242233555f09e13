"""Reference SQL of the jobs that a short DuckDB statement can express, used to test the Spark plans.

Each ``plans/sql/<job>.sql`` states one job's result over the source tables registered as views
under their table names; ``{as_of}`` stands for the run date as a DATE literal.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from .config import DEFAULT_REPORT_DATE

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def reference_sql(as_of: _dt.date = DEFAULT_REPORT_DATE) -> dict[str, str]:
    """Job name to its DuckDB SQL, with the run date filled in."""
    literal = f"DATE '{as_of.isoformat()}'"
    return {p.stem: p.read_text().replace("{as_of}", literal) for p in sorted(SQL_DIR.glob("*.sql"))}
