"""Reference SQL for the reports, one ``.sql`` file beside each module's queries.

Each file is a single DuckDB/ANSI ``SELECT`` over the business tables registered as
views under their own names.  It states what a report returns, independently of the
DataFrame plan, and the tests compare the two.  Request parameters are resolved the way
the ready-to-run jobs resolve them (see :mod:`storeledger.jobs`).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
