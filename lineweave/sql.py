"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside a job's module computes that job's rows from the raw
tables, registered as views under their table names. The test suite runs them in
DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in the package."""
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text(encoding="utf-8")
    return out
