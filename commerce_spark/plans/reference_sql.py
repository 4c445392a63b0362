"""Reference SQL (DuckDB dialect) stating the result of jobs that plain SQL can
describe; the extracts are registered as views under their own names. Each
statement lives in ``<job name>.sql`` beside the job modules."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
