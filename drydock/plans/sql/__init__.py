"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file computes the same result as the job of the same name, written as
plain SQL over the source tables; the test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
