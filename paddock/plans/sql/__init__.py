"""Reference SQL (DuckDB dialect) stating what each job returns, one file per job.

The files read the stored tables as views named ``race_entries``,
``column_mapping`` and ``category_codes``.  Tests run them next to the Spark
jobs and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
