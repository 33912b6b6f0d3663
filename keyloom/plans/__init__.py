"""Job plans: each function reads the named tables from a tables folder,
composes sources and operators, and returns the result DataFrame. Given an
output folder, a plan also writes its result (and set-aside lines).

Next to the plans, ``<name>.sql`` files state in DuckDB SQL what several jobs
compute over the same tables; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` beside the plans."""
    return (_HERE / f"{name}.sql").read_text()
