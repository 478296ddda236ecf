"""Structured Streaming versions of the live benchmark metrics.

Each streaming job's final result must equal a batch answer; the stated
answer is kept beside the code as ``<job>.sql`` (DuckDB dialect) and the
tests compare the two.
"""

from __future__ import annotations

from importlib import resources as _files


def reference_sql(name: str) -> str:
    return _files.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in _files.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
