"""Whole jobs with the signature ``(spark, base_dir, **options) -> DataFrame``.

Some jobs ship a DuckDB reference query next to their code
(``<job>.sql``); the tests run it over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources as _files


def reference_sql(name: str) -> str:
    """Text of the reference query ``<name>.sql`` kept beside the job code."""
    return _files.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference query."""
    return sorted(p.name[:-4] for p in _files.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
