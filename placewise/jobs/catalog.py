"""Look up jobs and their SQL equivalents by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from placewise.jobs import (
    cleaning,
    dictionaries,
    directory,
    incremental,
    ingest,
    learning,
    matching,
    names,
    normalize,
    reports,
    streams,
    vectors,
)

_JOB_MODULES = (
    normalize,
    cleaning,
    ingest,
    dictionaries,
    directory,
    names,
    matching,
    vectors,
    incremental,
    reports,
    learning,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def duckdb_sql(job_name: str) -> str:
    """Return a job's equivalent DuckDB query, which reads views named after the input tables."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
