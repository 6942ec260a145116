"""Tests comparing jobs that have a SQL equivalent with the results from DuckDB."""

from importlib.resources import files

import duckdb
import pytest

from placewise.jobs.catalog import all_jobs, duckdb_sql
from tests.comparison import assert_same_rows

QUERY_NAMES = sorted(path.stem for path in (files("placewise.jobs") / "sql").iterdir())


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_job_matches_duckdb_query(spark, data_root, name):
    folder = data_root / "sf0.01"
    with duckdb.connect() as conn:
        for path in folder.glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = conn.execute(duckdb_sql(name)).fetchall()
    assert_same_rows(all_jobs()[name](spark, str(folder)).collect(), expected)
