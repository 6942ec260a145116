"""Compare job results with their pure Python reference implementations."""

import math

from tests.plain import guarantees, jobs


def assert_job_result(job_name, rows, dataset):
    """Check a job's rows against its guarantees if defined, otherwise against the reference rows."""
    if hasattr(guarantees, job_name):
        getattr(guarantees, job_name)(dataset, rows)
    else:
        assert_same_rows(rows, getattr(jobs, job_name)(dataset))


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order. Floats may differ in the ninth decimal place."""
    actual, expected = (
        sorted(map(tuple, rows), key=_exact_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row!r:.500}, expected {expected_row!r:.500}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _exact_sort_key(row):
    return repr([value for value in row if not isinstance(value, (float, list))])


def _is_close(a, b):
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=2e-9)
    return a == b
