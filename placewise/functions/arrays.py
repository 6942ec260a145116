"""Column expressions over arrays and vectors."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    get,
    lit,
    reverse,
    size,
    struct,
    transform,
    when,
    xxhash64,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    Spark does not eliminate common subexpressions inside higher-order functions, so an expensive
    expression referenced in a lambda would be recomputed for every element.
    """
    return get(transform(array(value), lambda x: func(x)), 0)


def is_valid_vector(vector: Column | str, width: int) -> Column:
    """Check that an array contains exactly `width` finite numbers. Never returns null."""
    # Spark orders NaN above all numbers, and `array_contains` returns null if it finds no match
    # and an element is null.
    is_valid = (
        (size(vector) == width)
        & (array_max(vector) < math.inf)
        & ~array_contains(vector, lit(-math.inf).cast("float"))
    )
    return coalesce(is_valid, lit(False))


def valid_vector_or_null(vector: str, width: int) -> Column:
    """Return the vector if it is valid, otherwise null."""
    return when(is_valid_vector(vector, width), col(vector))


def is_nonzero_vector(vector: Column | str) -> Column:
    """Check that the vector has a non-zero element, so that cosine similarity is defined."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm, computed in double precision."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def fingerprint(vector: Column | str) -> Column:
    """Return two 64-bit hashes as a key for a vector, as sorting many equal arrays is very slow."""
    return struct(xxhash64(vector), xxhash64(reverse(vector)))
