"""Match names to dictionary keys by Levenshtein distance, using an equi-join.

Each key is split into `max_edits + 1` segments, so at least one segment is unedited and stays near
its original offset (Li et al., Pass-Join, 2011). A name therefore only needs to be compared with
keys that have a segment equal to one of a few of its substrings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, length, levenshtein, struct

from placewise.functions.columns import collection_literal
from placewise.operators.lookup import lookup_join
from placewise.storage.scratch import materialize


def match_by_edit_distance(
    names: DataFrame, column: str, dictionary: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return `column`, `edit_key` and `edits` for each distinct name within `max_edits` of a key.

    The key with the smallest edit distance is selected, with ties broken by the lowest `ord`.
    """
    num_segments = max_edits + 1
    key_segment_specs = [(0, segment, 0) for segment in range(num_segments)]
    index = materialize(
        _explode_signatures(
            dictionary.select("key", "ord"), "key", key_segment_specs, num_segments
        )
    )
    probes = _explode_signatures(
        names.select(column), column, _get_name_segments(max_edits), num_segments
    )
    best_match = F.min(struct("edits", "ord", "key"))
    return (
        lookup_join(probes, index, "key_length", "segment", "letters")
        .withColumn("edits", levenshtein(column, "key", max_edits))
        .filter(col("edits") >= 0)
        .groupBy(column)
        .agg(best_match["key"].alias("edit_key"), best_match["edits"].alias("edits"))
    )


def _get_name_segments(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the `(length_diff, segment, shift)` specs at which a key segment can occur in a name.

    `length_diff` is the name's length minus the key's length.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _explode_signatures(
    df: DataFrame,
    column: str,
    segment_specs: list[tuple[int, int, int]],
    num_segments: int,
) -> DataFrame:
    """Explode to one row per valid spec, with `key_length`, `segment` and substring `letters`."""
    length_diff, segment, shift = (col("cut")[i] for i in range(3))
    key_length = length(column) - length_diff

    def get_segment_offset(segment_index: Column) -> Column:
        return floor(segment_index * key_length / num_segments).cast("int")

    start = get_segment_offset(segment) + shift
    substring = F.substring(
        column, start + 1, get_segment_offset(segment + 1) - get_segment_offset(segment)
    )
    return (
        df.withColumn(
            "cut", explode(collection_literal(segment_specs, "array<array<int>>"))
        )
        .filter((key_length >= 0) & (start >= 0))
        .withColumns(
            {"key_length": key_length, "segment": segment, "letters": substring}
        )
        .drop("cut")
    )
