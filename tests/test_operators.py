"""Test joins, row numbering, medians and graph traversals against reference implementations."""

import random
from itertools import pairwise, product
from statistics import median

import pytest
from pyspark.sql.functions import count, spark_partition_id

from placewise.operators.aliases import resolve_chains
from placewise.operators.components import connected_components
from placewise.operators.dictionaries import renumber_entries, restore_spelling
from placewise.operators.edit_distance import match_by_edit_distance
from placewise.operators.lookup import lookup_join, lookup_joins
from placewise.operators.medians import exact_medians
from placewise.operators.ordinals import with_ordinal, with_row_index
from placewise.operators.sizes import materialize_with_size
from tests.comparison import assert_same_rows
from tests.helpers import get_physical_plan, table
from tests.plain.dataset import group_by


def levenshtein(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_lookup_joins_match_standard_left_joins(spark, either_plan):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id % 90 ELSE 7 END AS `a.key`",
        "if(id % 3 = 0, id % 70, 5) AS b",
    )
    lookup_a = spark.range(80).selectExpr(
        "id AS `a.key`", "nullif(id * 2, 14) AS `x y`"
    )
    lookup_b = spark.range(100).selectExpr("id % 60 AS b", "id AS z")
    joined = lookup_joins(df, [(lookup_a, ["a.key"]), (lookup_b, ["b"])])
    assert joined.columns == ["id", "a.key", "b", "x y", "z"]
    assert ("SortMergeJoin" in get_physical_plan(joined)) == (either_plan == "shuffled")
    expected = df.join(lookup_a, "a.key", "left").join(lookup_b, "b", "left")
    assert_same_rows(
        joined.collect(), expected.select("id", "`a.key`", "b", "x y", "z").collect()
    )


def test_hot_key_is_spread_across_partitions(spark, tiny_limits, many_partitions):
    df = spark.range(24_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 2000) AS key"
    )
    joined = lookup_join(
        df, spark.range(2000).selectExpr("id AS key", "id AS value"), "key"
    )
    sizes = joined.groupBy(spark_partition_id()).agg(count("value")).collect()
    assert max(size for _, size in sizes) < 24_000 / 6


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_unmatched_hot_key_is_spread_across_partitions(
    spark, tiny_limits, configure, hot_key
):
    configure({"spark.sql.adaptive.enabled": "false"})
    key_expr = f"if(id % 10 > 0, {hot_key}, id % 2000) AS key"
    df = spark.range(80_000, numPartitions=8).selectExpr(key_expr)
    joined = lookup_join(
        df, spark.range(2000).selectExpr("id AS key", "id AS value"), "key"
    )
    sizes = dict(joined.groupBy(spark_partition_id()).count().collect())
    assert sum(sizes.values()) == 80_000 and max(sizes.values()) <= 10_000


def test_ordinals_have_no_gaps_across_partitions(spark, many_partitions):
    df = spark.range(1000).selectExpr("id * 7919 % 1000 AS place").repartition(5)
    numbered = with_ordinal(df, ["place"], "ord")
    assert "SinglePartition" not in get_physical_plan(numbered)
    assert sorted(numbered.collect()) == [(number, number) for number in range(1000)]


def test_dictionary_renumbering_is_independent_of_execution_plan(spark, either_plan):
    entries = spark.range(500).selectExpr("id * 7 % 500 AS key", "struct(-key) AS ord")
    actual = renumber_entries(materialize_with_size(entries.repartition(5))).collect()
    assert sorted(actual) == [(key, 499 - key) for key in range(500)]


def test_row_index_is_contiguous_across_sources(spark, many_partitions):
    rows = [
        (source, 100 * source + offset)
        for source in range(40)
        for offset in range(source % 4)
    ]
    indexed = with_row_index(
        table(spark, rows[::-1], "source int, at int"), ["source"], "at"
    )
    assert sorted(indexed.collect()) == [
        (*row, index) for index, row in enumerate(rows)
    ]


def test_medians_of_groups_that_span_partitions(spark, many_partitions):
    rng = random.Random(0)
    groups = {"one": [4.0], "two": [1.0, 2.0], "equal": [3.0] * 500, "none": [None]}
    groups |= {
        size: [rng.random() for _ in range(int(size))] for size in ("900", "901")
    }
    pairs = [(group, value) for group, values in groups.items() for value in values]
    df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, g string, v double"
    )
    expected = {
        group: median(values) for group, values in groups.items() if group != "none"
    }
    assert dict(exact_medians(df, "g", "v", "n").collect()) == expected


def test_connected_components(spark, either_plan):
    nodes = random.Random(0).sample(range(1000), 30)
    chain = nodes[:14]
    star = nodes[14:28]
    pair = nodes[28:]
    edges = [
        *pairwise(chain),
        *((node, star[0]) for node in star),
        pair,
        pair[::-1],
        (-1, -1),
    ]
    labelled = connected_components(table(spark, edges, "a int, b int")).collect()
    components = group_by(labelled, lambda row: row.component).values()
    assert sorted(sorted(row.node for row in rows) for rows in components) == sorted(
        map(sorted, [chain, star, pair])
    )


def test_resolves_long_alias_chains_and_detects_cycles(spark):
    entries = [(f"k{n}", f"K{n + 1}") for n in range(40)] + [("self", "Sélf")]
    entries += [(f"c{n}", f"c{(n + 1) % 4}") for n in range(6)]
    expected = [(f"k{n}", "K40", 39 - n, False) for n in range(40)] + [
        ("self", "Sélf", 0, False)
    ]
    expected += [(f"c{n}", None, None, True) for n in range(6)]
    resolved = resolve_chains(table(spark, entries, "key string, value string"))
    assert_same_rows(resolved.collect(), expected)


def test_segment_matching_finds_closest_key_within_two_edits(spark):
    names = [
        "".join(letters) for size in range(7) for letters in product("abc", repeat=size)
    ]
    keys = ["", *random.Random(0).sample(names, 6), "abcabcab"]
    closest = {
        name: min((levenshtein(name, k), n, k) for n, k in enumerate(keys))
        for name in names
    }
    expected = [
        (name, key, edits) for name, (edits, _, key) in closest.items() if edits <= 2
    ]
    dictionary = table(spark, enumerate(keys), "ord int, key string")
    matches = match_by_edit_distance(
        table(spark, zip(names), "name string"), "name", dictionary
    )
    assert_same_rows(matches.collect(), expected)


def test_lookup_miss_falls_back_to_lowercased_text(spark):
    dictionary = table(spark, [("ipira", "Ipirá")], "key string, value string")
    raw_df = table(spark, zip(["IPIRA\t", "Nowhere ", None]), "typed string")
    restored = restore_spelling(raw_df, dictionary, "typed").select("city", "found")
    assert restored.collect() == [("Ipirá", True), ("nowhere", False), (None, False)]
