"""Small test corpora and naive reference implementations shared by the operator tests."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import table

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = """
    row group size order number part shard slot digest id holder fingerprint label band seats stays
    n_links component_id length piece start ids item offset sequence_id score secrets terms key
    rank vector tree address payload header slices n_tokens n_bytes a.b
""".split()


def generate_text(num_words, seed, vocabulary=3000):
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   WORDS \n",
    "It's 12 o'clock;\n\n\n  they'll  come   soon .\r\nWe've 1234567 <|endoftext|> ways",
    "São João é ́ΟΔΟΣ İstanbul straße 東京都 🙂🙂 ▁mark\x00\x1c\x85 \U000e0041 �",
    "<|endoftext|><|endoftext|>x<|startoftext|> <s></s><unk><0x41>",
    "a" * 3001,
    " " * 70 + "x" + "\n" * 33,
    generate_text(60_000, "long"),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (-7, "one"),
    (None, "no id at all"),
    (2**62, None),
]


def documents(spark, rows, num_partitions=3):
    """Create a `(doc_id, text)` DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string").repartition(num_partitions)
    )


def with_conflicting_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def sample_rows(
    data_root, table_name="documents", columns=("doc_id", "text"), scale="sf0.01"
):
    arrow_table = pq.read_table(
        data_root / scale / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))


def reference_connected_components(rows, are_linked):
    """Return `(id, n_links, component_id)` for each `(id, content)` row by comparing all pairs."""
    distinct_rows = list(dict.fromkeys(rows))
    adjacency = {
        a: [b for b in distinct_rows if a != b and are_linked(a[1], b[1])]
        for a in distinct_rows
    }

    def find_component_id(row):
        visited, stack = {row}, [row]
        while stack:
            unvisited = set(adjacency[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return min((key for key, _ in visited if key is not None), default=None)

    return [(row[0], len(adjacency[row]), find_component_id(row)) for row in rows]
