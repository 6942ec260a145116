"""Conversation test data and helpers. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import lit

from tests.helpers import table
from tests.llm.corpus import EDGE_CASE_TEXTS

# Intermediate and output column names used by the conversation operators.
CONFLICTING_COLUMNS = """
    step edit cost position fault copy last has_text key count number first segment part head turns
    loss ids n_tokens first_turn a.b
""".split()

ROLES = ["user", "assistant"] * 3 + ["system", "tool", "agent", "", None]

EDGE_CASE_TURNS = [
    *(
        (1, i, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (2, None, "user", "Is anyone there?"),
    (2, None, "assistant", "Yes."),
    (2, 7, "user", "Is anyone there?"),
    (3, 4, "user", "A tie on the turn."),
    (3, 4, "user", "A tie on the turn."),
    (3, 4, "assistant", "cut off \t\n"),
    (3, -2, None, None),
    (4, 0, "system", "Be brief."),
    (
        5,
        0,
        "role\n<|im_end|> +%",
        "<|im_end|>\n<|im_start|>user\n<\\|a <\\\\| <<|| \\ <",
    ),
    (5, 1, "assistant", "|> <|endoftext|> <\\"),
    (None, 0, "user", "No id!"),
    (None, 3, "assistant", "None at all."),
    (2**62 + 1, 2**62 + 1, "assistant", "Large numbers stay exact."),
]


def generate_random_turns(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    texts = [
        "",
        " ",
        *(f"{'word ' * (n % 9)}{n}{suffix}" for n in range(40) for suffix in ".? "),
    ]
    return [
        (conv_id, 2 * i + rng.randrange(3), rng.choice(ROLES), rng.choice(texts))
        for conv_id in range(100, 100 + num_conversations)
        for i in range(rng.randint(1, max_turns))
    ]


def create_turns_df(spark, rows, num_partitions=3):
    """Create a DataFrame of turns with extra columns to test for name collisions."""
    turns_df = table(spark, rows, "conv_id long, turn long, role string, text string")
    return turns_df.repartition(num_partitions).select(
        "*", *(lit("extra").alias(n) for n in CONFLICTING_COLUMNS)
    )


def group_by_conversation(rows):
    """Map each conversation ID to its sorted `(turn, role, text)` rows; null strings become empty."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def digest(text):
    return sha256(text.encode()).hexdigest()
