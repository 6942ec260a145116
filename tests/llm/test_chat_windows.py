"""Test chat windowing against a pure Python reference implementation. All turns are synthetic."""

import re
from itertools import product
from urllib.parse import quote_plus

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from placewise.llm.chat_template import escape_control_tokens, unescape_control_tokens
from placewise.llm.chat_windows import WindowConfig, format_chats, build_window_report
from placewise.llm.conversations import TurnColumns
from placewise.llm.encoding import TOKEN_ID_DTYPE
from placewise.llm.jobs import BYTE_VOCABULARY
from placewise.llm.models import resolve_tokenizer_path
from tests.helpers import get_physical_plan, table
from tests.llm.chats import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    digest,
    generate_random_turns,
    create_turns_df,
)
from tests.llm.corpus import to_multiset

SMALL_WINDOW_RULES = WindowConfig(
    budget=40, history_turns=2, history_tokens=22, segment_turns=11
)


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    chat_tokenizer = Tokenizer.from_file(vocabulary)
    chat_tokenizer.add_special_tokens(["<|im_start|>", "<|im_end|>"])
    return chat_tokenizer


def reference_escape(text):
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def reference_windows(rows, rules, tokenizer):
    """Yield `(conv_id, first_turn, n_turns, n_repeated, n_tokens, text)` for each window."""
    for conv_id, turns in group_by_conversation(rows).items():
        turn_parts = [
            (quote_plus(role) + "\n", reference_escape(text)) for _, role, text in turns
        ]
        token_counts = [
            3 + sum(len(tokenizer.encode(part)) for part in parts)
            for parts in turn_parts
        ]
        system = (
            [0] if turns[0][1] == "system" and token_counts[0] < rules.budget else []
        )

        def count_tokens(indices):
            return sum(token_counts[i] for i in indices)

        first_turn = 0
        while first_turn < len(turns):
            context = system if first_turn else []
            for start in range(
                max(first_turn - rules.history_turns, len(system)), first_turn
            ):
                history = list(range(start, first_turn))
                fits_budget = (
                    count_tokens([*system, *history, first_turn]) <= rules.budget
                )
                if fits_budget and count_tokens(history) <= rules.history_tokens:
                    context = system + history
                    break
            window = [*context, first_turn]
            for i in range(first_turn + 1, len(turns)):
                if (
                    i % rules.segment_turns == 0
                    or count_tokens([*window, i]) > rules.budget
                ):
                    break
                window.append(i)
            text = "".join(
                "<|im_start|>{}{}<|im_end|>\n".format(*turn_parts[i]) for i in window
            )
            yield conv_id, first_turn, len(window) - len(context), len(
                context
            ), count_tokens(window), text
            first_turn = window[-1] + 1


def reference_digests(rows):
    for conv_id, turns in group_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        yield conv_id, len(turns), digest(transcript), len(assistant_text), digest(
            assistant_text
        )


def with_system_turns(rows):
    prompts = ["Be kind.", "word " * 30, "word " * 60]
    return rows + [
        (conv_id, -1, "system", prompts[conv_id % 3]) for conv_id in range(100, 160)
    ]


@pytest.mark.parametrize(
    "rules", [SMALL_WINDOW_RULES, WindowConfig(), WindowConfig(1, 0, 0, 1)]
)
def test_windows_match_reference(spark, vocabulary, tokenizer, configure, rules):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "53"})
    rows = EDGE_CASE_TURNS + with_system_turns(generate_random_turns(0, 90, 40))
    windows = format_chats(create_turns_df(spark, rows), vocabulary, rules).collect()
    expected = reference_windows(rows, rules, tokenizer)
    assert to_multiset((*row[:5], row.text) for row in windows) == to_multiset(expected)
    for row in windows:
        assert row.over_budget == (row.n_tokens > rules.budget)
        assert row.n_turns == 1 or not row.over_budget


@pytest.mark.parametrize("in_order", [True, False])
def test_report_recovers_each_turn_and_target_exactly_once(
    spark, vocabulary, configure, in_order
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = EDGE_CASE_TURNS + with_system_turns(generate_random_turns(1, 70, 30))
    windows_df = format_chats(
        create_turns_df(spark, rows), vocabulary, SMALL_WINDOW_RULES, in_order=in_order
    )
    report = build_window_report(
        windows_df if in_order else windows_df.repartition(5), in_order
    ).collect()
    assert to_multiset(row[:5] for row in report) == to_multiset(
        reference_digests(rows)
    )
    assert sum(row.formatted_chars for row in report) == sum(
        len(w.text) for w in windows_df.collect()
    )


@pytest.mark.parametrize("learns_end", [False, True])
def test_token_ids_and_loss_mask_match_text(spark, vocabulary, tokenizer, learns_end):
    rules = WindowConfig(budget=60, learns_end=learns_end)
    turns_df = create_turns_df(
        spark, EDGE_CASE_TURNS + generate_random_turns(2, 20, 12)
    )
    for row in format_chats(turns_df, vocabulary, rules, with_tokens=True).collect():
        ids = np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        mask = np.frombuffer(row.loss_mask, bool)
        targets = [row.text[start:end] for start, end in row.loss_spans]
        assert tokenizer.decode(ids, skip_special_tokens=False) == row.text
        assert tokenizer.decode(ids[mask], skip_special_tokens=False) == "".join(
            targets
        )
        assert (len(ids), mask.sum()) == (row.n_tokens, row.n_loss_tokens)
        assert all(target.endswith("<|im_end|>") == learns_end for target in targets)
        # Input text must not be able to inject control tokens.
        is_control_token = ids >= tokenizer.token_to_id("<|endoftext|>")
        assert is_control_token.sum() == 2 * (row.n_turns + row.n_repeated)


def test_escaping_round_trips_and_leaves_no_control_tokens(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("<\\|>", repeat=length)
    ]
    texts.append("<" + "\\" * 100_000 + "|")
    escaped_df = table(spark, zip(texts), "text string").withColumn(
        "escaped", escape_control_tokens("text")
    )
    for text, escaped, restored in escaped_df.select(
        "*", unescape_control_tokens("escaped")
    ).collect():
        assert restored == text and "<|" not in escaped


def test_large_conversation_is_distributed_across_partitions(
    spark, vocabulary, many_partitions
):
    turns_df = spark.range(18_000).selectExpr(
        "if(id % 3 = 0, -1, id div 9) conv_id",
        "id turn",
        "'assistant' role",
        "string(id) text",
    )
    windows_df = format_chats(turns_df, vocabulary, WindowConfig(segment_turns=100))
    turns_per_partition = dict(
        windows_df.groupBy(spark_partition_id()).sum("n_turns").collect()
    ).values()
    assert sum(turns_per_partition) == 18_000 and max(turns_per_partition) < 18_000 / 8


def test_supports_custom_columns_and_roles_with_single_shuffle(spark, vocabulary):
    turns_df = spark.range(2).selectExpr(
        "'a' `chat.id`", "id", "if(id = 0, 'human', 'bot')", "'Hi'"
    )
    rules = WindowConfig(target_roles=("bot",))
    columns = TurnColumns(*turns_df.columns)
    report_df = build_window_report(
        format_chats(turns_df, vocabulary, rules, columns, in_order=True), True
    )
    assert get_physical_plan(report_df).count(") Exchange") == 1
    assert report_df.collect() == [
        ("a", 2, digest("human\nHi\nbot\nHi\n"), 2, digest("Hi"), 60)
    ]


def test_handles_empty_input_and_rejects_invalid_config(spark, vocabulary):
    assert (
        build_window_report(
            format_chats(create_turns_df(spark, []), vocabulary)
        ).collect()
        == []
    )
    for settings in ({"budget": 0}, {"history_tokens": -1}, {"segment_turns": 4}):
        with pytest.raises(ValueError, match="must"):
            WindowConfig(**settings)
