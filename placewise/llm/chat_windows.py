"""Format conversations as training examples that fit a token budget.

Conversations are split into windows of whole turns using prefix sums of token counts. Each window
after the first repeats the system turn and recent history as context. The loss mask covers only the
first occurrence of a target turn, so each response contributes to the loss exactly once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placewise.llm.chat_template import (
    END_MARK,
    SEPARATOR,
    START_MARK,
    escape_control_tokens,
    extract_spans,
    parse_turns,
    format_role_header,
)
from placewise.llm.conversations import (
    DEFAULT_TURN_COLUMNS,
    TURN_ORDER,
    TurnColumns,
    aggregate_conversations,
    select_turn_columns,
)
from placewise.llm.encoding import CachedTokenizer
from placewise.llm.models import broadcast_model
from placewise.llm.texts import BATCH_BYTES, text_batches
from placewise.operators.lookup import lookup_join
from placewise.operators.ordinals import with_ordinal
from placewise.operators.sizes import measure, materialize_with_size
from placewise.session import task_count

# Values of the `part` column: a copied system turn, a copied history turn, or the segment's own turn.
_SYSTEM_COPY, _HISTORY_COPY, _OWN = range(3)

_WINDOW_SCHEMA = (
    "first_turn long, n_turns int, n_repeated int, n_tokens long, n_loss_tokens long, "
    "over_budget boolean, text string, loss_spans array<struct<start int, end int>>"
)
_TOKEN_FIELDS = ", ids binary, loss_mask binary"


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for window splitting and loss masking.

    A window holds at most `budget` tokens, including control tokens. Its repeated history is limited
    to `history_turns` turns and `history_tokens` tokens in total. A new window also starts every
    `segment_turns` turns, so a very long conversation can be split across tasks. The loss mask covers
    the text of `target_roles` turns and, if `learns_end` is set, their end tokens.
    """

    budget: int = 2048
    history_turns: int = 4
    history_tokens: int = 512
    segment_turns: int = 4096
    target_roles: tuple[str, ...] = ("assistant",)
    system_role: str = "system"
    learns_end: bool = False

    def __post_init__(self) -> None:
        if min(self.budget - 1, self.history_turns, self.history_tokens) < 0:
            raise ValueError(
                "The budget must be positive, and the history cannot be negative."
            )
        if self.segment_turns <= self.history_turns:
            raise ValueError("A segment must have more turns than the history.")


DEFAULT_WINDOW_CONFIG = WindowConfig()


def format_chats(
    turns_df: DataFrame,
    tokenizer_path: str,
    rules: WindowConfig = DEFAULT_WINDOW_CONFIG,
    columns: TurnColumns = DEFAULT_TURN_COLUMNS,
    with_tokens: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Return one row per window, formatted with `chat_template`. The text is shuffled once.

    | Column | Meaning |
    | --- | --- |
    | `conv_id`, `first_turn` | conversation ID and index of the window's first new turn |
    | `n_repeated`, `n_turns` | number of leading context turns and number of new turns |
    | `n_tokens`, `n_loss_tokens` | total token count and number of tokens in the loss mask |
    | `over_budget` | whether the only new turn plus the system turn exceeds the budget |
    | `text`, `loss_spans` | formatted turns and code point spans of the loss mask |
    | `ids`, `loss_mask` | if `with_tokens`: 32-bit little-endian token IDs and one mask byte each |

    Control tokens, role headers and texts are encoded separately, so no token crosses a mask boundary.
    Control tokens missing from the vocabulary get the next unused IDs. A conversation's first row is
    its system turn if it has the system role. It is repeated unless it fills the budget by itself.

    Text is never truncated: an oversized turn gets its own window. Rows are ordered by turn (nulls
    first), role and text, and are not deduplicated. A null role or text is treated as empty, and rows
    with a null ID form one conversation. Other columns are ignored, and empty input produces no
    windows.

    If `in_order` is set, each conversation's windows are contiguous and sorted. This adds a shuffle
    only for conversations longer than one segment.
    """
    spark = turns_df.sparkSession
    normalized_df = select_turn_columns(turns_df, columns)
    formatter = broadcast_model(
        spark, _WindowFormatter(tokenizer_path, rules, with_tokens)
    )
    fields = StructType.fromDDL(
        _WINDOW_SCHEMA + (_TOKEN_FIELDS if with_tokens else "")
    ).fields
    schema = StructType([normalized_df.schema.toNullable()["conv_id"], *fields])
    arrow_schema = to_arrow_schema(schema)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(formatter.value.windows(batches), arrow_schema)

    def build_windows(segments_df: DataFrame) -> DataFrame:
        return (
            segments_df.repartition(task_count(spark), "conv_id", "segment")
            .sortWithinPartitions("conv_id", "segment", "part", *TURN_ORDER)
            .select(
                "conv_id",
                "segment",
                "part",
                (col("role") == rules.system_role).alias("is_system"),
                col("role").isin(*rules.target_roles).alias("is_target"),
                format_role_header("role").alias("head"),
                escape_control_tokens("text").alias("text"),
            )
            .mapInArrow(format_partition, schema)
        )

    short_df, long_df = _segment_conversations(normalized_df, rules)
    if long_df is None:
        return build_windows(short_df)
    return build_windows(short_df).union(
        _sort_windows(build_windows(long_df)) if in_order else build_windows(long_df)
    )


def build_window_report(windows_df: DataFrame, in_order: bool = False) -> DataFrame:
    """Reconstruct and summarize each conversation from its windows to check for data loss.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover all unescaped text in the loss mask. Set `in_order` to skip the shuffle when
    the windows come directly from `format_chats` with `in_order` set.
    """
    if not in_order:
        windows_df = _sort_windows(windows_df)
    new_turns = F.filter(
        parse_turns("text"), lambda _, index: index >= col("n_repeated")
    )
    loss_text = array_join(extract_spans("text", "loss_spans"), "")
    parsed_df = windows_df.select(
        "conv_id", "text", new_turns.alias("turns"), loss_text.alias("loss")
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    count_cols = {
        "n_turns": size("turns"),
        "loss_chars": length("loss"),
        "formatted_chars": length("text"),
    }
    digest_cols = {"turns_sha256": array_join(lines, ""), "loss_sha256": col("loss")}
    return aggregate_conversations(parsed_df, count_cols, {}, digest_cols).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _sort_windows(windows_df: DataFrame) -> DataFrame:
    return windows_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )


def _segment_conversations(
    turns_df: DataFrame, rules: WindowConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Add `segment` and `part`, and return the single-segment and multi-segment (or None) conversations.

    Turns of long conversations are numbered with a range-partitioned sort. Each segment gets copies
    of the turns that its first window may repeat as context.
    """
    single_segment_cols = {"segment": lit(0).cast("long"), "part": lit(_OWN)}
    # Wrap the ID in a struct to make the join key null-safe.
    turns_df = turns_df.withColumn("key", struct("conv_id"))
    long_counts_df = materialize_with_size(
        turns_df.groupBy("key").count().where(col("count") > rules.segment_turns)
    )
    if not measure(long_counts_df).rows:
        return turns_df.withColumns(single_segment_cols), None

    turns_df = lookup_join(turns_df, long_counts_df, "key")
    numbered_df = with_ordinal(
        turns_df.where(isnotnull("count")), ["conv_id", *TURN_ORDER], "number"
    )
    offsets_df = materialize_with_size(
        numbered_df.groupBy("key").agg(F.min("number").alias("first"))
    )
    turn_index = col("number") - col("first")
    segment_size = lit(rules.segment_turns)
    own_segment, last_segment = (
        call_function("div", index, segment_size)
        for index in (turn_index, col("count") - 1)
    )
    is_system = (turn_index == 0) & (col("role") == rules.system_role)
    is_history = turn_index % segment_size >= segment_size - rules.history_turns
    end_segment = (
        when(is_system, last_segment)
        .when(is_history, least(own_segment + 1, last_segment))
        .otherwise(own_segment)
    )
    part = when(col("segment") == own_segment, _OWN).when(is_system, _SYSTEM_COPY)
    long_df = (
        lookup_join(numbered_df, offsets_df, "key")
        .withColumn("segment", explode(sequence(own_segment, end_segment)))
        .withColumn("part", part.otherwise(_HISTORY_COPY))
    )
    return turns_df.where(isnull("count")).withColumns(single_segment_cols), long_df


class _Turn(NamedTuple):
    conv_id: object
    segment: int
    part: int
    is_system: bool
    is_target: bool
    head: str
    text: str
    head_ids: np.ndarray
    text_ids: np.ndarray
    tokens: int


class _WindowFormatter:
    """Formats a partition's sorted rows as windows, buffering at most one window of turns."""

    def __init__(
        self, tokenizer_path: str, rules: WindowConfig, with_tokens: bool
    ) -> None:
        self._encoder = CachedTokenizer(tokenizer_path)
        self._rules = rules
        self._with_tokens = with_tokens
        self._opening, end_ids = np.split(
            self._encoder.control_ids([START_MARK, END_MARK]), 2
        )
        self._closing = np.append(
            end_ids, self._encoder.encode(pa.array([SEPARATOR]))[0]
        )

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        turns = (turn for batch in text_batches(batches) for turn in self._turns(batch))
        for (conv_id, segment), group in groupby(
            turns, attrgetter("conv_id", "segment")
        ):
            first_turn = segment * self._rules.segment_turns
            for context_turns, new_turns in _iter_window_turns(group, self._rules):
                yield {
                    "conv_id": conv_id,
                    "first_turn": first_turn,
                    **self._window(context_turns, new_turns),
                }
                first_turn += len(new_turns)

    def _turns(self, batch: pa.RecordBatch) -> Iterator[_Turn]:
        columns = [column.to_pylist() for column in batch.columns]
        token_counts = len(self._opening) + len(self._closing)
        for ids, offsets in (
            self._encoder.encode(batch[name]) for name in ("head", "text")
        ):
            columns.append(
                [ids[start:end] for start, end in pairwise(offsets.tolist())]
            )
            token_counts += np.diff(offsets)
        return map(_Turn, *columns, token_counts.tolist())

    def _window(self, context_turns: list[_Turn], new_turns: list[_Turn]) -> dict:
        texts = []
        ids = []
        loss_spans = []
        loss_token_spans = []
        n_chars = 0
        n_tokens = 0
        learns_end = self._rules.learns_end
        for index, turn in enumerate(context_turns + new_turns):
            if turn.is_target and index >= len(context_turns):
                start = n_chars + len(START_MARK) + len(turn.head)
                loss_spans.append(
                    (start, start + len(turn.text) + learns_end * len(END_MARK))
                )
                start = n_tokens + len(self._opening) + len(turn.head_ids)
                loss_token_spans.append(
                    (start, start + len(turn.text_ids) + learns_end)
                )
            texts.append(f"{START_MARK}{turn.head}{turn.text}{END_MARK}{SEPARATOR}")
            ids += self._opening, turn.head_ids, turn.text_ids, self._closing
            n_chars = n_chars + len(texts[-1])
            n_tokens = n_tokens + turn.tokens
        window = {
            "n_turns": len(new_turns),
            "n_repeated": len(context_turns),
            "n_tokens": n_tokens,
            "n_loss_tokens": sum(end - start for start, end in loss_token_spans),
            "over_budget": n_tokens > self._rules.budget,
            "text": "".join(texts),
            "loss_spans": loss_spans,
        }
        if self._with_tokens:
            mask = np.zeros(n_tokens, np.uint8)
            for start, end in loss_token_spans:
                mask[start:end] = 1
            window |= {
                "ids": np.concatenate(ids).tobytes(),
                "loss_mask": mask.tobytes(),
            }
        return window


def _iter_window_turns(
    turns: Iterable[_Turn], rules: WindowConfig
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield the context turns and new turns of each window in a segment.

    `buffer` holds the current window's turns, excluding the system turn. Its first `n_history` turns
    are repeated history. `prefix_sums[i]` is the cumulative token count before `buffer[i]`.
    """
    system_prefix, capacity = [], rules.budget
    buffer, prefix_sums, n_history, new_turns = [], [0], 0, []

    def finalize_window() -> tuple[list[_Turn], list[_Turn]]:
        starts_conversation = system_prefix and new_turns[0] is system_prefix[0]
        return (
            [] if starts_conversation else system_prefix + buffer[:n_history]
        ), new_turns

    for index, turn in enumerate(turns):
        is_system_prompt = (
            index == 0
            and turn.is_system
            and (turn.segment == 0 or turn.part == _SYSTEM_COPY)
        )
        if is_system_prompt and turn.tokens < capacity:
            system_prefix, capacity = [turn], capacity - turn.tokens
        elif turn.part != _SYSTEM_COPY:
            if turn.part == _OWN and (
                not new_turns
                or prefix_sums[-1] + turn.tokens - prefix_sums[0] > capacity
            ):
                if new_turns:
                    yield finalize_window()
                history_budget = max(
                    0, min(rules.history_tokens, capacity - turn.tokens)
                )
                min_start = max(0, len(buffer) - rules.history_turns)
                start = bisect_left(
                    prefix_sums, prefix_sums[-1] - history_budget, min_start
                )
                buffer, prefix_sums, n_history, new_turns = (
                    buffer[start:],
                    prefix_sums[start:],
                    len(buffer) - start,
                    [],
                )
            buffer.append(turn)
            prefix_sums.append(prefix_sums[-1] + turn.tokens)
        if turn.part == _OWN:
            new_turns.append(turn)
    yield finalize_window()


def _to_record_batches(
    windows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_chars = [], 0
    for window in windows:
        rows.append(window)
        if (n_chars := n_chars + len(window["text"])) >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
