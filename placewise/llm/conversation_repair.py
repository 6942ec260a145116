"""Repair conversations with missing, blank, duplicate or truncated turns, or incorrect roles.

Rows are shuffled once, by conversation. A secondary sort gives the task two passes over each
conversation: the first reads only roles and faults to plan the edits, and the second includes the
text to apply them. This avoids buffering text in Python and bounds memory for any conversation length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    right,
    row_number,
    rtrim,
    when,
)
from pyspark.sql.types import StructType

from placewise.llm.conversations import (
    DEFAULT_TURN_COLUMNS,
    TURN_ORDER,
    TurnColumns,
    aggregate_conversations,
    select_turn_columns,
)
from placewise.llm.texts import BATCH_BYTES, BATCH_ROWS
from placewise.llm.turn_edits import (
    ROLES,
    START,
    EditCosts,
    EditPlanner,
    get_next_state,
)
from placewise.session import task_count
from placewise.storage.files import to_arrow_uri
from placewise.storage.scratch import resolve_work_folder

DEFAULT_EDIT_COSTS = EditCosts()
FAULT_TYPES = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_MAX_TURN_GAP = 2**63 - 1

# Pass IDs and turn numbers as strings, because pandas loses precision on integer columns with nulls.
_EDITS_SCHEMA = (
    "conv_id string, step long, edit string, cost long, position long, role string, text string, "
    "turn string, given_role string, fault string, is_illegal boolean, missing_before long"
)


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = DEFAULT_EDIT_COSTS,
    columns: TurnColumns = DEFAULT_TURN_COLUMNS,
    sentence_ends: str = ".!?",
    memory_turns: int = 1 << 20,
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation valid, one row per edit.

    A valid conversation is empty, or has an optional system turn followed by user/assistant pairs.
    Roles are matched by their first letter. Cost ties are broken by choosing the lexicographically
    smallest edit sequence.

    | Column | Meaning |
    | --- | --- |
    | `conv_id`, `step` | conversation ID and zero-based index of the edit within it |
    | `edit`, `cost` | `K` (keep), `R` (reassign role), `D` (delete) or `I` (insert empty turn), and its cost |
    | `position` | number of repaired turns before this edit |
    | `role`, `text` | the repaired turn; a deleted row keeps its text and has a null role |
    | `turn`, `given_role` | original turn number and role; null for an insert |
    | `fault` | first match among `blank`, `duplicate` and `truncated`, or null |
    | `is_illegal` | whether the role transition from the previous input row is invalid |
    | `missing_before` | count of turn numbers skipped since the previous input row |

    Blank rows and duplicates of an earlier role and text are always deleted. A row is truncated
    unless its last non-whitespace character is in `sentence_ends`.

    Rows are ordered by turn (nulls first), role and text. A null role or text is treated as empty,
    and rows with a null ID form one conversation. Text is never shortened, other columns are ignored,
    and empty input produces no edits. Each conversation's edits are contiguous and sorted.
    Backpointers beyond `memory_turns` are spilled to the shared scratch directory.
    """
    if memory_turns < 1:
        raise ValueError("The backpointers of at least one turn must fit into memory.")
    spark = turns_df.sparkSession
    normalized_df = select_turn_columns(turns_df, columns)
    spill_uri = to_arrow_uri(spark, resolve_work_folder(spark))
    column_names = StructType.fromDDL(_EDITS_SCHEMA).names

    def repair_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        return _to_pandas_batches(
            _iter_partition_edits(
                rows, EditPlanner(costs, memory_turns, spill_uri), costs
            ),
            column_names,
        )

    edits_df = _build_two_pass_rows(normalized_df, sentence_ends).mapInPandas(
        repair_partition, _EDITS_SCHEMA
    )
    cast_cols = {
        name: col(name).cast(normalized_df.schema[name].dataType)
        for name in ("conv_id", "turn")
    }
    return edits_df.withColumns(cast_cols)


def get_repaired_turns(edits_df: DataFrame) -> DataFrame:
    """Return the repaired conversations as `(conv_id, turn, role, text)`, with turns numbered from 0."""
    retained_df = edits_df.where(col("edit") != "D")
    return retained_df.select("conv_id", col("position").alias("turn"), "role", "text")


def build_repair_report(edits_df: DataFrame, in_order: bool = False) -> DataFrame:
    """Return one row per conversation with its fault counts and total repair `cost`.

    `audit` concatenates the edit codes, and `repaired_sha256` hashes the repaired turns as
    `role:text` lines. Set `in_order` to skip the shuffle when the edits come directly from
    `repair_conversations`.
    """
    if not in_order:
        edits_df = edits_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "step"
        )
    count_cols = {
        "gaps": col("missing_before"),
        **{fault: col("fault") == fault for fault in FAULT_TYPES},
        "illegal": col("is_illegal"),
        "cost": col("cost"),
    }
    line = concat(
        when(col("position") > 0, "\n").otherwise(""), "role", lit(":"), "text"
    )
    return aggregate_conversations(
        edits_df, count_cols, {"audit": col("edit")}, {"repaired_sha256": line}
    )


def _build_two_pass_rows(turns_df: DataFrame, sentence_ends: str) -> DataFrame:
    """Add `fault` and emit each conversation's rows twice: first without text, then with it."""
    # Detect duplicates with a sort-based window function, so tasks need no in-memory set of texts.
    duplicate_rank = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(col("last") == "", "blank")
        .when(col("copy") > 1, "duplicate")
        .when(~col("last").isin(*sentence_ends), "truncated")
    )
    return (
        turns_df.repartition(task_count(turns_df.sparkSession), "conv_id")
        .withColumns({"copy": duplicate_rank, "last": last_char})
        .withColumn("has_text", explode(array(lit(False), lit(True))))
        .sortWithinPartitions("conv_id", "has_text", *TURN_ORDER, "copy")
        .select(
            col("conv_id").cast("string"),
            col("turn").cast("string"),
            "role",
            when(col("has_text"), col("text")).alias("text"),
            fault.alias("fault"),
            "has_text",
        )
    )


def _iter_partition_edits(
    rows: Iterator[tuple], planner: EditPlanner, costs: EditCosts
) -> Iterator[tuple]:
    """Yield the `_EDITS_SCHEMA` rows for a partition. Passes and plans can span batch boundaries."""
    passes = (group for _, group in groupby(rows, attrgetter("has_text")))
    for planning_rows in passes:
        plan = planner.plan((row.role[:1], row.fault) for row in planning_rows)
        # The first edit is known only after the entire planning pass has been consumed.
        row_edits = next(plan)
        state = START
        step = 0
        position = 0
        prev_row = None
        for row in next(passes):
            for edit in row_edits:
                state = get_next_state(state, edit, row.role[:1])
                edit_fields = (
                    row.conv_id,
                    step,
                    edit,
                    costs.of(edit, row.fault),
                    position,
                )
                if edit == "I":
                    yield *edit_fields, ROLES[state], "", None, None, None, False, 0
                else:
                    role = {"K": row.role, "R": ROLES[state], "D": None}[edit]
                    yield *edit_fields, role, row.text, row.turn, row.role, row.fault, *_check_transition(
                        prev_row, row
                    )
                step = step + 1
                position = position + (edit != "D")
            row_edits, prev_row = next(plan, None), row


def _check_transition(prev_row: tuple | None, row: tuple) -> tuple[bool, int]:
    """Return whether the role transition is invalid and how many turns are missing between the rows."""
    if prev_row is None:
        return False, 0
    gap = 0 if prev_row.turn is None else int(row.turn) - int(prev_row.turn) - 1
    return prev_row.role[:1] + row.role[:1] not in _VALID_ROLE_TRANSITIONS, min(
        max(gap, 0), _MAX_TURN_GAP
    )


def _to_pandas_batches(
    edits: Iterable[tuple], column_names: list[str]
) -> Iterator[pd.DataFrame]:
    rows = []
    n_chars = 0
    text_index = column_names.index("text")
    for row in edits:
        rows.append(row)
        n_chars += len(row[text_index])
        if n_chars >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
            yield pd.DataFrame(rows, columns=column_names)
            rows, n_chars = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=column_names)
