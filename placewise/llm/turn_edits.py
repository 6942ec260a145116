"""Find the minimum-cost edits that make conversation turns alternate, using bounded memory.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
Four states describe every valid prefix, so this is a shortest-path search over a lattice with four
nodes per row. Each row stores two bytes of backpointers.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache

from pyarrow.fs import FileSystem

# A state is the role of the most recent turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = (None, "system", "user", "assistant")
NEXT_ROLE = (USER, USER, ASSISTANT, USER)

# Per-row operations in lexicographic order: delete (D), keep (K) or reassign the role (R). K and R
# may follow an insert (I). "ID" is omitted because delete-then-insert is equivalent and sorts first.
_EDIT_OPS = ("D", "IK", "IR", "K", "R")
_CLOSING_INSERTS = ("", "II", "I", "")
_UNUSABLE_FLAGS = ("blank", "duplicate")

# The states that can still be on an optimal path, with their costs relative to the minimum. They
# are ordered lexicographically by the edit sequences that reach them.
Frontier = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a row is free; `truncated` is added for a retained truncated row."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert - 1, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and an insert must cost something."
            )

    def of(self, edit: str, flag: str | None) -> int:
        """Return the cost of applying one edit to a row with the given quality flag."""
        if edit in "DI":
            return self.delete if edit == "D" else self.insert
        return (edit == "R") * self.rerole + (flag == "truncated") * self.truncated


def get_next_state(state: int, edits: str, role_initial: str) -> int | None:
    """Return the state after applying `edits` to a row, or None if it is kept in the wrong role."""
    for edit in edits.replace("D", ""):
        is_leading_system = edit == "K" and role_initial == "s" and state == START
        state = SYSTEM if is_leading_system else NEXT_ROLE[state]
        if edit == "K" and role_initial != ROLES[state][0]:
            return None
    return state


# Each state has at most nine incoming transitions, so a transition index fits in four bits.
_INCOMING_TRANSITIONS = [
    [
        (prev_state, op)
        for prev_state in STATES
        for op in _EDIT_OPS
        if any(
            get_next_state(prev_state, op, role_initial) == state
            for role_initial in "sua"
        )
    ]
    for state in STATES
]


class EditPlanner:
    """Plans edits for the conversations in a task, one at a time.

    At most `memory_turns` backpointers are held in memory. Older ones spill to a file under
    `spill_uri`.
    """

    def __init__(self, costs: EditCosts, memory_turns: int, spill_uri: str) -> None:
        self._costs = costs
        self._memory_turns = memory_turns
        self._spill_uri = spill_uri
        # There are few distinct frontiers, so nearly every step is a cache hit.
        self._step = lru_cache(1 << 16)(self._relax)

    def plan(self, rows: Iterable[tuple[str, str | None]]) -> Iterator[str]:
        """Consume all `(role_initial, flag)` rows, then yield one edit string per row.

        Ties between minimum-cost plans are broken by the lexicographic order of their edits.
        """
        frontier = ((START, 0),)
        store = _BackpointerStore(self._memory_turns, self._spill_uri)
        with closing(store):
            for role_initial, flag in rows:
                frontier, backpointers = self._step(frontier, role_initial, flag)
                store.append(backpointers)
            insert_cost = self._costs.insert
            final_state, _ = min(
                frontier, key=lambda x: x[1] + insert_cost * len(_CLOSING_INSERTS[x[0]])
            )
            ops = store.moves_to(final_state)
            pending_op = next(ops)
            for op in ops:
                yield pending_op
                pending_op = op
        yield pending_op + _CLOSING_INSERTS[final_state]

    def _relax(
        self, frontier: Frontier, role_initial: str, flag: str | None
    ) -> tuple[Frontier, int]:
        """Advance the frontier by one row and return it with the packed backpointers."""
        ops = ("D",) if flag in _UNUSABLE_FLAGS else _EDIT_OPS
        best = {}
        for prev_state, prev_cost in frontier:
            for op in ops:
                state = get_next_state(prev_state, op, role_initial)
                cost = prev_cost + sum(self._costs.of(edit, flag) for edit in op)
                if state is not None and (state not in best or cost < best[state][0]):
                    # No operation is a prefix of another, so candidates arrive in lexicographic
                    # order. Reinserting the key keeps the dict in that order too.
                    best.pop(state, None)
                    best[state] = cost, _INCOMING_TRANSITIONS[state].index(
                        (prev_state, op)
                    )
        min_cost = min(cost for cost, _ in best.values())
        # Prune costlier states: with three inserts and a delete, any state can follow the path
        # from any other.
        cutoff = min_cost + 3 * self._costs.insert + self._costs.delete
        next_frontier = tuple(
            (state, cost - min_cost)
            for state, (cost, _) in best.items()
            if cost <= cutoff
        )
        return next_frontier, sum(
            transition << 4 * state for state, (_, transition) in best.items()
        )


class _BackpointerStore:
    """Stores a conversation's backpointers, with the latest block in memory and the rest spilled."""

    def __init__(self, block_turns: int, spill_uri: str) -> None:
        self._block_turns = block_turns
        self._spill_uri = spill_uri
        self._latest, self._spilled_blocks = array("H"), 0
        self._file_system = self._path = self._sink = None

    def append(self, backpointers: int) -> None:
        if len(self._latest) == self._block_turns:
            self._spill()
        self._latest.append(backpointers)

    def moves_to(self, final_state: int) -> Iterator[str]:
        """Yield the operations in row order, after a backward pass finds each block's end state."""
        state, latest_ops = _backtrack(self._latest, final_state)
        if self._sink:
            self._sink.close()
            with self._file_system.open_input_file(self._path) as file:
                block_bytes = self._block_turns * self._latest.itemsize
                end_states = bytearray([state])

                def read_block(block_idx: int) -> array:
                    return array(
                        "H", file.read_at(block_bytes, block_idx * block_bytes)
                    )

                for block_idx in range(self._spilled_blocks - 1, 0, -1):
                    end_states.append(
                        _backtrack(read_block(block_idx), end_states[-1])[0]
                    )
                for block_idx, end_state in enumerate(reversed(end_states)):
                    yield from _backtrack(read_block(block_idx), end_state)[1]
        yield from latest_ops

    def close(self) -> None:
        if self._sink:
            self._sink.close()
            self._file_system.delete_file(self._path)

    def _spill(self) -> None:
        if self._sink is None:
            self._file_system, spill_dir = FileSystem.from_uri(self._spill_uri)
            self._file_system.create_dir(spill_dir)
            self._path = f"{spill_dir}/{uuid.uuid4().hex}.backpointers"
            self._sink = self._file_system.open_output_stream(self._path)
        self._sink.write(self._latest.tobytes())
        self._latest, self._spilled_blocks = array("H"), self._spilled_blocks + 1


def _backtrack(block: array, state: int) -> tuple[int, list[str]]:
    """Backtrack through a block from its end state, and return its start state and operations."""
    ops = []
    for backpointers in reversed(block):
        state, op = _INCOMING_TRANSITIONS[state][backpointers >> 4 * state & 15]
        ops.append(op)
    return state, ops[::-1]
