"""Test conversation repair against an exhaustive search of edit sequences, using synthetic data."""

import random
import re
import tracemalloc
from itertools import pairwise, product

import pytest

from placewise.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from placewise.llm.conversations import TurnColumns
from placewise.llm.turn_edits import EditCosts, EditPlanner
from tests.helpers import get_file_mtimes, get_physical_plan, table
from tests.llm.chats import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    digest,
    generate_random_turns,
    create_turns_df,
)
from tests.llm.corpus import to_multiset

VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")
ROW_KINDS = [*product("suax", (None, "truncated")), ("u", "blank")]


def choices(role_initial, fault, costs):
    """Yield `(edit, role initial, cost)` for each edit that can be applied to a row."""
    yield "D", "", costs.delete
    if fault in (None, "truncated"):
        penalty = costs.truncated if fault else 0
        yield "K", role_initial or "?", penalty
        yield from (("R", role, costs.rerole + penalty) for role in "ua")


def enumerate_repairs(turns, costs, roles="", edits="", cost=0):
    """Yield `(cost, edits)` for every repair with at most two consecutive inserts."""
    if not VALID_PREFIX_PATTERN.fullmatch(roles) or edits.endswith("III"):
        return
    if not turns and VALID_ROLES_PATTERN.fullmatch(roles):
        yield cost, edits
    for role in "ua":
        yield from enumerate_repairs(
            turns, costs, roles + role, edits + "I", cost + costs.insert
        )
    for edit, role, edit_cost in choices(*turns[0], costs) if turns else ():
        yield from enumerate_repairs(
            turns[1:], costs, roles + role, edits + edit, cost + edit_cost
        )


def find_min_cost_repair(turns, costs=EditCosts()):
    """Return the minimum `(cost, edits, role initials)` using backward dynamic programming."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    def relax_inserts(best_suffix):
        for prev_role, role in [("u", "a"), ("a", "u"), ("s", "u"), ("", "u")] * 2:
            cost, edits, roles = best_suffix[role]
            best_suffix[prev_role] = min(
                best_suffix[prev_role], (cost + costs.insert, "I" + edits, role + roles)
            )
        return best_suffix

    best_suffix = relax_inserts(
        {
            prev_role: (0 if prev_role in "a" else 10**9, "", "")
            for prev_role in transitions
        }
    )
    for row in reversed(turns):
        candidates = {prev_role: [] for prev_role in transitions}
        for prev_role, (edit, role, edit_cost) in product(
            transitions, choices(*row, costs)
        ):
            if role in transitions[prev_role]:
                cost, edits, roles = best_suffix[role or prev_role]
                candidates[prev_role].append(
                    (cost + edit_cost, edit + edits, role + roles)
                )
        best_suffix = relax_inserts(
            {prev_role: min(repairs) for prev_role, repairs in candidates.items()}
        )
    return best_suffix[""]


def reference_faults(turns):
    seen = set()
    for _, role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace or (role, text) in seen:
            yield "duplicate" if non_whitespace else "blank"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"
        seen.add((role, text))


def reference_report(rows):
    for conv_id, turns in group_by_conversation(rows).items():
        faults, initials = list(reference_faults(turns)), [
            role[:1] for _, role, _ in turns
        ]
        cost, edits, roles = find_min_cost_repair(list(zip(initials, faults)))
        input_turns = iter(turns)
        roles = iter(roles)
        lines = []
        for edit in edits:
            _, role, text = (None, None, "") if edit == "I" else next(input_turns)
            if edit != "D":
                new_role = {"u": "user", "a": "assistant"}.get(next(roles))
                lines.append(f"{role if edit == 'K' else new_role}:{text}")
        turn_numbers = {turn for turn, _, _ in turns if turn is not None}
        num_missing = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        num_invalid_transitions = sum(
            a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
        )
        yield conv_id, num_missing, *fault_counts, num_invalid_transitions, cost, edits, digest(
            "\n".join(lines)
        )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(0, 0, 1, 0), EditCosts(5, 9, 1, 4)]
)
def test_planner_finds_min_cost_repair(costs, tmp_path):
    planner = EditPlanner(costs, 100, tmp_path.as_uri())
    for length in (1, 2, 3):
        for turns in product(ROW_KINDS, repeat=length):
            expected = min(enumerate_repairs(turns, costs))
            assert "".join(planner.plan(turns)) == expected[1]
            assert find_min_cost_repair(turns, costs)[:2] == expected


@pytest.mark.parametrize("memory_turns", [1, 7, 1000])
def test_long_plans_are_independent_of_spill_threshold(memory_turns, tmp_path):
    rng = random.Random(0)
    planner = EditPlanner(EditCosts(), memory_turns, tmp_path.as_uri())
    for _ in range(300):
        turns = rng.choices(rng.sample(ROW_KINDS, 3), k=rng.randint(1, 60))
        assert "".join(planner.plan(turns)) == find_min_cost_repair(turns)[1]
    assert not get_file_mtimes(tmp_path)


def test_large_conversation_spills_two_bytes_per_row(tmp_path):
    planner = EditPlanner(EditCosts(), 1000, tmp_path.as_uri())
    tracemalloc.start()
    plan = planner.plan(("uua"[i % 3], None) for i in range(150_000))
    assert next(plan) == "K"
    spill_sizes = [path.stat().st_size for path in get_file_mtimes(tmp_path)]
    assert sum(1 for _ in plan) == 149_999
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        spill_sizes == [2 * 149_000]
        and peak_bytes < 150_000
        and not get_file_mtimes(tmp_path)
    )


def test_repairs_conversations_spanning_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    indexed_turns = enumerate(generate_random_turns(1, 6000, 6))
    large_conversation = [
        (0, i, role, f"{i % 5 and i} {text}") for i, (_, _, role, text) in indexed_turns
    ]
    rows = EDGE_CASE_TURNS + generate_random_turns(0, 400, 9) + large_conversation
    edits_df = repair_conversations(create_turns_df(spark, rows), memory_turns=500)
    assert to_multiset(
        build_repair_report(edits_df, in_order=True).collect()
    ) == to_multiset(reference_report(rows))


def test_stored_edits_produce_same_report_and_valid_conversations(spark, tmp_path):
    rows = EDGE_CASE_TURNS + generate_random_turns(2, 100, 9)
    repair_conversations(create_turns_df(spark, rows)).repartition(4).write.parquet(
        f"{tmp_path}/edits"
    )
    edits_df = spark.read.parquet(f"{tmp_path}/edits")
    assert to_multiset(build_repair_report(edits_df).collect()) == to_multiset(
        reference_report(rows)
    )
    for turns in group_by_conversation(get_repaired_turns(edits_df).collect()).values():
        assert VALID_ROLES_PATTERN.fullmatch("".join(role[0] for _, role, _ in turns))
        assert [turn for turn, _, _ in turns] == list(range(len(turns)))
    original_rows = (
        edits_df.filter("edit != 'I'")
        .select("conv_id", "turn", "given_role", "text")
        .collect()
    )
    assert group_by_conversation(original_rows) == group_by_conversation(rows)


def test_records_edits_with_custom_columns_and_costs(spark):
    rows = [
        ("a", 1, "assistant", "Hi;"),
        ("a", 4, "tool", "42"),
        ("a", 5, "assistant", " "),
    ]
    turns_df = table(spark, rows, "`chat.id` string, n int, who string, said string")
    columns = TurnColumns("chat.id", "n", "who", "said")
    edits_df = repair_conversations(
        turns_df, EditCosts(rerole=9), columns, sentence_ends=";"
    )
    assert edits_df.collect() == [
        ("a", 0, "I", 2, 0, "user", "", None, None, None, False, 0),
        ("a", 1, "K", 0, 1, "assistant", "Hi;", 1, "assistant", None, False, 0),
        ("a", 2, "D", 3, 2, None, "42", 4, "tool", "truncated", True, 2),
        ("a", 3, "D", 3, 2, None, " ", 5, "assistant", "blank", True, 0),
    ]


def test_repair_and_report_share_single_shuffle_and_handle_empty_input(spark):
    turns_df = spark.range(9).selectExpr(
        "id conv_id", "id turn", "'user' role", "'Hi.' text"
    )
    report_df = build_repair_report(repair_conversations(turns_df), in_order=True)
    assert get_physical_plan(report_df).count(") Exchange") == 1
    assert (
        build_repair_report(repair_conversations(create_turns_df(spark, []))).collect()
        == []
    )


def test_rejects_invalid_config(spark):
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="at least one turn"):
        repair_conversations(create_turns_df(spark, []), memory_turns=0)
