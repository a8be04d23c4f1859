"""Tests for conversation repair against a brute-force edit search. All turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import batched, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from coursetrail.llm import turn_edits
from coursetrail.llm.agenda import Deduction, find_lightest_derivations
from coursetrail.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
    summarize_repairs,
)
from coursetrail.llm.queries import repair_reports
from coursetrail.llm.turn_edits import END, START, EditCosts
from tests.llm.corpus import to_multiset, make_corpus_df
from tests.support.plans import measure_shuffle_rows

WHITESPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
EDGE_CASE_TURNS = [
    (None, None, None, None),
    (None, 1, "user", "Anyone?"),
    (1, None, "assistant", "First, as it has no number.\x0b"),
    (1, 5, "user", "Twice."),
    (1, 5, "user", "Twice."),
    (1, 5, "assistant", "Twice."),
    (1, 9, "tool", "😀"),
    (2, 0, "system", "Alone."),
    (3, 0, "user", WHITESPACE),
    (3, 1, "user", WHITESPACE),
    (4, -(2**62), "", "No role! "),
    (4, 2**62 - 1, "User", "word " * 400_000 + "end."),
]


def brute_force_repair(role_sequence, costs=EditCosts()):
    """Enumerate all edit scripts and return the cost and audit string of the cheapest valid one."""
    insertions = [
        (costs.insert * len(new), "I" * len(new), new) for new in ("", "u", "a", "ua")
    ]
    edit_options = [insertions]
    for role_code, condition in batched(role_sequence, 2):
        penalty = costs.truncated if condition == "~" else 0
        keep_options = [
            (penalty, "K", role_code),
            *((penalty + costs.rerole, "R", new) for new in "ua"),
        ]
        edit_options += [
            [(costs.delete, "D", ""), *(keep_options if condition != "x" else [])],
            insertions,
        ]
    scripts = (tuple(zip(*choice)) for choice in product(*edit_options))
    valid_scripts = (
        script for script in scripts if re.fullmatch("(s?(ua)+)?", "".join(script[2]))
    )
    return min(
        (sum(edit_costs), "".join(edits)) for edit_costs, edits, _ in valid_scripts
    )


def reference_report(conv_id, rows):
    """Build the expected report by memoized recursion on turn index and previous repaired role."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects = []
    for n, (_, role, text) in enumerate(rows):
        is_duplicate = (role, text) in [row[1:] for row in rows[:n]]
        last_char = text.rstrip(WHITESPACE)[-1:]
        defects.append(
            "b"
            if not last_char
            else "d" if is_duplicate else "t" if last_char not in ".!?" else ""
        )
    next_roles = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def find_best_repair(n, prev_role, num_inserted=0):
        candidates = [(0, "", ())] if n == len(rows) and prev_role in ("", "a") else []
        steps = (
            [(3, "I", ROLES[next_roles[prev_role][-1]], "")] if num_inserted < 2 else []
        )
        if n < len(rows):
            steps.append((4, "D", None, None))
            if defects[n] in ("", "t"):
                _, role, text = rows[n]
                steps.append(
                    (
                        3 * len(defects[n]) + 3,
                        "R",
                        ROLES[next_roles[prev_role][-1]],
                        text,
                    )
                )
                if role and role[0] in next_roles[prev_role]:
                    steps.append((3 * len(defects[n]), "K", role, text))
        for edit_cost, edit, role, text in steps:
            next_index, next_inserted = (
                (n, num_inserted + 1) if edit == "I" else (n + 1, 0)
            )
            cost, audit, lines = find_best_repair(
                next_index, role[0] if role else prev_role, next_inserted
            )
            candidates.append(
                (
                    edit_cost + cost,
                    edit + audit,
                    (f"{role}:{text}",) * bool(role) + lines,
                )
            )
        return min(candidates, default=(10**9, "", ()))

    cost, audit, lines = find_best_repair(0, "")
    turn_numbers = {row[0] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        conv_id,
        gaps,
        *map(defects.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
        digest,
    )


def reference_reports(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role or "", text or ""))
    return [reference_report(*item) for item in conversations.items()]


def make_malformed_conversations(seed, num_conversations, max_turns):
    rng, turns = random.Random(seed), []
    for conv_id in range(10, 10 + num_conversations):
        num_turns = rng.randint(1, max_turns)
        for _ in range(num_turns):
            role = rng.choice(
                ["user", "user", "assistant", "assistant", "system", "tool", None]
            )
            text = f"{rng.randrange(num_turns)}{rng.choice(['.', '.', '? ', '!', '', ','])}"
            turn = rng.choice([None, *range(num_turns)])
            turns.append((conv_id, turn, role, text if rng.random() < 0.9 else ""))
    return turns


def role_sequence_strategy(max_turns):
    turn_strategy = st.tuples(st.sampled_from("suuaa "), st.sampled_from("..~x")).map(
        "".join
    )
    return st.lists(turn_strategy, max_size=max_turns).map("".join)


costs_strategy = st.builds(
    EditCosts, *(st.integers(min_cost, 4) for min_cost in (0, 0, 1, 0))
)


def test_agenda_waits_for_all_antecedents_and_stops_at_goal():
    def fail_if_called(weight):
        raise AssertionError("The goal was final before this item")

    deductions = [
        Deduction("sum", ("one", "two"), lambda x, y: x + y),
        Deduction("two", ("one", "one"), lambda left, right: left + right),
        Deduction("one", ("sum",), lambda weight: weight + 1),
        Deduction("far", ("heavy",), fail_if_called),
    ]
    axioms = {"one": 1, "two": 5, "heavy": 9}
    assert find_lightest_derivations(axioms, deductions, ["sum"]) == {"sum": 3}
    assert find_lightest_derivations(axioms, deductions[:3], ["two", "none"]) == {
        "two": 2
    }


@settings(deadline=None, max_examples=150)
@given(role_sequence_strategy(3), st.just(EditCosts()) | costs_strategy)
def test_repair_matches_brute_force(role_sequence, costs):
    assert turn_edits.repair(costs, role_sequence)[:2] == brute_force_repair(
        role_sequence, costs
    )


@settings(deadline=None, max_examples=300)
@given(
    role_sequence_strategy(14).filter(bool),
    st.integers(1, 4),
    st.just(EditCosts()) | costs_strategy,
)
def test_chunked_repair_matches_full_repair(role_sequence, part_turns, costs):
    parts = ["".join(part) for part in batched(role_sequence, 2 * part_turns)]
    groups = list(batched((turn_edits.options_of(costs, part) for part in parts), 2))
    group_options = turn_edits.choose_options(
        list(map(turn_edits.chain_options, groups)), START, END
    )
    part_options = [
        option
        for group, (entry_state, exit_state, _) in zip(groups, group_options)
        for option in turn_edits.choose_options(group, entry_state, exit_state)
    ]
    repairs = [
        turn_edits.repair(costs, part, *option[:2])
        for part, option in zip(parts, part_options)
    ]
    combined = sum(repair.cost for repair in repairs), "".join(
        repair.audit for repair in repairs
    )
    assert combined == turn_edits.repair(costs, role_sequence)[:2]


def test_repairs_example_conversation(spark):
    turns = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Why?"),
        (7, 2, "user", "Because."),
        (7, 3, "user", "Why?"),
        (7, 5, "user", "And then"),
        (7, 6, "assistant", "Then nothing."),
        (7, 7, "user", "Thanks!"),
    ]
    (result,) = repair_conversations(
        make_corpus_df(spark, turns, "conversations")
    ).collect()
    assert result[:3] == (7, 0, True) and result[4:] == (1, 0, 1, 1, 3, 13, "KKRDKKKI")
    assert [f"{role[0]}:{text}" for role, text in result.turns] == [
        *(
            "s:Be brief.",
            "u:Why?",
            "a:Because.",
            "u:And then",
            "a:Then nothing.",
            "u:Thanks!",
            "a:",
        )
    ]


@pytest.mark.parametrize("part_turns", [3, 256])
def test_edge_case_and_malformed_conversations_match_reference(spark, part_turns):
    turns = (
        EDGE_CASE_TURNS
        + make_malformed_conversations(1, 150, 25)
        + [(None, 2 + n, "user", "Hello?") for n in range(3)]
    )
    parts = repair_conversations(
        make_corpus_df(spark, turns, "conversations"), part_turns=part_turns
    )
    assert to_multiset(summarize_repairs(parts)) == to_multiset(
        reference_reports(turns)
    )


@pytest.mark.parametrize("part_turns", [2, 256])
def test_gap_count_is_null_on_bigint_overflow(spark, part_turns):
    turns = [(1, turn, "user", "Far.") for turn in (-(2**63), 0, 2**63 - 1)]
    parts = repair_conversations(
        make_corpus_df(spark, turns, "conversations"), part_turns=part_turns
    )
    assert summarize_repairs(parts).first().gaps is None


@pytest.mark.parametrize("turn", ["id", "0"], ids=["numbered", "copies"])
def test_large_conversation_is_distributed_across_tasks(
    spark, no_broadcasts, configure, turn
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = spark.range(0, 20_000, 1, 8).selectExpr(
        "1 AS conv_id",
        f"{turn} AS turn",
        f"if({turn} % 2 = 0, 'user', 'assistant') AS role",
        f"{turn} || '.' AS text",
    )
    parts = repair_conversations(turns, part_turns=100).withColumn(
        "task", spark_partition_id()
    )
    result = sorted(parts.collect(), key=lambda part: part.part)
    assert max(Counter(part.task for part in result).values()) < len(result) / 4
    expected = "K" * 20_000 if turn == "id" else "K" + "D" * 19_999 + "I"
    assert "".join(part.audit for part in result) == expected


def test_small_conversations_are_shuffled_once(spark):
    columns = ("id % 9 AS conv_id", "id AS turn", "'user' AS role", "'Hi.' AS text")
    assert measure_shuffle_rows(
        repair_reports(spark.range(100).selectExpr(*columns))
    ) == [100]


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert repair_reports(make_corpus_df(spark, [], "conversations")).collect() == []
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)


def test_repaired_turns_are_numbered_without_gaps_across_parts(spark, monkeypatch):
    monkeypatch.setattr(
        "coursetrail.llm.conversation_repair._PARTS_NUMBERED_TOGETHER", 2
    )
    rng = random.Random(5)
    long_conversation = [
        (None, 2 * n, rng.choice([*ROLES.values()]), f"Turn {n % 40}.")
        for n in range(50)
    ]
    rows = EDGE_CASE_TURNS + long_conversation
    parts = repair_conversations(
        make_corpus_df(spark, rows, "conversations"), part_turns=8
    )
    turns = explode_repaired_turns(parts)
    lines = defaultdict(list)
    for conv_id, turn, role, text in sorted(turns.collect(), key=lambda row: row.turn):
        assert turn == len(lines[conv_id])
        lines[conv_id].append(f"{role}:{text}")
    for conv_id, *_, digest in reference_reports(rows):
        assert (
            hashlib.sha256("\n".join(lines.pop(conv_id, [])).encode()).hexdigest()
            == digest
        )
    assert not lines


def test_empty_input_yields_no_repaired_turns(spark):
    assert explode_repaired_turns(
        repair_conversations(make_corpus_df(spark, [], "conversations"))
    ).isEmpty()
