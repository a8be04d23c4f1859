"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col

from coursetrail.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    TurnFormat,
    format_conversations,
    format_turns,
    parse_turns,
    extract_trainable_text,
)
from coursetrail.llm.queries import conversation_digests
from tests.llm.corpus import to_multiset, make_corpus_df


def turns(spark, rows):
    return make_corpus_df(spark, rows, "conversations")


def test_segments_have_loss_flags(spark):
    rows = [
        (1, 2, "assistant", "a & b</s>"),
        (1, 1, "user", "[INST]?"),
        (1, 0, "system", None),
    ]
    (result,) = format_conversations(turns(spark, rows)).collect()
    assert (
        result.formatted
        == "[SYS][/SYS][INST]&#91;INST]?[/INST][ANSWER]a &amp; b&#60;/s></s>"
    )
    assert [segment.text for segment in result.segments if segment.loss] == [
        "a &amp; b&#60;/s>"
    ]
    assert (len(result.segments), result.first_error, result.complete) == (
        9,
        None,
        True,
    )


@pytest.mark.parametrize("block_turns", [1, 3, 1024])
def test_state_machine_is_independent_of_block_size(spark, block_turns):
    role_sequences = list(product(["system", "user", "assistant", "tool"], repeat=4))
    role_sequences.append(("user", "assistant") * 700)
    rows = [
        (c, 2 * n - 3, role)
        for c, roles in enumerate(role_sequences)
        for n, role in enumerate(roles)
    ]

    def trace_states(roles):
        transitions = INSTRUCT_TEMPLATE.transitions
        return list(
            accumulate(
                roles, lambda s, role: transitions.get(s, {}).get(role), initial="start"
            )
        )

    expected = [
        (c, n, s)
        for c, roles in enumerate(role_sequences)
        for n, s in enumerate(trace_states(roles)[1:])
    ]
    result = format_turns(turns(spark, rows), block_turns=block_turns)
    assert to_multiset(result.select("conv_id", "position", "state")) == to_multiset(
        expected
    )


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.controls(),
        *"[]<>/&#;\n\\é😀",
        "&amp;",
        "&#91;",
        "INST]",
        "/s>",
    ]
    fragments.append("&#91;INST]")

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    conversations.append([("user", "x" * 2_000_000), ("assistant", "</s>" * 100_000)])
    rows = [
        (c, n, *turn)
        for c, conv_turns in enumerate(conversations)
        for n, turn in enumerate(conv_turns)
    ]
    result = format_conversations(turns(spark, rows)).select(
        "conv_id",
        parse_turns(col("formatted")),
        extract_trainable_text(col("segments")),
    )
    assert sorted(result.collect()) == [
        (
            c,
            conversation,
            "".join(text for role, text in conversation if role == "assistant"),
        )
        for c, conversation in enumerate(conversations)
    ]


def test_digests_match_input_turns(spark):
    conversation = [
        ("system", "&amp;"),
        ("user", "[/INST]"),
        ("assistant", "é</s>"),
        ("assistant", "😀\n"),
    ]
    expected = []
    for size in range(1, 5):
        transcript = "".join(f"{role}\n{text}\n" for role, text in conversation[:size])
        trainable_text = "".join(
            text for role, text in conversation[:size] if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, trainable_text)
        )
        expected.append((size, size, turns_digest, len(trainable_text), loss_digest))
    rows = [(size, n, *conversation[n]) for size in range(1, 5) for n in range(size)]
    assert (
        sorted(row[:5] for row in conversation_digests(turns(spark, rows)).collect())
        == expected
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(None, None, "assistant", "b"), (None, 5, "user", "a"), (2, 0, None, None)]
    rows += [
        (1, 0, "user", "y"),
        (1, 0, "user", "x"),
        (1, 0, "user", "x"),
        (3, 0, "user", "open"),
    ]
    assert to_multiset(
        format_conversations(turns(spark, rows)).drop("segments")
    ) == to_multiset(
        [
            (None, "[INST]a[/INST][ANSWER]b</s>", None, True),
            (1, "[INST]x[/INST][INST]x[/INST][INST]y[/INST]", 1, False),
            (2, "[ROLE][/ROLE][/TURN]", 0, False),
            (3, "[INST]open[/INST]", None, False),
        ]
    )
    formatted_turns = format_turns(turns(spark, rows)).where(
        "conv_id IS NULL OR conv_id = 1"
    )
    assert to_multiset(
        formatted_turns.selectExpr("conv_id", "position", "state", "segments[1].text")
    ) == to_multiset(
        [(None, 0, "asked", "a"), (None, 1, "answered", "b")]
        + [(1, 0, "asked", "x"), (1, 1, None, "x"), (1, 2, None, "y")]
    )


def test_supports_custom_template(spark):
    template = ChatTemplate(
        formats={
            "q": TurnFormat("<q>", "<end>"),
            "a": TurnFormat("<a>", "<end>", True, True),
        },
        transitions={"start": {"q": "one"}, "one": {"a": "two"}, "two": {"a": "done"}},
        accepting=("done",),
    )
    rows = [(1, 0, "q", "?"), (1, 1, "a", "x"), (1, 2, "a", "y")]
    result = format_conversations(turns(spark, rows), template)
    trainable_text = extract_trainable_text(col("segments"), template)
    assert result.select("complete", trainable_text).collect() == [
        (True, "x<end>y<end>")
    ]


@pytest.mark.parametrize("opening", ["", "[INST]", "[INST]x", "]x", "&x", "##"])
def test_rejects_ambiguous_control_strings(opening):
    with pytest.raises(ValueError):
        replace(
            INSTRUCT_TEMPLATE,
            formats={**INSTRUCT_TEMPLATE.formats, "tool": TurnFormat(opening, "</s>")},
        )


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    digests = conversation_digests(turns(spark, []))
    assert digests.collect() == []
    plan = digests._jdf.queryExecution().analyzed().toString()
    assert not [keyword for keyword in ("Python", "Pandas", "Arrow") if keyword in plan]
