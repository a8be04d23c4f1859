"""Format conversations for training, with a loss flag on every text segment.

A declarative template defines each role's turn delimiters and the allowed order of roles. A
finite-state machine over the roles validates the turn order. Only built-in expressions are used,
so no Python runs on the executors.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

_ESCAPE, _ESCAPED_ESCAPE = "&", "&amp;"
_ESCAPE_CHARACTERS = set("&#;amp0123456789")


@dataclass(frozen=True)
class TurnFormat:
    """The control strings that delimit a role's text, and which parts contribute to the loss."""

    opening: str
    closing: str
    text_loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role turn formats and the state machine that defines valid role sequences."""

    formats: Mapping[str, TurnFormat]
    transitions: Mapping[str, Mapping[str, str]]
    """For each state, a mapping from allowed role to next state."""
    accepting: tuple[str, ...]
    """The states in which a conversation is complete."""
    start: str = "start"
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    """Fallback delimiters for roles without a format: role prefix, role suffix and turn suffix."""

    def __post_init__(self) -> None:
        """Reject control strings that would make formatted text ambiguous to parse."""
        openings = [fmt.opening for fmt in self.formats.values()] + [self.other_role[0]]
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening of its own")
        for control in self.controls():
            if not control or _ESCAPE in control or control[0] in _ESCAPE_CHARACTERS:
                raise ValueError(f"{control!r} cannot be told from escaped text")
        for left, right in product(self.controls(), repeat=2):
            suffixes = (left[offset:] for offset in range(left == right, len(left)))
            if any(
                suffix.startswith(right) or right.startswith(suffix)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"The control strings {left!r} and {right!r} can overlap"
                )

    def controls(self) -> list[str]:
        """Return the distinct control strings that delimit turns."""
        delimiters = [
            delimiter
            for fmt in self.formats.values()
            for delimiter in (fmt.opening, fmt.closing)
        ]
        return list(dict.fromkeys([*delimiters, *self.other_role]))

    def escape(self, text: Column) -> Column:
        """Escape ``&`` as ``&amp;``, and the first character of a control string as ``&#code;``."""
        for raw, escaped in self._escapes():
            text = replace(text, lit(raw), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        for raw, escaped in reversed(self._escapes()):
            text = replace(text, lit(escaped), lit(raw))
        return text

    def _escapes(self) -> list[tuple[str, str]]:
        control_escapes = [
            (control, f"&#{ord(control[0])};{control[1:]}")
            for control in self.controls()
        ]
        return [(_ESCAPE, _ESCAPED_ESCAPE), *control_escapes]


INSTRUCT_TEMPLATE = ChatTemplate(
    formats={
        "system": TurnFormat("[SYS]", "[/SYS]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[ANSWER]", "</s>", text_loss=True),
    },
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=("answered",),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as one training example per conversation.

    The result has ``conv_id``, ``segments`` (``text, loss`` structs), their concatenated text as
    ``formatted``, ``first_error`` (the zero-based position of the first invalid role transition, or
    null) and a ``complete`` flag. Out-of-order turns are still formatted normally.

    Turns are sorted by ``turn`` with nulls last, then by role and text. A null role or text is treated
    as empty, duplicate rows count as separate turns, and rows with a null ``conv_id`` form one
    conversation. The text is shuffled once. Use :func:`format_turns` if a conversation may be too
    large for a single row.
    """
    machine = _RoleStateMachine(template)
    segments = transform(
        "turns", lambda turn: _build_turn_segments(turn["role"], turn["text"], template)
    )
    examples = (
        _normalise_turns(turns)
        .groupBy("conv_id")
        .agg(_collect_sorted_turns("text").alias("turns"))
        .withColumns(
            {"segments": flatten(segments), "run": machine.run(col("turns.role"))}
        )
    )
    is_complete = (
        machine.name(col("run.state")).isin(*template.accepting).eqNullSafe(True)
    )
    return examples.select(
        "conv_id",
        "segments",
        array_join("segments.text", "").alias("formatted"),
        expr("if(run.state IS NULL, run.allowed, NULL) AS first_error"),
        is_complete.alias("complete"),
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    block_turns: int = 1024,
) -> DataFrame:
    """Format conversations of any length like :func:`format_conversations`, with one row per turn.

    The result has ``conv_id``, the turn's zero-based ``position``, its ``role``, the machine's
    ``state`` after it, and its ``segments``. The state is null from the first error onward.

    Each conversation is distributed across tasks in blocks of ``block_turns`` turn numbers. The
    machine first runs over each block from every possible state; composing those transitions gives
    each block's actual entry state.
    """
    machine = _RoleStateMachine(template)
    block_key = f"struct(conv_id, ifnull(turn DIV {block_turns}, {2**63 - 1}) AS block) AS place"
    blocks = _normalise_turns(turns).groupBy(expr(block_key))
    steps = (
        blocks.agg(_collect_sorted_turns("text").alias("turns"))
        .join(_compute_block_entry_states(blocks, machine), "place")
        .withColumn("states", machine.trace(col("entry"), col("turns.role")))
        .select("*", posexplode(arrays_zip("turns", "states")).alias("index", "step"))
    )
    return steps.select(
        "place.conv_id",
        expr("before + index AS position"),
        "step.turns.role",
        machine.name(col("step.states")).alias("state"),
        _build_turn_segments(
            col("step.turns.role"), col("step.turns.text"), template
        ).alias("segments"),
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse a formatted conversation back into an array of ``role, text`` structs."""
    role_prefix, role_suffix, turn_suffix = template.other_role
    delimiters = [(fmt.opening, fmt.closing) for fmt in template.formats.values()]
    patterns = (
        f"{re.escape(start)}.*?{re.escape(end)}"
        for start, end in [*delimiters, (role_prefix, turn_suffix)]
    )

    def strip_delimiters(raw_turn: Column, opening: str, closing: str) -> Column:
        return substring(
            raw_turn, len(opening) + 1, length(raw_turn) - len(opening + closing)
        )

    def build_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), template.unescape(text).alias("text"))

    def parse_turn(raw_turn: Column) -> Column:
        role_and_text = split(
            strip_delimiters(raw_turn, role_prefix, turn_suffix),
            re.escape(role_suffix),
            2,
        )
        turn = build_turn(
            template.unescape(get(role_and_text, 0)), get(role_and_text, 1)
        )
        for role, turn_format in template.formats.items():
            role_turn = build_turn(
                lit(role),
                strip_delimiters(raw_turn, turn_format.opening, turn_format.closing),
            )
            turn = when(raw_turn.startswith(turn_format.opening), role_turn).otherwise(
                turn
            )
        return turn

    return transform(
        regexp_extract_all(formatted, lit("(?s)" + "|".join(patterns)), 0), parse_turn
    )


def extract_trainable_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Unescape and concatenate the text of all segments that contribute to the loss."""
    trainable = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(trainable["text"], lambda text: template.unescape(text)), ""
    )


class _RoleStateMachine:
    """A template's transitions as column expressions. States are integers; null is the dead state."""

    def __init__(self, template: ChatTemplate) -> None:
        transitions = template.transitions
        targets = [state for roles in transitions.values() for state in roles.values()]
        self.states = list(dict.fromkeys([template.start, *transitions, *targets]))
        self._roles = list(
            dict.fromkeys(role for roles in transitions.values() for role in roles)
        )
        state_ids = {state: index for index, state in enumerate(self.states)}
        self._table = [
            state_ids.get(transitions.get(state, {}).get(role))
            for role in [None, *self._roles]
            for state in self.states
        ]

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn by ``role``."""
        role_index = array_position(lit(self._roles).cast("array<string>"), role).cast(
            "int"
        )
        return get(
            lit(self._table).cast("array<int>"), role_index * len(self.states) + state
        )

    def run(self, roles: Column) -> Column:
        """Return a conversation's final ``state`` and its number of valid turns (``allowed``)."""

        def advance(acc: Column, role: Column) -> Column:
            state = self.step(acc["state"], role)
            valid_count = acc["allowed"] + state.isNotNull().cast("int")
            return struct(state.alias("state"), valid_count.alias("allowed"))

        initial = expr("CAST((0, 0) AS struct<state int, allowed bigint>)")
        return aggregate(roles, initial, advance)

    def outcomes(self, roles: Column) -> Column:
        """Return the final state of a sequence of turns for each possible entry state."""
        return transform(
            sequence(lit(0), lit(len(self.states) - 1)),
            lambda entry_state: aggregate(
                roles, entry_state, lambda state, role: self.step(state, role)
            ),
        )

    def trace(self, entry_state: Column, roles: Column) -> Column:
        """Return the state after each turn, starting from ``entry_state``."""
        return aggregate(
            roles,
            array(entry_state).cast("array<int>"),
            lambda states, role: array_append(
                states, self.step(element_at(states, -1), role)
            ),
            lambda states: F.slice(states, 2, size(states)),
        )

    def name(self, state: Column) -> Column:
        """Return the template's name for a state ID."""
        return get(lit(self.states), state)


def _normalise_turns(turns: DataFrame) -> DataFrame:
    return turns.selectExpr(
        "conv_id",
        "turn",
        "ifnull(string(role), '') AS role",
        "ifnull(string(text), '') AS text",
    )


def _collect_sorted_turns(*extra_cols: str) -> Column:
    """Aggregate turns into a sorted array of structs that include the role and ``extra_cols``."""
    is_unnumbered = isnull("turn").alias("unnumbered")
    return sort_array(collect_list(struct(is_unnumbered, "turn", "role", *extra_cols)))


def _compute_block_entry_states(
    blocks: GroupedData, machine: _RoleStateMachine
) -> DataFrame:
    """Return each block's key (``place``), preceding turn count (``before``) and ``entry`` state.

    Only one small summary per block is collected for each conversation, without any text.
    """
    summaries = blocks.agg(
        count("*").alias("size"), _collect_sorted_turns()["role"].alias("roles")
    )
    summary = struct(
        "place.block", "size", machine.outcomes(col("roles")).alias("outcomes")
    )

    def append_next_entry(entries: Column, block: Column) -> Column:
        previous = element_at(entries, -1)
        offset = previous["before"] + block["size"]
        entry_state = get(block["outcomes"], previous["entry"])
        return array_append(
            entries, struct(offset.alias("before"), entry_state.alias("entry"))
        )

    initial = expr("CAST(array((0, 0)) AS array<struct<before bigint, entry int>>)")
    return (
        summaries.groupBy("place.conv_id")
        .agg(sort_array(collect_list(summary)).alias("blocks"))
        .withColumn("entries", aggregate("blocks", initial, append_next_entry))
        .select("conv_id", inline(arrays_zip("blocks", "entries")))
        .where("blocks IS NOT NULL")
        .selectExpr(
            "struct(conv_id, blocks.block) AS place", "entries.before", "entries.entry"
        )
    )


def _build_turn_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    """Build the ``text, loss`` segments for a turn's opening, escaped text and closing."""
    role_prefix, role_suffix, turn_suffix = template.other_role
    fallback_opening = concat(lit(role_prefix), template.escape(role), lit(role_suffix))

    def get_format_attr(attribute: str, value: Column) -> Column:
        for name, turn_format in template.formats.items():
            value = when(role == name, getattr(turn_format, attribute)).otherwise(value)
        return value

    parts = [
        (get_format_attr("opening", fallback_opening), lit(False)),
        (template.escape(text), get_format_attr("text_loss", lit(False))),
        (
            get_format_attr("closing", lit(turn_suffix)),
            get_format_attr("closing_loss", lit(False)),
        ),
    ]
    return array(
        *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
    )
