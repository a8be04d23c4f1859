"""Find minimum-cost edits that repair a sequence of turns, using a weighted deduction system.

A conversation is valid if its role initials match ``(s?(ua)+)?``. The system's items are spans and
its axioms are single edits. It has one inference rule: a span that starts at the first turn can be
extended by an adjacent span whose entry state equals its exit state.

A *shape* encodes everything a repair needs to know about a sequence of turns, in two characters per
turn: the role's initial and a status of ``SOUND``, ``TRUNCATED`` or ``UNUSABLE``. Long
conversations are solved in chunks. Each chunk is reduced to its *options*, the minimum-cost path
between each pair of states, and the same rule then chains options instead of single edits.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, product
from typing import NamedTuple

from coursetrail.llm.agenda import Deduction, find_lightest_derivations

SOUND, TRUNCATED, UNUSABLE = ".", "~", "x"
DELETE, INSERT, KEEP, REROLE = "DIKR"
START, INSTRUCTED, ASKED, ANSWERED, END = range(5)

# For each state: the next state for each allowed role initial, and the role expected next.
_TRANSITIONS = {
    START: {"s": INSTRUCTED, "u": ASKED},
    INSTRUCTED: {"u": ASKED},
    ASKED: {"a": ANSWERED},
    ANSWERED: {"u": ASKED},
}
_EXPECTED_ROLE = {
    START: "user",
    INSTRUCTED: "user",
    ASKED: "assistant",
    ANSWERED: "user",
}
_TURNS_TO_END = {START: 0, INSTRUCTED: 2, ASKED: 1, ANSWERED: 0}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit (keeping is free) and the penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something"
            )


class SpanTransition(NamedTuple):
    """A deduction item: turns ``[start, stop)`` can lead from state ``entry`` to state ``exit``."""

    start: int
    entry: int
    stop: int
    exit: int


class Weight(NamedTuple):
    """A span's weight, ordered by cost, then by audit string as if left-padded per earlier turn.

    The padding makes concatenation a superior function in its second argument too. It is monotone
    because insertion has a positive cost: of two audit strings for the same turns at the same cost,
    neither is a prefix of the other.
    """

    cost: int
    minus_start: int
    audit: str

    def then(self, other: "Weight") -> "Weight":
        """Return the weight of this span concatenated with the next."""
        return Weight(
            self.cost + other.cost, self.minus_start, self.audit + other.audit
        )


class RepairOption(NamedTuple):
    """A chunk's minimum-cost path between two states. Its options are sorted by audit string."""

    entry: int
    exit: int
    cost: int


class RepairedTurn(NamedTuple):
    """A repaired turn: its ``source`` index (None if inserted) and ``role`` (None if unchanged)."""

    source: int | None
    role: str | None


class Repair(NamedTuple):
    """The minimum-cost edits for a sequence of turns, and the resulting turns."""

    cost: int
    audit: str
    plan: list[RepairedTurn]


def repair(costs: EditCosts, shape: str, entry: int = START, exit: int = END) -> Repair:
    """Return the minimum-cost repair between two states, breaking ties by smallest audit string."""
    cost, _, audit = _find_min_weights(
        _build_edit_axioms(costs, shape), [(entry, exit)]
    )[entry, exit]
    plan, source_index, state = [], 0, entry
    for edit in audit:
        if edit != DELETE:
            role = None if edit == KEEP else _EXPECTED_ROLE[state]
            plan.append(RepairedTurn(None if edit == INSERT else source_index, role))
            state = _TRANSITIONS[state][role[0] if role else shape[2 * source_index]]
        source_index += edit != INSERT
    return Repair(cost, audit, plan)


def options_of(costs: EditCosts, shape: str) -> list[RepairOption]:
    """Return the repair options for a non-empty chunk of turns."""
    return _find_repair_options(_build_edit_axioms(costs, shape))


def chain_options(chunks: Sequence[Sequence[RepairOption]]) -> list[RepairOption]:
    """Merge the repair options of consecutive chunks into options for the combined chunk."""
    return _find_repair_options(_build_option_axioms(chunks))


def choose_options(
    chunks: Sequence[Sequence[RepairOption]], entry: int, exit: int
) -> list[RepairOption]:
    """Return each consecutive chunk's option on the minimum-cost path between two states."""
    audit = _find_min_weights(_build_option_axioms(chunks), [(entry, exit)])[
        entry, exit
    ].audit
    return [options[ord(rank)] for options, rank in zip(chunks, audit, strict=True)]


def _build_edit_axioms(costs: EditCosts, shape: str) -> dict[SpanTransition, Weight]:
    """Build the axioms for single edits. Insertions precede a turn or end the conversation."""
    num_turns, axioms = len(shape) // 2, {}
    for state, num_missing in _TURNS_TO_END.items():
        end_weight = Weight(
            num_missing * costs.insert, -num_turns, num_missing * INSERT
        )
        axioms[SpanTransition(num_turns, state, num_turns, END)] = end_weight
    for (position, turn), state in product(enumerate(batched(shape, 2)), _TRANSITIONS):
        for cost, edit, next_state in _iter_turn_edits(costs, state, *turn):
            span = SpanTransition(
                position, state, position + (edit != INSERT), next_state
            )
            axioms.setdefault(span, Weight(cost, -position, edit))
    return axioms


def _iter_turn_edits(
    costs: EditCosts, state: int, role_initial: str, status: str
) -> Iterator[tuple[int, str, int]]:
    """Yield ``(cost, edit, next_state)`` for each edit that applies to a turn.

    ``KEEP`` precedes ``REROLE`` because it has the lower weight when both reach the same state.
    """
    expected_state = _TRANSITIONS[state][_EXPECTED_ROLE[state][0]]
    yield costs.delete, DELETE, state
    yield costs.insert, INSERT, expected_state
    if status != UNUSABLE:
        penalty = costs.truncated if status == TRUNCATED else 0
        if role_initial in _TRANSITIONS[state]:
            yield penalty, KEEP, _TRANSITIONS[state][role_initial]
        yield penalty + costs.rerole, REROLE, expected_state


def _build_option_axioms(
    chunks: Sequence[Sequence[RepairOption]],
) -> dict[SpanTransition, Weight]:
    """Build an axiom per option, encoding its rank as one character that sorts like its audit."""
    return {
        SpanTransition(position, entry, position + 1, exit): Weight(
            cost, -position, chr(rank)
        )
        for position, options in enumerate(chunks)
        for rank, (entry, exit, cost) in enumerate(options)
    }


def _find_repair_options(axioms: Mapping[SpanTransition, Weight]) -> list[RepairOption]:
    weights = _find_min_weights(axioms, product(_TRANSITIONS, [*_TRANSITIONS, END]))
    sorted_state_pairs = sorted(weights, key=lambda states: weights[states].audit)
    return [
        RepairOption(*states, weights[states].cost) for states in sorted_state_pairs
    ]


def _find_min_weights(
    axioms: Mapping[SpanTransition, Weight], state_pairs: Iterable[tuple[int, int]]
) -> dict[tuple[int, int], Weight]:
    """Return the full span's minimum weight for each given (entry, exit) pair that is reachable."""
    length = max(span.stop for span in axioms)
    goals = [SpanTransition(0, entry, length, exit) for entry, exit in state_pairs]
    entry_states = sorted({goal.entry for goal in goals})
    empty_spans = {
        SpanTransition(0, entry, 0, entry): Weight(0, 0, "") for entry in entry_states
    }
    deductions = [
        Deduction(
            (0, entry, step.stop, step.exit), ((0, entry, *step[:2]), step), Weight.then
        )
        for entry, step in product(entry_states, axioms)
    ]
    weights = find_lightest_derivations({**axioms, **empty_spans}, deductions, goals)
    return {(goal.entry, goal.exit): weights[goal] for goal in goals if goal in weights}
