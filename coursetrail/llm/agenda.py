"""Lightest derivations in a weighted hypergraph.

Implements Knuth's "A generalization of Dijkstra's algorithm" (1977). A deduction derives its head
from any number of tails, with a weight computed from the tail weights. The weight function must be
*superior*: monotone in each argument, and never less than any of them. This guarantees that the
minimum-weight item on the agenda cannot be improved, so its weight is final when it is popped.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple


class Deduction[Weight](NamedTuple):
    """A hyperedge deriving ``head`` from all ``tails``; ``weigh`` combines the tail weights."""

    head: Hashable
    tails: tuple[Hashable, ...]
    weigh: Callable[..., Weight]


def find_lightest_derivations[Weight](
    axioms: Mapping[Hashable, Weight],
    deductions: Sequence[Deduction[Weight]],
    goals: Iterable[Hashable],
) -> dict[Hashable, Weight]:
    """Return the minimum weight of each derivable goal, stopping once all goals are settled."""
    edges_by_tail = defaultdict(list)
    pending_tail_counts = [len(deduction.tails) for deduction in deductions]
    for index, deduction in enumerate(deductions):
        for tail in deduction.tails:
            edges_by_tail[tail].append(index)
    agenda = [
        (weight, ~index, item) for index, (item, weight) in enumerate(axioms.items())
    ]
    heapq.heapify(agenda)
    goal_set = set(goals)
    settled = {}
    goal_weights = {}
    while agenda and len(goal_weights) < len(goal_set):
        weight, _, item = heapq.heappop(agenda)
        if item in settled:
            continue
        settled[item] = weight
        if item in goal_set:
            goal_weights[item] = weight
        for index in edges_by_tail[item]:
            pending_tail_counts[index] -= 1
            head, tails, weight_fn = deductions[index]
            if not pending_tail_counts[index] and head not in settled:
                heapq.heappush(
                    agenda, (weight_fn(*map(settled.get, tails)), index, head)
                )
    return goal_weights
