"""Depth-first branch-and-bound search for the minimum-cost edits that make conversation turns alternate.

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs. A search
*node* is the number of turns consumed together with the state of that grammar. An *audit* is the edit script, with
one letter per edit: K (keep), R (rerole), D (delete) or I (insert).
"""

from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ACCEPTING_STATES = (START, AFTER_ASSISTANT)


class EditCosts(NamedTuple):
    """The cost of each edit (at least 1), plus the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class TurnFeatures(NamedTuple):
    """The properties of a turn that the search uses."""

    initial: str
    must_go: bool
    is_truncated: bool


class Repair(NamedTuple):
    """An edit script and its cost. Repairs compare by cost, then lexicographically by audit; lower is better."""

    cost: int
    audit: str


def expected_role(state: int) -> str:
    """Return the role to assign to an inserted or re-roled turn in `state`."""
    return "assistant" if state == AFTER_USER else "user"


def state_after(role: str) -> int:
    return {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}[role[0]]


def cheapest_repair(
    turns: Sequence[TurnFeatures], entry: int, goal: int | None, costs: EditCosts
) -> Repair | None:
    """Return the minimum-cost repair of `turns` from state `entry` to state `goal`, or None if there is none.

    If `goal` is None, the conversation ends here and must reach an accepting state, possibly by appending turns.

    The first pass tries the most promising edit first and establishes the minimum cost. The second tries edits in
    alphabetical order, so the lexicographically smallest of any equal-cost prefixes is visited first. Neither pass
    re-expands a node unless it is reached at a lower cost, regardless of how many repairs tie.
    """
    bounds = suffix_bounds(turns, costs)
    incumbent = None
    # The two states before the first user turn cannot be re-entered.
    viable_states = (START, goal) if goal in (START, AFTER_SYSTEM) else STATES
    for sort_key in (_branch_priority, itemgetter(1)):
        min_prefix_costs: list[dict[int, int]] = [{} for _ in range(len(turns) + 1)]
        stack = [(bounds[0][entry], "", 0, entry)]
        while stack:
            estimate, audit, pos, state = stack.pop()
            prefix_cost = estimate - bounds[pos][state]
            is_dominated = prefix_cost >= min_prefix_costs[pos].get(
                state, prefix_cost + 1
            )
            if (
                is_dominated
                or state not in viable_states
                or (incumbent and (estimate, audit) >= incumbent)
            ):
                continue
            min_prefix_costs[pos][state] = prefix_cost
            if pos == len(turns) and (
                state in ACCEPTING_STATES if goal is None else state == goal
            ):
                incumbent = Repair(prefix_cost, audit)
            elif pos < len(turns) or goal is None:
                children = (
                    (
                        prefix_cost + cost + bounds[pos + step][next_state],
                        audit + edit,
                        pos + step,
                        next_state,
                    )
                    for edit, cost, step, next_state in _edits(
                        turns[pos] if pos < len(turns) else None, state, costs
                    )
                )
                stack += sorted(children, key=sort_key, reverse=True)
    return incumbent


def suffix_bounds(
    turns: Sequence[TurnFeatures], costs: EditCosts
) -> list[tuple[int, ...]]:
    """Return lower bounds on the remaining cost, indexed by the number of turns consumed and the state.

    The bounds solve a relaxed problem in which turns only need to alternate, either role may come last, and a system
    turn is treated like any other unexpected role. From `START`, one system turn may be kept, which saves at most
    the cost of deleting it.
    """
    user_bound = 0
    assistant_bound = 0
    bounds = [(0,) * len(STATES)]
    for turn in reversed(turns):
        user_cost = costs.delete + user_bound
        assistant_cost = costs.delete + assistant_bound
        if not turn.must_go:
            penalty = costs.truncated * turn.is_truncated
            user_cost = min(
                user_cost,
                penalty + costs.rerole * (turn.initial != "u") + assistant_bound,
            )
            assistant_cost = min(
                assistant_cost,
                penalty + costs.rerole * (turn.initial != "a") + user_bound,
            )
        user_bound = min(user_cost, costs.insert + assistant_cost)
        assistant_bound = min(assistant_cost, costs.insert + user_cost)
        bounds.append(
            (max(user_bound - costs.delete, 0), user_bound, assistant_bound, user_bound)
        )
    return bounds[::-1]


def _branch_priority(child: tuple[int, str, int, int]) -> tuple:
    """Return a sort key that orders children by estimated cost, with those still in `START` last.

    The bound for `START` optimistically assumes a system turn, which would steer the search into deleting every turn.
    """
    estimate, audit, _, state = child
    return state == START, estimate, audit


def _edits(
    turn: TurnFeatures | None, state: int, costs: EditCosts
) -> Iterator[tuple[str, int, int, int]]:
    """Yield (edit, cost, turns consumed, next state) for each edit allowed in `state`."""
    next_role = expected_role(state)
    yield "I", costs.insert, 0, state_after(next_role)
    if turn is None:
        return
    yield "D", costs.delete, 1, state
    if turn.must_go:
        return
    penalty = costs.truncated * turn.is_truncated
    if turn.initial == next_role[0] or (turn.initial, state) == ("s", START):
        yield "K", penalty, 1, state_after(turn.initial)
    if turn.initial != next_role[0]:
        yield "R", penalty + costs.rerole, 1, state_after(next_role)
