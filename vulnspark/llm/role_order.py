"""The cheapest edits that put the turns of a conversation in order.

A conversation in order is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  What may come next depends only on the last
turn kept, so there are four states: the start, and after a system, a user or
an assistant turn.

For each place between two turns there is a cost vector: per state, the least
cost of putting the rest in order.  Vectors are computed from the end to the
start.  Only differences within a vector decide what to do, so a vector is
kept with its least entry at zero; few different ones exist, and each step is
looked up after its first use.  Starting from a wrong vector soon gives the
right ones all the same, since the vectors of two starts come to differ only
by a constant, which is gone here.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
UNFINISHED = 1
"""Extra cost of a turn that stays although its text ends in mid-sentence."""

START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
"""The role of a turn that is inserted, or gets a new role, after each state."""

FINE, TRUNCATED, UNWANTED = range(3)
"""Kinds of turns by their text; an unwanted one has to be deleted."""

Vector = tuple[int, int, int, int]


def code(initial: str, kind: int) -> int:
    """One number for all that matters about a turn."""
    return INITIALS.get(initial, START) * 3 + kind


def _edits(state: int, turn: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of each way to deal with a turn, by letter."""
    role, kind = divmod(turn, 3)
    found = [(DELETE, COSTS[DELETE], state)]
    if kind != UNWANTED:
        extra = UNFINISHED if kind == TRUNCATED else 0
        if role == FOLLOWS[state] or (role, state) == (SYSTEM, START):
            found.append((KEEP, COSTS[KEEP] + extra, role))
        found.append((REROLE, COSTS[REROLE] + extra, FOLLOWS[state]))
    return found


def _costs(turn: int, after: Vector) -> list[int]:
    """The cost vector before a turn, from the one after it."""
    costs = [min(cost + after[then] for _, cost, then in _edits(state, turn)) for state in range(4)]
    return _with_insertions(costs)


def _with_insertions(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(own, COSTS[INSERT] + costs[FOLLOWS[state]]) for state, own in enumerate(costs)]
    return costs


_FAR = 1000
END: Vector = tuple(_with_insertions([0, _FAR, _FAR, 0]))
"""The vector after the last turn: only the start and an assistant turn end a conversation."""


@cache
def before(turn: int, after: Vector) -> Vector:
    """The cost vector before a turn, less a constant."""
    costs = _costs(turn, after)
    return tuple(cost - min(costs) for cost in costs)


@cache
def choose(state: int, turn: int, after: Vector) -> tuple[int, str, int]:
    """Number of turns to insert, letter of the edit, and the state after it.

    Of equally cheap ways it is the one whose letters come first.
    """
    costs, inserted = _costs(turn, after), 0
    while True:
        best = [e for e in _edits(state, turn) if e[1] + after[e[2]] == costs[state]]
        insert = COSTS[INSERT] + costs[FOLLOWS[state]] == costs[state]
        if best and not (insert and best[0][0] > INSERT):
            return inserted, best[0][0], best[0][2]
        state, inserted = FOLLOWS[state], inserted + 1


def missing_at_end(state: int) -> int:
    """How many turns have to be added after the last one."""
    return END[state] // COSTS[INSERT]


def inserted_roles(state: int, count: int) -> list[str]:
    """The roles of turns that are inserted after a state."""
    roles = []
    for _ in range(count):
        state = FOLLOWS[state]
        roles.append(ROLES[state])
    return roles


def vectors(turns: list[int], end: Vector) -> list[Vector]:
    """The cost vectors before each turn and after the last one."""
    found = [end]
    for turn in reversed(turns):
        found.append(before(turn, found[-1]))
    return found[::-1]


def follow(turns: Iterable[int], costs: list[Vector], state: int) -> int:
    """The state after the last turn, from the state before the first one."""
    for turn, after in zip(turns, costs[1:]):
        state = choose(state, turn, after)[2]
    return state
