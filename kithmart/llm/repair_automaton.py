"""Minimum-cost repair of malformed conversations, using dynamic programming memoized over shared suffixes.

A well-formed conversation is either empty, or an optional system message followed by alternating user and assistant
messages, ending with the assistant. A *signature* encodes a conversation with one symbol per message: the role's
initial (``o`` for any other role), uppercased if the text is truncated, or ``x`` for a message that must be deleted.
An *audit* is the edit script: ``K`` keeps a message, ``R`` reassigns it to the expected role, ``D`` deletes it and
``I`` inserts an empty one.
"""

from __future__ import annotations

from array import array
from os.path import commonprefix
from typing import NamedTuple

OTHER_ROLE, UNUSABLE = "o", "x"

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# (expected role initial, next state) for each grammar state.
EXPECTED_TRANSITIONS = (
    ("u", AFTER_USER),
    ("u", AFTER_USER),
    ("a", AFTER_ASSISTANT),
    ("u", AFTER_USER),
)
# Edit codes sort alphabetically for tie-breaking, with END first.
END, DELETE, INSERT, KEEP, REROLE = b"\0DIKR"


class EditCosts(NamedTuple):
    """Cost of each edit, plus the penalty for retaining a truncated message. The keep edit itself costs zero."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class RepairSolution(NamedTuple):
    """A repair result. ``origins`` holds each output message's original index, or None if it was inserted."""

    cost: int
    audit: str
    origins: list[int | None]


class RepairAutomaton:
    """Minimal acyclic automaton with one entry point per signature, in which identical suffixes share a node.

    For each grammar state, a node stores the cost-to-go and the first edit of the optimal edit script; the successor
    node stores the rest. Signatures are passed in reversed. When they are also sorted, those that share a node are
    adjacent, so each node is solved once and only the current path is kept in memory.
    """

    def __init__(self, costs: EditCosts = EditCosts()):
        if min(costs) < 0 or not costs.insert:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )
        self.costs = costs
        self.nodes_solved = 1
        self._path = ""
        self._to_go = array("q", [0, 2 * costs.insert, costs.insert, 0])
        self._edits = bytearray([END, INSERT, INSERT, END])

    def solve(self, reversed_signature: str) -> RepairSolution:
        """Return the minimum-cost repair for a reversed signature, breaking ties by lexicographic audit order."""
        prefix_length = len(commonprefix([self._path, reversed_signature]))
        del self._to_go[len(STATES) * (prefix_length + 1) :]
        del self._edits[len(STATES) * (prefix_length + 1) :]
        for symbol in reversed_signature[prefix_length:]:
            self._add_node(symbol)
        self._path = reversed_signature
        return self._spell_out()

    def _add_node(self, symbol: str) -> None:
        next_costs = self._to_go[-len(STATES) :]
        role = symbol.lower()
        penalty = self.costs.truncated if symbol.isupper() else 0
        best = [(self.costs.delete + next_costs[state], DELETE) for state in STATES]
        if symbol != UNUSABLE:
            for state, (expected_role, next_state) in enumerate(EXPECTED_TRANSITIONS):
                edit_cost, edit = (
                    (0, KEEP) if role == expected_role else (self.costs.rerole, REROLE)
                )
                best[state] = min(
                    best[state], (edit_cost + penalty + next_costs[next_state], edit)
                )
            if role == "s":
                best[START] = min(
                    best[START], (penalty + next_costs[AFTER_SYSTEM], KEEP)
                )
        # Two consecutive insertions can only be optimal at the start, so relax the user/assistant cycle states first.
        for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
            best[state] = min(
                best[state],
                (self.costs.insert + best[EXPECTED_TRANSITIONS[state][1]][0], INSERT),
            )
        self._to_go.extend(cost for cost, _ in best)
        self._edits.extend(edit for _, edit in best)
        self.nodes_solved += 1

    def _spell_out(self) -> RepairSolution:
        num_messages = remaining = len(self._path)
        state, audit, origins = START, bytearray(), []
        while (edit := self._edits[len(STATES) * remaining + state]) != END:
            audit.append(edit)
            if edit != DELETE:
                origins.append(None if edit == INSERT else num_messages - remaining)
                keeps_system_message = (
                    edit == KEEP and self._path[remaining - 1] in "sS"
                )
                state = (
                    AFTER_SYSTEM
                    if keeps_system_message
                    else EXPECTED_TRANSITIONS[state][1]
                )
            remaining -= edit != INSERT
        return RepairSolution(
            self._to_go[len(STATES) * num_messages + START], audit.decode(), origins
        )
