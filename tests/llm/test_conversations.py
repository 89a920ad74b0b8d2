"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from kithmart.llm import conversations
from kithmart.llm.conversations import repair_conversations, compute_transcript_digests
from kithmart.llm.repair_automaton import EditCosts, RepairAutomaton
from kithmart.session import override_conf
from tests.llm.support import make_documents_df, make_random_text
from tests.support import collect_sorted

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WELL_FORMED = re.compile("(s?(ua)+)?")
WELL_BEGUN = re.compile("s?(ua)*u?")


def find_min_cost_repair(messages, costs=EditCosts()):
    """Find the cheapest well-formed repair of ``(role, text, defect)`` rows, breaking ties by edit script."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, consumed, repaired = heapq.heappop(queue)
        role_sequence = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not WELL_BEGUN.fullmatch(role_sequence)
            or (consumed, role_sequence) in visited
        ):
            continue
        visited.add((consumed, role_sequence))
        if consumed == len(messages) and WELL_FORMED.fullmatch(role_sequence):
            return cost, edit_script, list(repaired)
        transitions = [
            (costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        for role, text, defect in messages[consumed : consumed + 1]:
            transitions.append((costs.delete, "D", 1, []))
            if defect in (None, "truncated"):
                penalty = costs.truncated if defect else 0
                transitions.append((penalty, "K", 1, [(role, text)]))
                transitions += [
                    (penalty + costs.rerole, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, step, added in transitions:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    consumed + step,
                    (*repaired, *added),
                ),
            )


def reference_repairs(rows):
    """Return the expected report row and repaired messages for each conversation."""
    grouped, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            grouped[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    for conv_id, conv_rows in sorted(grouped.items()):
        messages = []
        for _, _, role, text in sorted(conv_rows):
            stripped = text.strip(" \t\n\x0b\f\r")
            is_duplicate = (role, text) in [message[:2] for message in messages]
            checks = {
                "blank": not stripped,
                "duplicate": is_duplicate,
                "truncated": stripped[-1:] not in ".!?",
            }
            messages.append(
                (
                    role,
                    text,
                    next((name for name, detected in checks.items() if detected), None),
                )
            )
        turns = {turn for has_turn, turn, _, _ in conv_rows if has_turn}
        defect_counts = [
            sum(defect == name for _, _, defect in messages)
            for name in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(messages)
        )
        cost, edit_script, repaired = find_min_cost_repair(messages)
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        results[conv_id] = (
            conv_id,
            gaps,
            *defect_counts,
            invalid_transitions,
            cost,
            edit_script,
        ), repaired
    return results


def transcript_hash(messages):
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in messages).encode()
    ).hexdigest()


def assert_repaired(spark, rows, schema=SCHEMA):
    repair = repair_conversations(make_documents_df(spark, rows, schema))
    expected = reference_repairs(rows)
    assert collect_sorted(repair.report) == [report for report, _ in expected.values()]
    assert collect_sorted(repair.messages, "conv_id", "position", "role", "text") == [
        (conv_id, position, *message)
        for conv_id, (_, messages) in expected.items()
        for position, message in enumerate(messages)
    ]
    hashes = [
        (conv_id, transcript_hash(messages))
        for conv_id, (_, messages) in expected.items()
        if messages
    ]
    assert collect_sorted(compute_transcript_digests(repair.messages)) == hashes


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 1), EditCosts(4, 9, 1, 0), EditCosts(0, 0, 2, 3)],
)
def test_automaton_finds_min_cost_repair_and_solves_each_suffix_once(costs):
    signatures = sorted(
        "".join(symbols)
        for size in range(5)
        for symbols in product("suaoSAx", repeat=size)
    )
    automaton = RepairAutomaton(costs)
    for reversed_signature in signatures:
        defects = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in reversed_signature
        ]
        messages = [
            (*row, defect)
            for *row, defect in zip(
                reversed_signature[::-1].lower(), "01234", defects[::-1]
            )
        ]
        cost, edit_script, repaired = find_min_cost_repair(messages, costs)
        assert automaton.solve(reversed_signature) == (
            cost,
            edit_script,
            [int(text) if text else None for _, text in repaired],
        )
    assert automaton.nodes_solved == len(signatures)


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        RepairAutomaton(EditCosts(insert=0))


def test_random_and_edge_case_conversations_match_exhaustive_search(spark):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "User",
        "admin",
        "",
        None,
    ]
    texts = [
        "Yes.",
        "Why?\n",
        "No! \t",
        "Fine.",
        "and so",
        "Né 😀.",
        "Ends. ",
        " \x0b",
        "",
        None,
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, turn, turn, turn, turn, turn - 1]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(-5, 300)
        for turn in rng.sample(range(-1, 9), rng.randint(1, 7))
    ]
    rows += [
        *rows[:20],
        (None, 0, "user", "Lost."),
        (900, 0, "user", make_random_text(1, 50_000) + "."),
        (901, None, None, None),
    ]
    assert_repaired(spark, rows)


def test_repairs_conversation_spanning_partitions_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_MESSAGES", 7)
    rng = random.Random(4)
    rows = [
        ("long", turn, rng.choice(["user", "assistant"]), f"Line {turn % 90}.")
        for turn in range(120)
    ]
    rows += [("long", 50, "user", "Again.")] * 40 + [
        (f"short {n}", 0, "user", "Hello.") for n in range(30)
    ]
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_repaired(spark, rows, SCHEMA.replace("conv_id bigint", "conv_id string"))


def test_empty_input(spark):
    assert_repaired(spark, [])
