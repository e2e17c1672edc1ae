"""Conversation repair against a cheapest-path search. All turns are made up for the tests."""

import heapq
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.llm import conversations as c

TURNS = "conv_id long, turn long, role string, text string, edit string"


def cheapest_path(turns):
    """The cheapest edits by Dijkstra's algorithm over (cost, letters)."""
    heap, settled = [(0, "", 0, c.EMPTY)], set()
    while heap:
        cost, letters, at, state = heapq.heappop(heap)
        if at == len(turns) and state in c.COMPLETE:
            return cost, letters
        if (at, state) not in settled:
            settled.add((at, state))
            for letter, more, used, after in c._edits(turns[at] if at < len(turns) else None, state):
                heapq.heappush(heap, (cost + more, letters + letter, at + used, after))


@settings(max_examples=300, deadline=None)
@given(st.text("suaxSUAX-", max_size=20))
def test_edits_are_the_cheapest_and_first(turns):
    assert c.plan_edits(turns) == cheapest_path(turns)


def test_long_conversations_are_repaired_in_segments():
    turns = "".join(random.Random(4).choices("suaxSUAX-", [1, 9, 9, 1, 0, 1, 1, 0, 1], k=300))
    assert c.plan_edits(turns) == cheapest_path(turns)


def report(spark, rows, ids=()):
    turns = spark.createDataFrame(rows, TURNS)
    known = spark.createDataFrame([(i,) for i in {row[0] for row in rows} | set(ids)], "conv_id long")
    return {row["conv_id"]: row for row in c.repair_report(turns, known).collect()}


def test_faults_edits_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello.", "x"), (1, 1, "assistant", "Hi.", "x"),
            (2, 0, "user", "Why?", "x"), (2, 3, "user", "Why?", "x"), (2, 4, "assistant", "So it is", "x"),
            (3, None, None, None, "x"), (3, 5, "tool", "42", "x"), (3, 5, "tool", "42", "x"),
            (None, 0, "user", "Alone.", "x")]
    found = report(spark, rows, ids=[9])
    assert tuple(found[1])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(found[2])[1:8] == (2, 0, 1, 1, 1, 7, "KDK")
    assert tuple(found[3])[1:8] == (0, 1, 1, 1, 2, 12, "DDD")
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 3, "KI")
    assert tuple(found[9])[1:8] == (0, 0, 0, 0, 0, 0, "")
    assert found[3]["repaired_sha256"] == found[9]["repaired_sha256"]

    turns = spark.createDataFrame(rows, TURNS)
    repaired = c.repair_conversations(turns, c.plan_repairs(turns)).collect()
    assert [(r["role"], r["text"]) for r in repaired if r["conv_id"] == 2] == [("user", "Why?"), ("assistant", "So it is")]
    assert [(r["role"], r["text"]) for r in repaired if r["conv_id"] is None] == [("user", "Alone."), ("assistant", "")]


def test_conversation_with_very_many_equal_turns_and_long_texts(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.", None) for i in range(3000)]
    rows += [(7, 5000 + i, "user", "Again and again.", None) for i in range(3000)]
    rows += [(8, 0, "user", "word " * 300_000 + ".", None)]
    found = report(spark, rows)
    assert (found[7]["duplicate"], found[7]["gaps"]) == (2999, 2000)
    assert found[7]["audit"] == "K" * 3001 + "D" * 2999 + "I"
    assert found[8]["audit"] == "KI"


def test_no_conversations(spark):
    assert report(spark, []) == {}
