"""Conversation repair against trying every edit; all turns are made up."""

from __future__ import annotations

import random

from textlode.llm import repair

TURNS = "conv_id long, turn long, role string, text string, cost string"


def every_repair(turns: str) -> tuple[int, str]:
    """The best of all edit sequences with at most three insertions in a row."""
    found = []

    def go(at: int, last: str, cost: int, edits: str, inserted: int) -> None:
        if at == len(turns) and last in repair.COMPLETE:
            found.append((cost, edits))
        if inserted < 3:
            go(at, repair.FOLLOWS[last][-1], cost + repair.INSERT, edits + "I", inserted + 1)
        if at < len(turns):
            for edit, more, role in repair.steps(turns[at], last):
                go(at + 1, role, cost + more, edits + edit, 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_search_equals_trying_everything():
    rng = random.Random(3)
    for _ in range(400):
        turns = "".join(rng.choices("suaxSUAX-", k=rng.randrange(5)))
        assert repair.cheapest_edits(turns) == every_repair(turns)


def test_long_conversations_are_repaired_in_time():
    assert repair.cheapest_edits("u" * 20_000) == (20_000, "KR" * 10_000)


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello?", ""), (1, 2, "assistant", "Hello.", ""),
        (2, 5, "user", "Why?", ""), (2, 2, "user", "Who?", ""), (2, 2, "user", "Who?", ""), (2, 6, "assistant", "Because", ""),
        (3, None, None, None, ""), (3, None, "user", " \t\n", ""), (None, 1, "tool", "x!" + " " * 50_000, ""),
    ]
    got = {r["conv_id"]: r.asDict(recursive=True) for r in repair.repair(spark.createDataFrame(rows, TURNS)).collect()}
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[n] for n in names) for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 2, 6, "KDIKK"), 3: (0, 2, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 3, "D"),
    }
    assert [t["role"] for t in got[1]["repaired"]] == ["system", "user", "assistant"] and got[3]["repaired"] == []
    assert repair.repair(spark.createDataFrame([], TURNS)).count() == 0
