"""Benchmark passages against looking for every window of words; all texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from textlode.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(text: str | None, items: list[tuple], window: int = decontaminate.WINDOW) -> tuple[int, set[int], list[str]]:
    """Number of words, the covered ones, and the ids of the items found."""
    have, hit, found = words(text), set(), set()
    for name, item in items:
        want = words(item)
        n = min(window, len(want))
        for part in {tuple(want[i : i + n]) for i in range(len(want) - n + 1)} if want else ():
            for at in range(len(have) - n + 1):
                if tuple(have[at : at + n]) == part:
                    hit.update(range(at, at + n))
                    found.add(name)
    return len(have), hit, sorted(str(f) for f in found if f is not None)


def check(rows, items, window=decontaminate.WINDOW):
    for row in rows:
        n_words, hit, found = plain(row["text"], items, window)
        covered = {i for s in row["spans"] for i in range(s["start"], s["end"])}
        assert (row["n_words"], covered, row["item_ids"]) == (n_words, hit, found), row["text"]


def test_passages_equal_all_windows(spark):
    rng = random.Random(8)
    text = lambda n, letters="abc": " ".join(rng.choices(letters, k=n))
    items = [(i, text(rng.randrange(9))) for i in range(40)] + [(10, "A-b,c"), (11, None), (None, "b b b a")]
    docs = spark.createDataFrame([(i, text(rng.randrange(40), "abcdé")) for i in range(120)] + [(None, None), (1, "")], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 60):  # one automaton, and several in turn
        rows = decontaminate.find_passages(docs, table, window=4, block_bytes=size).collect()
        assert len(rows) == docs.count()
        check(rows, items, 4)


def test_odd_rows(odd_docs, no_docs, spark):
    prose = " ".join(f"word{i}" for i in range(80))
    items = spark.createDataFrame([(1, prose[100:300]), (2, "x y z x"), (3, "ünï"), (4, "...")], "item_id long, text string")
    rows = decontaminate.find_passages(odd_docs, items).where(F.length("text") < 10_000).collect()
    check(rows, [tuple(r) for r in items.collect()])
    assert decontaminate.find_passages(no_docs, items).count() == 0
    assert {len(r["item_ids"]) for r in decontaminate.find_passages(odd_docs, items.limit(0)).collect()} == {0}


def test_removal_cuts_passages_and_drops_covered_texts(spark):
    item = "What is the colour of the sky on a clear day in June?"
    texts = [f"Clean start. {item.upper()} And the clean rest of this text goes on for quite a few words more.", item, "Nothing to see here.", None]
    docs = spark.createDataFrame([(i, t, "own", 3) for i, t in enumerate(texts)], "doc_id long, text string, spans string, n_chars int")
    left = {r["doc_id"]: r for r in decontaminate.remove(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert left[0]["text"] == "Clean start. ? And the clean rest of this text goes on for quite a few words more."
    assert left[0]["n_chars"] == len(left[0]["text"]) and left[0]["spans"] == "own"
    assert sorted(left) == [0, 2, 3] and left[2]["text"] == texts[2]
