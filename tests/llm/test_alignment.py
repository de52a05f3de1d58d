"""Token alignment against comparing every pair of tokens; all texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from textlode.llm import alignment
from textlode.llm.queries import piece_model, tokenizer_json
from textlode.llm.tables import stored

PIECES = ["a", "b ", " ", "  ", "\n", "'s", "é", "中", "\x85", "½", "<|endoftext|>", ".", "\t", "some words here ", "𝒳", "\x1c", "\xa0", "　", "▁", "<s>", " 12"]


@pytest.fixture(scope="module")
def aligner():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return alignment.Aligner(tokenizer_json(), piece_model())


def plain(aligner, text: str | None):
    """Ids of both sides, their common ends, and all pairs of ids whose tokens overlap."""
    ids = (aligner.bytewise.encode_ordinary(f" {text}"), aligner.pieces.encode(text)) if text else ([], [])
    tokens = [aligner.bytes_a[i] for i in ids[0]], [aligner.bytes_b[i] for i in ids[1]]
    if not text or not b"".join(tokens[0]) == b"".join(tokens[1]) == f" {text}".encode():
        return [], [], set(), Counter()
    a, b = ([0, *accumulate(map(len, t))] for t in tokens)
    links = Counter(x << 32 | y for i, x in enumerate(ids[0]) for j, y in enumerate(ids[1]) if a[i] < b[j + 1] and b[j] < a[i + 1])
    return *ids, set(a[1:]) & set(b), links


def test_groups_and_links_equal_all_pairs(aligner):
    rng = random.Random(1)
    for _ in range(40):
        texts = [None, "", *("".join(rng.choices(PIECES, k=rng.randrange(30))) for _ in range(20))]
        n_a, n_b, n_groups, n_links, groups, starts, pairs, times = aligner.align(texts)
        for i, text in enumerate(texts):
            ids_a, ids_b, ends, links = plain(aligner, text)
            part = slice(starts[i], starts[i + 1])
            assert (n_a[i], n_b[i], n_groups[i], n_links[i]) == (len(ids_a), len(ids_b), len(ends), links.total())
            assert dict(zip(pairs[part].tolist(), times[part].tolist(), strict=True)) == links
            sides = [side.split("|") for side in groups[i].split(";")] if groups[i] else []
            assert [int(x) for a, _ in sides for x in a.split(",")] == ids_a
            assert [int(x) for _, b in sides for x in b.split(",")] == ids_b


def test_forgetting_words_changes_nothing(aligner, monkeypatch):
    texts = ["some words here", "other words there ", "a▁b"]
    before = aligner.align(texts)
    monkeypatch.setattr(alignment, "REMEMBERED", 0)
    for old, new in zip(before, aligner.align(texts), strict=True):
        assert list(old) == list(new)


def test_link_scores_count_documents(spark, odd_docs, no_docs, aligner, monkeypatch):
    aligned = stored(alignment.align_texts(odd_docs, tokenizer_json(), piece_model()).drop("groups"), "aligned")
    texts = [r["text"] for r in odd_docs.collect()]
    links = [plain(aligner, t if t is None or len(t) < 10_000 else "x y z " * 20)[3] for t in texts]
    documents = Counter(pair for found in links for pair in found)
    best = {}
    for pair, n in documents.items():
        best[pair >> 32] = max(n, best.get(pair >> 32, 0))
    long_text = next(i for i, t in enumerate(texts) if t and len(t) >= 10_000)
    want = Counter(
        (sum(n for p, n in found.items() if documents[p] == best[p >> 32]), sum(n * documents[p] for p, n in found.items())) for i, found in enumerate(links) if i != long_text
    )
    for bound in (alignment.broadcast_if_small, lambda table: table):
        monkeypatch.setattr(alignment, "broadcast_if_small", bound)
        got = alignment.score_links(aligned).collect()
        assert len(got) == len(texts)
        assert Counter((r["n_best"], r["count_sum"]) for r in got if r["n_links"] < 50_000) == want
    assert alignment.score_links(alignment.align_texts(no_docs, tokenizer_json(), piece_model())).count() == 0
    assert alignment.link_rates(aligned).where(F.col("n_docs") > len(texts)).count() == 0
