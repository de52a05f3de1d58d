"""Fingerprints, near duplicates, sentence scores and TF-IDF against brute-force models."""

import collections
import datetime as dt
import itertools
import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from textlode.functions.hashing import term_bucket
from textlode.operators import  simhash, terms


def py_token_hash(token):
    units = list(token.encode("utf-16-be"))
    units = [units[i] << 8 | units[i + 1] for i in range(0, len(units), 2)]
    if not units:
        return 0
    x = units[0] << 7
    for c in units:
        x = ((x * 1000003) ^ c) & ((1 << 128) - 1)
    return x ^ len(units)


def py_fingerprint(tokens):
    votes = [0] * 128
    for t in tokens:
        h = py_token_hash(t)
        for i in range(128):
            votes[i] += 1 if (h >> i) & 1 else -1
    return sum(1 << i for i in range(128) if votes[i] >= 0)


def test_fingerprint_example(spark):
    text = "This is a test string for testing"
    df = spark.createDataFrame([("a", text.split(" ")), ("b", [])], "path string, tokens array<string>")
    got = {r["path"]: r["fingerprint"] for r in simhash.fingerprint_hex(simhash.fingerprints(df)).collect()}
    assert got["a"] == "0000000020302202800d8e90e45cc488"
    assert got["b"] == "f" * 32


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    # Made-up token lists with planted near copies.
    vocab = ["甲", "乙", "丙丁", "戊", "己庚辛", "x", "yz"]
    base = [[rng.choice(vocab) for _ in range(30)] for _ in range(6)]
    docs = []
    for k, b in enumerate(base):
        for v in range(4):
            toks = list(b)
            for _ in range(v):
                toks[rng.randrange(len(toks))] = rng.choice(vocab)
            docs.append((f"p{k}-{v}", toks))
    docs.append(("dup", list(docs[0][1])))
    df = spark.createDataFrame(docs, "path string, tokens array<string>")
    got = {(r["path_a"], r["path_b"]): r["distance"] for r in simhash.near_duplicate_pairs(simhash.fingerprints(df), 3).collect()}
    fps = {p: py_fingerprint(t) for p, t in docs}
    want = {}
    for (a, fa), (b, fb) in itertools.combinations(sorted(fps.items()), 2):
        d = bin(fa ^ fb).count("1")
        if d <= 3:
            want[(a, b)] = d
    assert got == want
    groups = simhash.near_duplicate_groups(simhash.near_duplicate_pairs(simhash.fingerprints(df), 3)).collect()
    assert {r["path"] for r in groups} == {p for pair in want for p in pair}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in want:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    sizes = collections.Counter(find(p) for p in parent)
    assert {(r["path"], r["group_id"], r["group_size"]) for r in groups} == {(p, find(p), sizes[find(p)]) for p in parent}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x", "y")], "src string, dst string")
    comp = {r["node"]: r["component"] for r in simhash.connected_components(chain).collect()}
    assert all(comp[f"n{i:03d}"] == "n000" for i in range(61)) and comp["y"] == "x"


def test_bucket_examples(spark):
    df = spark.createDataFrame([("kavel",), ("mirot",), ("sunpo",)], "t string")
    assert [r[0] for r in df.select(term_bucket(F.col("t"), 20)).collect()] == [15, 15, 2]


def test_tfidf_golden(spark):
    # The three short sentences of the classic TF-IDF example.
    rows = [(0, "Hi I heard about Spark"), (1, "I wish Java could use case classes"), (2, "Logistic regression models are neat")]
    df = spark.createDataFrame(rows, "id int, text string").select("id", F.split(F.lower("text"), " ").alias("tokens"))
    got = terms.hashed_tfidf(df, 20, "id").collect()
    a, b = math.log(2), math.log(4 / 3)
    want = {0: {0: a, 5: a, 9: b, 17: 2 * a}, 1: {2: a, 7: a, 9: 3 * b, 13: b, 15: b}, 2: {4: a, 6: a, 13: b, 15: b, 18: a}}
    out = {}
    for r in got:
        out.setdefault(r["id"], {})[r["bucket"]] = r["weight"]
    assert out.keys() == want.keys()
    for k in want:
        assert out[k].keys() == want[k].keys()
        for bkt in want[k]:
            assert math.isclose(out[k][bkt], want[k][bkt], rel_tol=1e-9)


def test_links_connect_the_families_of_all_pairs(spark):
    rows = [(f"p{i:02d}", *limbs) for i, limbs in enumerate([(1, 2, 3, 4)] * 10 + [(1, 2, 3, 5)] * 3 + [(-1, -2, 77, 0)] * 2 + [(9, 99, 999, 9999)])]
    fp = spark.createDataFrame(rows, "path string, l0 int, l1 int, l2 int, l3 int")
    links = simhash.near_duplicate_links(fp)
    assert links.count() == 9 + 2 + 1 + 1
    families = lambda pairs: sorted(tuple(r) for r in simhash.near_duplicate_groups(pairs).collect())
    assert families(links) == families(simhash.near_duplicate_pairs(fp))
