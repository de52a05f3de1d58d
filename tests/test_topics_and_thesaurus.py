"""Neighbours, dictionary candidates, shared keywords and passages, rising words and the thesaurus,
each against a plain version of its definition."""

from __future__ import annotations

import collections
import datetime
import os
import re

import pytest
from pyspark.sql import functions as F
from textlode.operators import neighbours, thesaurus, topics
from textlode.plans import corpus, films, mining, news

ROOTS = pytest.mark.parametrize("name", ["sf0.01", "odd"])


@pytest.mark.parametrize("part_size", [3, 256])
def test_active_users_meet_in_parts(spark, part_size):
    rows = [(u, i, 1.0 + (u * i) % 5) for u in range(12) for i in range(2 + 5 * u) if (u + i) % 3]
    got = {(r["a"], r["b"]): (r["dot"], r["n_common"]) for r in neighbours.co_rated_pairs(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), part_size).collect()}
    want = collections.defaultdict(lambda: (0, 0))
    for u, i, r in rows:
        for v, j, s in rows:
            if u == v and i < j:
                want[i, j] = (want[i, j][0] + r * s, want[i, j][1] + 1)
    assert got == want


def test_co_rated_pairs_are_summed_where_they_are_built(spark):
    pairs = neighbours.co_rated_pairs(spark.createDataFrame([(1, 1, 2.0), (1, 2, 3.0)], "user_id long, item_id long, rating double"))
    above_pairs = pairs._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert "Aggregate" in above_pairs and "Exchange" not in above_pairs


def test_equal_cosine_both_ways(spark, sf001, scratch):
    table = films.similar_films(spark, sf001, out_dir=scratch)
    found = {(r["film_id"], r["similar_film_id"]): r["cosine"] for r in table.collect()}
    assert found and all(0 < c < 1 + 1e-9 for c in found.values())
    assert all(abs(c - found.get((b, a), c)) < 1e-12 for (a, b), c in found.items())


@ROOTS
def test_candidates_fill_the_gaps(spark, data_root, name, scratch):
    root = os.path.join(data_root, name)
    seg = corpus.segmenter_for(spark.read.parquet(os.path.join(root, "dict_entries.parquet")))
    known = {*seg.terms, *seg.stop_words}
    sections = corpus.current_sections(spark.read.parquet(os.path.join(root, "grant_files.parquet")))
    counts, docs = collections.Counter(), collections.Counter()
    for row in sections.select(seg.cut_all(seg.clean(F.col("section"))).alias("tokens")).collect():
        letters = "".join(t if re.fullmatch("[一-龥]", t) and t not in known else " " for t in row["tokens"])
        found = collections.Counter(run[i : i + n] for run in letters.split() for n in (2, 3, 4) for i in range(len(run) - n + 1))
        counts.update(found)
        docs.update(found.keys())
    got = mining.dictionary_candidates(spark, root, out_dir=scratch).collect()
    assert {tuple(r) for r in got} == {(t, n, docs[t]) for t, n in counts.items() if docs[t] >= 2}
    assert not any(term in r["term"] for r in got for term in seg.terms)


@ROOTS
def test_keyword_links(spark, data_root, name, scratch):
    root = os.path.join(data_root, name)
    terms = collections.defaultdict(set)
    for r in mining.doc_keywords(spark, root).where("weight > 0").collect():
        terms[r["path"]].add(r["term"])
    alone = collections.Counter(t for ts in terms.values() for t in ts)
    pairs = collections.Counter((a, b) for ts in terms.values() for a in ts for b in ts if a < b)
    got = {(r["term_a"], r["term_b"]): (r["n_docs"], r["strength"]) for r in mining.keyword_links(spark, root, out_dir=scratch).collect()}
    assert got == {p: (n, pytest.approx(n * n / (alone[p[0]] * alone[p[1]]))) for p, n in pairs.items() if n >= 2}


@ROOTS
def test_reused_text(spark, data_root, name, scratch):
    root = os.path.join(data_root, name)
    files = spark.read.parquet(os.path.join(root, "grant_files.parquet"))
    since = {r["path"]: r["t"] for r in files.groupBy("path").agg(F.min("received_at").alias("t")).collect()}
    texts = {r["path"]: r["section"] for r in corpus.current_sections(files).collect()}
    pieces = spark.createDataFrame([(p, s) for p, t in texts.items() for s in re.split("[。！？；\r\n]", t)], "path string, section string")
    held = collections.defaultdict(list)
    for r in pieces.select("path", topics.keep_chinese(F.col("section")).alias("s")).collect():
        held[r["path"]] += [r["s"]] * (len(r["s"]) >= 10)
    first = {}
    for path in sorted(texts, key=lambda p: (since[p], p)):
        for passage in held[path]:
            first.setdefault(passage, path)
    want = {}
    for path in texts:
        sources = collections.Counter(first[s] for s in held[path] if first[s] != path)
        best = min(((-n, p) for p, n in sources.items()), default=(0, None))
        n = len(held[path])
        want[path] = (n, sources.total(), sources.total() / n if n else None, best[1], -best[0])
    got = {r["path"]: tuple(r)[1:] for r in mining.reused_text(spark, root, out_dir=scratch).collect()}
    assert got == want


def test_rising_words(spark):
    day = datetime.datetime
    docs = [(day(2024, 1, 5), ["a", "a", "b"]), (day(2024, 2, 5), ["b"]), (day(2024, 4, 1), ["a", "c"]), (day(2024, 6, 30), ["a", "b"]), (day(2024, 12, 1), ["d"]), (day(2024, 6, 1), [])]
    got = [tuple(r) for r in topics.rising_words(spark.createDataFrame(docs, "received_at timestamp_ntz, tokens array<string>"), 2).orderBy("rank").collect()]
    spring = datetime.date(2024, 4, 1)
    assert got == [(spring, 1, "c", 1, pytest.approx(1 / 3), pytest.approx(1 / 3)), (spring, 2, "a", 2, pytest.approx(2 / 3), pytest.approx(1 / 6))]


def test_labels_for_quarantined_lines(spark, scratch):
    lines = [f"{c},{word} {word} common" for c, word in ((0, "train"), (1, "ball"), (1, "goal")) for _ in range(5)]
    lines += ["x,ball common", "train train", "12, \t", "", "x,TRAIN"]
    rows = [(i, "p", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, path string, line_no int, line string").write.parquet(os.path.join(scratch, "in", "news_lines.parquet"))
    got = {r["line_id"]: (r["prediction"], r["label_name"]) for r in news.label_unlabelled_news(spark, os.path.join(scratch, "in"), out_dir=os.path.join(scratch, "out")).collect()}
    assert got == {15: (1, "sports"), 16: (0, "transport"), 17: (None, None), 18: (None, None), 19: (0, "transport")}
