"""Jobs without reference SQL, checked against plain-Python versions, round trips and invariants."""

import collections
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from textlode.plans import corpus, films, grants, mining, news, samples
from textlode.sources import grant_files as gf


def _current_texts(spark, root):
    return {r["path"]: r["text"] for r in gf.current_ok(spark.read.parquet(os.path.join(root, "grant_files.parquet"))).collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_lines_and_needles(spark, data_root, name):
    sf001 = os.path.join(data_root, name)
    texts = _current_texts(spark, sf001)
    want = sorted((p, i + 1, line) for p, t in texts.items() for i, line in enumerate(re.split(r"\r?\n", t)))
    got = sorted(tuple(r) for r in grants.file_lines(spark, sf001).collect())
    assert got == want
    counts = {r["needle"]: r["n_lines"] for r in grants.count_containing(spark, sf001).collect()}
    for needle in grants.NEEDLES:
        assert counts[needle] == sum(needle in line for _, _, line in want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_regex_extractions(spark, data_root, name):
    sf001 = os.path.join(data_root, name)
    texts = _current_texts(spark, sf001)
    pattern = re.compile(r"联系电话：([0-9-]+)[ \t\n\x0b\f\r]+邮箱：([^ \t\n\x0b\f\r]+)", re.I)
    want = sorted((p, i, m.group(0), m.group(1), m.group(2)) for p, t in texts.items() for i, m in enumerate(pattern.finditer(t)))
    assert sorted(tuple(r) for r in grants.extract_contacts(spark, sf001).collect()) == want
    words = sorted(
        (p, i, w, i == len(ws) - 1) for p, t in texts.items() for ws in [re.findall(r"[A-Za-z]+", t)] for i, w in enumerate(ws)
    )
    assert sorted(tuple(r) for r in grants.extract_latin_words(spark, sf001).collect()) == words


def test_transcode_round_trip(spark, sf001, scratch):
    out = grants.transcode_corpus(spark, sf001, out_dir=scratch)
    cur = {r["path"].lower(): r for r in gf.current_versions(spark.read.parquet(os.path.join(sf001, "grant_files.parquet"))).collect()}
    rows = out.collect()
    assert rows
    for r in rows:
        src = cur[r["path"]]
        assert src["format"] in ("text", "html") and src["status"] == "ok"
        assert bytes(r["content"]).decode("utf-8") == src["page"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_hot_words_match_counter(spark, data_root, name, scratch):
    sf001 = os.path.join(data_root, name)
    ok = corpus.prepared_ok(spark, sf001)
    counter = collections.Counter(t for r in ok.select("tokens").collect() for t in r["tokens"])
    want = sorted(counter.items(), key=lambda kv: (-kv[1], [-ord(c) for c in kv[0]]))[:300]
    got = [(r["term"], r["count"]) for r in mining.hot_words(spark, sf001, out_dir=scratch).orderBy("rank").collect()]
    assert got == want


def test_libsvm_round_trip(spark, sf001, scratch):
    back = samples.libsvm_points(spark, sf001, out_dir=scratch)
    tree = samples._ok(spark, sf001, "tree").collect()
    want = sorted((r["label"], tuple(i for i, x in enumerate(r["features"]) if x != 0), tuple(x for x in r["features"] if x != 0)) for r in tree)
    got = sorted((r["label"], tuple(r["indices"]), tuple(r["values"])) for r in back.collect())
    assert got == want


def test_recommendation_invariants(spark, sf001, scratch):
    recs = films.recommend_films(spark, sf001, out_dir=scratch).collect()
    rated = {(r["user_id"], r["item_id"]) for r in films._valid(spark, sf001).collect()}
    by_user = collections.defaultdict(list)
    for r in recs:
        assert (r["user_id"], r["film_id"]) not in rated
        by_user[r["user_id"]].append((r["rank"], r["prediction"]))
    for rows in by_user.values():
        preds = [p for _, p in sorted(rows)]
        assert all(a >= b for a, b in zip(preds, preds[1:]))
        assert len(rows) <= 10


def test_cluster_documents_nearest_centre(spark, sf001, scratch):
    out = mining.cluster_documents(spark, sf001, out_dir=scratch).collect()
    centres = collections.defaultdict(dict)
    for r in spark.read.parquet(os.path.join(scratch, "centres")).collect():
        centres[r["cluster"]][r["bucket"]] = r["value"]
    docs = corpus.prepared_ok(spark, sf001).select("path", "tokens")
    from textlode.operators.terms import hashed_tfidf

    x = collections.defaultdict(dict)
    for r in hashed_tfidf(docs, 10000, "path").collect():
        x[r["path"]][r["bucket"]] = r["weight"]
    for r in out:
        v = x.get(r["path"], {})
        dists = []
        for c in centres.values():
            keys = set(v) | set(c)
            dists.append(sum((v.get(k, 0.0) - c.get(k, 0.0)) ** 2 for k in keys))
        assert math.isclose(r["sq_distance"], min(dists), rel_tol=1e-6, abs_tol=1e-6)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_length_quantiles_ranks(spark, data_root, name):
    sf001 = os.path.join(data_root, name)
    lengths = collections.defaultdict(list)
    cur = gf.current_ok(spark.read.parquet(os.path.join(sf001, "grant_files.parquet"))).select("org_id", F.char_length("text").alias("n")).collect()
    for r in cur:
        lengths[r["org_id"]].append(r["n"])
    for r in grants.approx_length_quantiles(spark, sf001).collect():
        xs = sorted(lengths[r["org_id"]])
        assert r["n_docs"] == len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * len(xs) + 1e-9


def test_classifier_accuracy(spark, sf001, scratch):
    pred = news.classify_news(spark, sf001, out_dir=scratch).collect()
    acc = np.mean([r["label"] == r["prediction"] for r in pred])
    assert acc >= 0.6
