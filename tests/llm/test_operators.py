"""Each operator against a plain version of its definition, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textlode.llm import bpe, jaccard, mixing, pii, quality, sharding, topk, toxicity, urls, warc
from textlode.llm.queries import URL_RULES

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_mix_meets_its_targets(odd_docs, no_docs):
    rows = mixing.mix_plan_by_document(odd_docs).collect()
    texts = Counter((r.doc_id, len(words(r.text))) for r in odd_docs.collect())
    assert Counter((r["doc_id"], r["size"]) for r in rows) == texts
    assert all(r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"] for r in rows)
    targets = {r["source_size"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(targets))
    assert Counter(rows) == Counter(mixing.mix_plan_by_document(odd_docs).collect())
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mix(no_docs).count() == 0 == mixing.mix_plan_by_document(no_docs).count()


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    # a is cut at 200 and c at 20; b takes the rest of 1665.
    assert got == {"a": 200, "b": pytest.approx(1445), "c": 20, None: 0}


def test_shards_are_balanced_and_keep_equal_texts_together(spark, odd_docs, no_docs):
    got = sharding.number_slots(sharding.assign_shards(odd_docs, 3)).collect()
    assert len(got) == odd_docs.count()
    for shard in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), (F.col("id") % 97).cast("int")).alias("text"))
    placed = sharding.assign_shards(many.withColumn("text", F.concat("text", (F.col("doc_id") % 1000).cast("string"))), 8)
    sizes = [r["s"] for r in placed.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)
    assert placed.groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert sharding.number_slots(sharding.assign_shards(no_docs)).count() == 0


def measures(text: str | None) -> tuple:
    found = words(text)
    windows = Counter(zip(found, found[1:], found[2:], strict=False))
    repeated = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdicts(odd_docs, no_docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = quality.judge(odd_docs).collect()
    assert Counter((r["doc_id"], *(r[n] for n in names)) for r in got) == Counter((r["doc_id"], *measures(r["text"])) for r in odd_docs.collect())
    assert {r["doc_id"] for r in got if r["kept"]} == {1, 2, 3, None}
    assert quality.judge(no_docs).count() == 0


def test_cascade_order_does_not_change_verdicts(odd_docs):
    measured = quality.text_measures(odd_docs)
    rules = quality.standard_rules()
    failed = [measured.select(quality.first_failed(r).isNull()).collect() for r in (rules, rules[::-1])]
    assert failed[0] == failed[1]


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=5) * (3 if i % 7 else 0)]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0]), (302, [float("nan")] * 5), (303, [float("inf")] * 5), (None, [1.0] * 5), (304, [2.0, 2.0])]
    table = spark.createDataFrame(vectors + odd + vectors[:3], "vec_id long, embedding array<float>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk.top_k(table, F.col("vec_id") % 20 == 0, 20).collect()}
    whole = {i: np.floor(64 * np.pad(np.float32(v), (0, 5 - len(v))).astype(float)) for i, v in [*vectors, odd[-1]]}
    want = {}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert got == want
    assert topk.top_k(table.limit(0), F.lit(True)).count() == 0


def linked(rows, n: int, percent: int) -> dict:
    """Set size and smallest linked id of each document, by comparing all pairs."""
    sets = {}
    for row in rows:
        w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row["text"] or ""))
        sets[row["doc_id"]] = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    part = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = {k: new if v == old else v for k, v in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def test_group_counts_take_a_byte_each_while_they_fit():
    for most, size in ((255, jaccard.GROUPS), (256, 4 * jaccard.GROUPS)):
        counts = np.arange(jaccard.GROUPS) % 7
        counts[3] = most
        packed = jaccard.packed_counts(counts)
        assert len(packed) == size and jaccard.unpacked_counts(pa.py_buffer(packed)).tolist() == counts.tolist()


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_jaccard_groups_equal_all_pairs(spark, odd_docs, no_docs, n, percent):
    rng = random.Random(5)
    texts = []
    for _ in range(12):  # families of edited copies, some linked only through others, with a passage in common
        text = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 30, 150, 400, 1300, 5000]))] + [f"shared{k}" for k in range(20)]
        for _ in range(12):
            texts.append(" ".join(text))
            for _ in range(rng.randrange(4 + len(text) // 45)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(5000)}"
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    got = jaccard.jaccard_groups(docs, n, percent).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == linked(docs.where("doc_id is not null").collect(), n, percent)
    assert jaccard.jaccard_groups(no_docs).count() == 0


def test_one_document_of_each_group_stays(odd_docs):
    kept = jaccard.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 11, 12]


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    # Group 1 is one component of 100 members and 20 single ones, group 2 one component, group 3 has none.
    known = lambda g, m: 1000 if (g, m < 100) == (1, True) or g == 2 else g * 10000 + m
    rows = [(g, g * 10000 + m, known(g, m)) for g, size in ((1, 120), (2, 300), (3, 40)) for m in range(size)]
    members = spark.createDataFrame(rows, "g long, m long, known long")
    large = members.groupBy("g").agg(F.ceil(F.count("*") / 8).cast("int").alias("blocks"))
    assert jaccard.first_cells(members, large, "g", "m").select(F.explode("cells")).count() < 3 * len(rows)
    cells = {}
    for row in jaccard.other_cells(members, "g", "m").select("m", "known", F.inline("cells")).collect():
        cells.setdefault(row["cell"], []).append(row)
    met = {frozenset((a["m"], b["m"])) for c in cells.values() for a in c for b in c if a["known"] != b["known"] and not (a["apart"] and b["apart"])}
    assert met == {frozenset((a, b)) for g, a, x in rows for h, b, y in rows if g == h and x != y}
    assert max(map(len, cells.values())) < 50


@pytest.mark.parametrize("block", [2, 5])
def test_links_of_large_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rng = random.Random(block)
    texts, text = [], [f"w{k}" for k in range(60)]
    for _ in range(70):  # each copy differs from the one before in a word or none, so far ones link only through others
        texts.append(" ".join(text))
        text[rng.randrange(60)] = f"v{rng.randrange(900)}"
        if rng.random() < 0.1:
            text[:12] = [f"u{rng.randrange(900)}" for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.jaccard_groups(docs, 3, 80).collect()}
    assert got == linked(docs.collect(), 3, 80)


def test_encoding_equals_the_tokenizers_library(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    for row in bpe.encode_texts(odd_docs, spec).join(odd_docs.distinct(), "doc_id").collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")
    rng = random.Random(1)
    pieces = ["a", "b ", " ", "  ", "\n", "'s", "é", "中", "\x85", "½", "<|endoftext|>", ".", "\t", "some longer words here ", "𝒳"]
    encoder = bpe.ChunkEncoder(bpe.load_encoding(spec))
    for _ in range(500):
        text = "".join(rng.choices(pieces, k=rng.randrange(150)))
        ids, decoded = encoder.encode(text.encode())
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert decoded.decode() == text
    assert bpe.token_digests(no_docs, spec).count() == 0


def test_archives_return_every_page(spark):
    pages = [(1, "http://a.example.org/x?y=1", "<p>é</p>"), (2, "http://b.example.org/", "<p>é</p>"), (3, None, None), (4, "no scheme\n", ""), (5, "http://a.example.org/x", "long " * 9000), (5, "http://a.example.org/x", "long " * 9000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(table)
    keys = table.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    got = sorted((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in warc.read_records(warc.locate(index, keys)).collect())
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    first = {1: None, 2: 1, 3: None, 4: 3, 5: None}
    want = [(i, "revisit" if first[i] else "response", first[i], len((t or "").encode()), digest(t)) for i, _, t in pages]
    assert got == want
    one = keys.where(F.col("key").startswith("org,example,b)"))
    assert [r["page_id"] for r in warc.read_records(warc.locate(index, one)).collect()] == [2]
    assert warc.read_records(warc.locate(index, spark.createDataFrame([("absent",)], "key string"))).count() == 0
    assert warc.write_archives(table.limit(0)).count() == 0


def test_url_rules_and_model(spark):
    given = {"http://x.com/": ("com/", "allow"), "https://Example.com/en/1?q": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"), "http://a.net/es/": ("net/es/", "block"), "http://com": (None, None), "nothing": (None, None), None: (None, None)}
    table = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    rows = {r["page_id"]: r for r in urls.judge_urls(table, URL_RULES).collect()}
    for i, (rule, verdict) in enumerate(given.values()):
        assert rows[i]["rule"] == rule and rows[i]["verdict"] in ([verdict] if verdict else ["allow", "block"])
    assert urls.judge_urls(table.limit(0), URL_RULES).count() == 0
    # Made-up spam addresses: long, with many digits. The trees must tell unseen ones apart.
    address = lambda i: f"http://h{i % 7}.test.org/{'9' * 30 + str(i) + '?a=1&b=2' if i % 2 else 'page'}"
    labelled = urls.split_url(spark.createDataFrame([(i, address(i)) for i in range(200)], "page_id long, url string")).withColumn("blocked", (F.col("page_id") % 2).cast("int"))
    unseen = spark.createDataFrame([(i, address(i)) for i in range(200, 240)], "page_id long, url string")
    assert all((r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in urls.judge_urls(unseen, [], labelled).collect())


def test_a_partly_blocked_domain_is_judged_by_its_urls(spark):
    # Made-up addresses; below /x/ those of one domain are long, with many digits.
    spam = lambda i: f"{'9' * 30}{i}?a=1&b=2"
    pages = [f"http://h{i % 7}.test.com/{'x/' + spam(i) if i % 2 else 'y/page'}" for i in range(200)]
    pages += [f"http://h{i % 7}.test.net/es/{spam(i) if i % 2 else 'page'}" for i in range(200)]
    pages += [f"http://h{i % 7}.test.net/en/{spam(i) if i % 2 else 'page'}" for i in range(40)]
    rules = [urls.UrlRule("allow", "com", "/"), urls.UrlRule("block", "test.com", "/x/"), urls.UrlRule("block", "net", "/es/")]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    open_pages = urls.judge_urls(table, rules).where("rule is null").collect()
    assert len(open_pages) == 40
    assert all((r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in open_pages)


def test_words_of_blocked_hosts_tell_new_hosts_apart(spark):
    # Made-up labels: hosts with the word "pills" are blocked, others are not.
    labelled = [(f"http://{w}-{k % 9}.site{k % 7}.test/{k}", int(w == "pills")) for k in range(60) for w in ("pills", "museum")]
    labelled = spark.createDataFrame([(k, u, b) for k, (u, b) in enumerate(labelled)], "page_id long, url string, blocked int")
    labelled = urls.split_url(labelled).join(labelled.select("page_id", "blocked"), "page_id").drop("page_id")
    pages = [(1, "http://cheap-pills.example.org/5"), (2, "http://museum.example.org/5"), (3, "http://unseen.example.org/5"), (4, None), (1, "http://cheap-pills.example.org/5")]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), [], labelled)
    assert sorted((r["page_id"], r["verdict"]) for r in got.collect()) == [(1, "block"), (1, "block"), (2, "allow"), (3, "allow"), (4, "allow")]


def test_suffix_rates_count_all_labelled_urls(spark, monkeypatch):
    monkeypatch.setattr(urls, "TRAINING_ROWS", 10)
    pages = spark.createDataFrame([(i, f"http://a.site{i % 30}.org/{i}") for i in range(90)], "page_id long, url string")
    _, suffixes, _ = urls.train(urls.split_url(pages).withColumn("blocked", (F.col("page_id") % 2).cast("int")))
    blocked = lambda k: sum(i % 2 for i in range(k, 90, 30))
    assert {r["suffix"]: r["suffix_rate"] for r in suffixes.collect()} == {f"site{k}.org": (blocked(k) + 1) / 5 for k in range(30)}


def test_personal_data_patterns(odd_docs, no_docs):
    # All numbers and addresses are made up.
    text = "Mail a.b@c.example.org, not a@b; ip 10.0.0.1 or 300.1.1.1; card 4111-1111 1111 1111, not 4111111111111112; +1 (555) 010-9999 x@y.z@w.v"
    got = [(k, text[s:e]) for k, s, e in pii.pattern_spans(text)]
    assert got == [("email", "a.b@c.example.org"), ("email", "x@y.z"), ("ip", "10.0.0.1"), ("card", "4111-1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert len(pii.pattern_spans("7" * 200_000 + "@" * 1000)) == 0
    started = time.process_time()
    assert pii.pattern_spans("7" * 1_000_000) == [] and time.process_time() - started < 2
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(9)
    for _ in range(3000):
        text = "".join(rng.choices("0123.. ", k=30))
        assert [s[1:] for s in pii.pattern_spans(text) if s[0] == "ip"] == [m.span() for m in plain.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    spans = pii.find_spans(odd_docs, pii.train(odd_docs)).collect()
    assert len(spans) == odd_docs.count() and {r["n_ip"] for r in spans} == {0}
    assert pii.find_spans(no_docs, pii.train(no_docs)).count() == 0


def test_random_field_finds_what_patterns_miss(spark):
    rng = random.Random(2)
    number = lambda k: "".join(rng.choices("123456789", k=k))
    texts = [f"please call +1 ({number(3)}) {number(3)}-{number(4)} today or see page {number(2)} of it" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = pii.train(docs)
    damaged = "please call +1* (234) 567-8912 today or see page 12 of it"
    [(base, spans)] = pii.all_spans([damaged], model)
    assert not base and [damaged[s:e] for _, s, e in spans] == ["+1* (234) 567-8912"]
    # Made-up numbers side by side, as in a list of contacts: an intact one doesn't hide its neighbours.
    for listed in ("please call +1 (377) 555-0100 +1* (234) 567-8912 today", "please call +1* (234) 567-8912 +1 (377) 555-0100 today"):
        [(base, spans)] = pii.all_spans([listed], model)
        assert [listed[s:e] for _, s, e in base] == ["+1 (377) 555-0100"]
        assert sorted(listed[s:e] for _, s, e in spans) == ["+1 (377) 555-0100", "+1* (234) 567-8912"]
    # Without spaces before it, a damaged number is found all the same.
    for before in ("x" * 60, "中文" * 400 + "，"):
        [(base, spans)] = pii.all_spans([f"please call {before}+1* (234) 567-8912 today"], model)
        assert not base and spans[-1][0] == "phone" and spans[-1][2] == len("please call ") + len(before) + len("+1* (234) 567-8912")
        assert spans[0][1] >= len("please call ") + len(before)
    assert pii.redact(docs.limit(1), model).first()["text"].startswith("please call <phone> today or see page")


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(4)
    model = pii.TagModel(rng.normal(size=(pii.FEATURES, len(pii.TAGS))), rng.normal(size=(len(pii.TAGS),) * 2))
    runs = [rng.integers(0, pii.FEATURES, (n, 3)) for n in (1, 2, 4, 3)]
    for run, tags in zip(runs, model.decode(runs), strict=True):
        score = lambda path, run=run: sum(model.words[f, t].sum() for f, t in zip(run, path, strict=True)) + sum(model.steps[a, b] for a, b in zip(path, path[1:], strict=False))
        assert tuple(tags) == max(np.ndindex(*(len(pii.TAGS),) * len(run)), key=score)


def test_severity_is_learned_and_ordered(spark, odd_docs, no_docs):
    rng = random.Random(6)
    # Made-up insults; severe texts hold more of them.
    text = lambda bad: " ".join(rng.choice(["grumble", "blargh"]) if rng.random() < bad else f"w{rng.randrange(300)}" for _ in range(60))
    rows = [(i, text((0, 0, 0.05, 0.3)[i % 4]), int(i % 4 > 1)) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 600] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    held_out = toxicity.judge(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([r["toxic"] == (r["doc_id"] % 4 > 1) for r in held_out]) > 0.95
    mean = lambda k: np.mean([r["severity"] for r in held_out if r["doc_id"] % 4 == k])
    assert mean(0) < mean(2) < mean(3)
    assert not any(r["toxic"] for r in toxicity.judge(odd_docs, model).collect())
    assert toxicity.drop_toxic(odd_docs, model).count() == odd_docs.count()
    nothing = toxicity.train(no_docs, labels)
    assert toxicity.judge(no_docs, nothing).count() == 0 and not nothing.exceed(*toxicity.word_features(pa.array(["x", None]))).round(6).any()
