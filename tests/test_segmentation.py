"""Dictionary segmentation against a plain-Python longest-match model."""

import random
import re

from pyspark.sql import functions as F

from textlode.operators.segmentation import Segmenter


def longest_match(text, words, stops):
    out, i = [], 0
    maxlen = max((len(w) for w in words), default=0)
    while i < len(text):
        hit = next((text[i:i + L] for L in range(min(maxlen, len(text) - i), 0, -1) if text[i:i + L] in words), None)
        if hit is None:
            j = i
            while j < len(text) and (text[j].isascii() and (text[j].isalnum() or text[j] == "_")):
                j += 1
            hit = text[i:j] if j > i else text[i]
        out.append(hit)
        i += len(hit)
    return [t for t in out if t not in stops]


def test_fixture_sentence(spark):
    seg = Segmenter(["大数据", "数据", "技术", "博客"], ["的"])
    df = spark.createDataFrame([("大数据技术的博客",), ("",), (None,)], "t string")
    rows = df.select(seg.segment(F.col("t")).alias("a"), seg.cut_fine(seg.clean(F.col("t"))).alias("b")).collect()
    assert rows[0]["a"] == ["大数据", "技术", "博客"]
    assert rows[0]["b"] == ["大数据", "数据", "技术", "博客"]
    assert rows[1]["a"] == [] and rows[2]["a"] == []


def test_matches_python_model(spark):
    rng = random.Random(3)
    alphabet = "甲乙丙丁戊己"
    words = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(25)})
    stops = set(words[:2])
    # Made-up random texts over a tiny alphabet.
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(40)]
    seg = Segmenter(words, sorted(stops))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["a"] for r in df.select(seg.cut(F.col("t")).alias("a")).collect()]
    assert got == [longest_match(t, set(words), stops) for t in texts]


def test_ascii_runs_kept_whole(spark):
    seg = Segmenter(["ab"], [])
    df = spark.createDataFrame([("Abcd x9_Z",)], "t string")
    assert df.select(seg.segment(F.col("t")).alias("a")).first()["a"] == ["ab", "cdx9_z"]


def test_scan_equals_longest_first_alternation(spark):
    rng = random.Random(5)
    alphabet = "甲乙丙丁戊己"
    words = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(25)})
    # Made-up random texts, some with ASCII runs.
    texts = ["".join(rng.choice(alphabet + "ab1_") for _ in range(rng.randint(0, 40))) for _ in range(40)]
    pattern = re.compile("|".join([*sorted(words, key=len, reverse=True), "[a-z0-9_]+", "."]))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", Segmenter(words, []).cut(F.col("t")).alias("a")).collect()
    assert all(r["a"] == pattern.findall(r["t"]) for r in got)


def test_title_and_section_share_one_scan(spark):
    """Each Python function of a plan has its own worker in every task, with its own copy of the word set."""
    from textlode.plans.corpus import prepare_corpus

    files = spark.createDataFrame(
        [], "path string, file_name string, org_id long, fmt string, content binary, modified_at timestamp, received_at timestamp"
    )
    plan = prepare_corpus(files, Segmenter(["ab"], ["c"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2  # decoding and segmentation
