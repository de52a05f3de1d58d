"""Laws the jobs must satisfy on the small test tables."""

import math

from pyspark.sql import functions as F

from textlode.functions import text as tx
from textlode.plans import corpus, films, grants, mining


def test_term_count_laws(spark, sf001):
    ok = corpus.prepared_ok(spark, sf001)
    n_tokens = ok.select(F.sum(F.size("tokens"))).first()[0]
    counts = mining.hashed_term_counts(spark, sf001)
    assert counts.select(F.sum("count")).first()[0] == n_tokens
    vocab = mining.bucket_vocabulary(spark, sf001)
    n_distinct = ok.select(F.explode("tokens")).distinct().count()
    assert vocab.select(F.sum("n_terms")).first()[0] == n_distinct


def test_approx_hot_words_bounds(spark, sf001):
    exact = {r["term"]: r["count"] for r in mining.hot_words(spark, sf001, out_dir=None).collect()}
    ok = corpus.prepared_ok(spark, sf001)
    true = {r["term"]: r["n"] for r in ok.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(true.values())
    approx = {r["term"]: r["count"] for r in mining.approx_hot_words(spark, sf001).collect()}
    for term, c in approx.items():
        assert true[term] <= c <= true[term] + 0.001 * total
    threshold = sorted(true.values(), reverse=True)[299] + 0.001 * total
    assert {t for t, c in true.items() if c > threshold} <= set(approx)
    assert len(exact) == 300


def test_segmentation_reassembles_cleaned_text(spark, sf001):
    titled = grants.extract_titled_section(spark, sf001).where("status = 'ok'")
    seg = corpus.segmenter_for(spark.read.parquet(f"{sf001}/dict_entries.parquet"))
    rows = titled.select(seg.clean(F.col("section")).alias("c"), seg.cut_all(seg.clean(F.col("section"))).alias("t")).collect()
    assert rows and all("".join(r["t"]) == r["c"] for r in rows)


def test_text_laws(spark, sf001):
    pairs = spark.read.parquet(f"{sf001}/sentence_pairs.parquet")
    once = pairs.select(tx.normalize_text(F.col("left_text")).alias("a"))
    assert once.where(tx.normalize_text(F.col("a")) != F.col("a")).count() == 0
    half = pairs.select(tx.to_half_width(F.col("left_text")).alias("a")).where(F.col("a").rlike("[！-～　]"))
    assert half.count() == 0
    # Running the job on its own output changes at most what a third single pass would.
    out = grants.collapse_blank_lines(spark, sf001)
    check = out.select(
        tx.collapse_blank_lines(F.col("text")).alias("job_again"), tx.collapse_blank_lines_once(F.col("text")).alias("third")
    )
    assert check.where(F.col("job_again") != F.col("third")).count() == 0


def test_split_laws(spark, sf001):
    split = films.random_split(spark, sf001)
    n = split.count()
    train = split.where("split = 'train'").count()
    assert abs(train / n - 0.6) <= 4 * math.sqrt(0.24 / n)
    modulo = films.modulo_split(spark, sf001, out_dir=None)
    valid = films.read_ratings_validated(spark, sf001, out_dir=None)
    assert modulo.count() == valid.count()
    assert set(r[0] for r in modulo.select("split").distinct().collect()) <= {"train", "validation", "test"}
