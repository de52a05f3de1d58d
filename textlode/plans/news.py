"""Jobs over the labelled news corpus: parsing, tokens, TF-IDF and classification."""

from __future__ import annotations

import os

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlode.functions.text import is_blank
from textlode.operators import terms, tokens
from textlode.operators.classify import HashedNaiveBayes
from textlode.operators.models import accuracy_table
from textlode.plans.reports import output_dir, report, write_and_read
from textlode.session import collect_bounded, table
from textlode.sources import news
from textlode.sources.dictionary import read_dictionary

NEWS_BUCKETS = 500000
CLASS_TOP_K = 20
MAX_STOP_WORDS = 2_000_000


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return news.read_labeled_news(table(spark, root, "news_lines"))


def _ok(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root).where("status = 'ok'")


def read_labeled_news(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse every line; valid lines go to a training table and the rest to quarantine."""
    folder = output_dir(spark, "read_labeled_news", out_dir)
    parsed = _parsed(spark, root).cache()
    news.write_labeled_news(parsed, folder)
    return parsed.select("line_id", "label", "tokens", "status")


def tokenize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased text of each ok line split at every white space character."""
    return tokens.tokenize_whitespace(_ok(spark, root).select("line_id", "text")).select("line_id", "tokens")


def _stop_words(spark: SparkSession, root: str) -> list[str]:
    words = read_dictionary(table(spark, root, "dict_entries")).where("role = 'stop'").select("term")
    return [r["term"] for r in collect_bounded(words, MAX_STOP_WORDS, "stop list")]


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each ok line without the configured stop words (ignoring case)."""
    ok = _ok(spark, root).select("line_id", "tokens")
    out = tokens.remove_stop_words(ok, "tokens", _stop_words(spark, root), "kept")
    return out.select("line_id", F.col("kept").alias("tokens"))


def word_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Word bigrams of each ok line."""
    return tokens.word_ngrams(_ok(spark, root).select("line_id", "tokens"), "tokens", 2).select("line_id", "ngrams")


def class_hot_words(spark: SparkSession, root: str) -> DataFrame:
    """Twenty most frequent stop-word-free tokens of each class."""
    kept = remove_stop_words(spark, root).join(_ok(spark, root).select("line_id", "label"), "line_id")
    counts = kept.select("label", F.explode("tokens").alias("term")).groupBy("label", "term").agg(
        F.count(F.lit(1)).alias("count")
    )
    ranked = terms.top_k_per_group(counts, "label", [F.desc("count"), F.desc("term")], CLASS_TOP_K)
    return ranked.select("label", F.col("rank").cast("int"), "term", "count")


def hashed_tfidf_vectors(spark: SparkSession, root: str) -> DataFrame:
    """`(line_id, bucket, tf, weight)` over 500,000 hash buckets, IDF over all ok lines."""
    toks = tokenize_whitespace(spark, root)
    return terms.hashed_tfidf(toks, NEWS_BUCKETS, "line_id")


def classify_news(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train Naive Bayes on hashed TF-IDF of 4 in 5 lines and score the held-out fifth.

    Unparsable lines are quarantined, the fitted model is saved and reloaded for scoring,
    and accuracy and error rate are reported.
    """
    folder = output_dir(spark, "classify_news", out_dir)
    parsed = _parsed(spark, root).cache()
    news.write_labeled_news(parsed, folder)
    ok = tokens.tokenize_whitespace(parsed.where("status = 'ok'").select("line_id", "label", "text"))
    held_out = F.pmod(F.col("line_id"), F.lit(5)) == 0
    train = ok.where(~held_out)
    test = ok.where(held_out)
    model_dir = os.path.join(folder, "model")
    HashedNaiveBayes.fit(train, "line_id", NEWS_BUCKETS).save(model_dir)
    model = HashedNaiveBayes.load(spark, model_dir)
    pred = model.predict(test.select("line_id", "tokens"), "line_id").withColumn("prediction", F.col("prediction").cast("int"))
    out = test.select("line_id", "label").join(pred, "line_id").select(
        "line_id",
        "label",
        "prediction",
        news.class_name(F.col("label")).alias("label_name"),
        news.class_name(F.col("prediction")).alias("predicted_name"),
    )
    stored_path = os.path.join(folder, "predictions")
    out.write.mode("errorifexists").parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    acc = accuracy_table(stored.select(F.col("label").cast("double"), F.col("prediction").cast("double"))).first()
    report(spark, folder, "accuracy", {"n": acc["n"], "accuracy": acc["accuracy"], "error_rate": acc["error_rate"]})
    return stored


def label_unlabelled_news(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Propose a class for every quarantined line, from a classifier trained on all valid ones.

    The fitted model is saved and reloaded, and the proposals are written out. A line without text gets none.
    """
    folder = output_dir(spark, "label_unlabelled_news", out_dir)
    lines = _parsed(spark, root).join(table(spark, root, "news_lines").select("line_id", "line"), "line_id")
    train = tokens.tokenize_whitespace(lines.where("status = 'ok'").select("line_id", "label", "text"))
    model_dir = os.path.join(folder, "model")
    HashedNaiveBayes.fit(train, "line_id", NEWS_BUCKETS).save(model_dir)
    # Without a comma, the whole line is text.
    text = F.expr("substring(line, instr(line, ',') + 1)").alias("text")
    unknown = lines.where("status <> 'ok'").select("line_id", text)
    readable = tokens.tokenize_whitespace(unknown.where(~is_blank(F.col("text"))))
    found = HashedNaiveBayes.load(spark, model_dir).predict(readable.select("line_id", "tokens"), "line_id")
    named = unknown.select("line_id").join(found.withColumn("prediction", F.col("prediction").cast("int")), "line_id", "left")
    return write_and_read(named.select("line_id", "prediction", news.class_name(F.col("prediction")).alias("label_name")), folder, "proposals")


def word2vec_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Skip-gram vectors of size 3 (min count 0); each line is the mean of its word vectors."""
    folder = output_dir(spark, "word2vec_documents", out_dir)
    ok = _ok(spark, root).select("line_id", F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"))
    w2v = Word2Vec(vectorSize=3, minCount=0, inputCol="tokens", outputCol="vec", seed=42)
    model = w2v.fit(ok)
    model.write().save(os.path.join(folder, "word2vec"))
    return model.transform(ok).select("line_id", vector_to_array("vec").alias("vector"))


# Reference SQL (DuckDB dialect, tables registered under their names) stating what some of
# the jobs above return; the test suite compares the jobs with it.
READ_LABELED_NEWS_SQL = """
WITH cut AS (
    SELECT line_id, line, strpos(line, ',') AS comma,
           regexp_replace(translate(split_part(line, ',', 1), '０１２３４５６７８９', '0123456789'), '^\\s+|\\s+$', '', 'g') AS lab,
           substr(line, strpos(line, ',') + 1) AS rest
    FROM news_lines
), st AS (
    SELECT *, CASE WHEN comma = 0 OR line = '' THEN 'no_label'
                   WHEN regexp_full_match(lab, '[0-9]') THEN 'ok' ELSE 'bad_label' END AS status
    FROM cut
)
SELECT line_id, CASE WHEN status = 'ok' THEN CAST(lab AS INTEGER) END AS label,
       CASE WHEN status = 'ok' THEN list_filter(string_split(rest, ' '), lambda x: x <> '') END AS tokens,
       status
FROM st
"""

WORD_NGRAMS_SQL = f"""
WITH p AS ({READ_LABELED_NEWS_SQL})
SELECT line_id, list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS ngrams
FROM p WHERE status = 'ok'
"""

_OK_TEXT_SQL = f"""
SELECT line_id, label, tokens, substr(n.line, strpos(n.line, ',') + 1) AS text
FROM ({READ_LABELED_NEWS_SQL}) p JOIN news_lines n USING (line_id)
WHERE p.status = 'ok'
"""

TOKENIZE_WHITESPACE_SQL = f"""
WITH o AS ({_OK_TEXT_SQL}),
t AS (SELECT line_id, regexp_replace(lower(text), '[ \\t\\n\\x0b\\f\\r]+$', '') AS body FROM o)
SELECT line_id,
       CASE WHEN body = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '[ \\t\\n\\x0b\\f\\r]') END AS tokens
FROM t
"""

_STOP_SQL = """
SELECT DISTINCT lower(regexp_replace(replace(term, chr(65279), ''), '^\\s+|\\s+$', '', 'g')) AS w
FROM dict_entries WHERE list_name IN ('stop_general', 'stop_domain')
"""

REMOVE_STOP_WORDS_SQL = f"""
WITH o AS ({_OK_TEXT_SQL}), s AS (SELECT list(w) AS ws FROM ({_STOP_SQL}))
SELECT line_id, list_filter(tokens, lambda x: NOT list_contains(s.ws, lower(x))) AS tokens
FROM o, s
"""

CLASS_HOT_WORDS_SQL = f"""
WITH k AS ({REMOVE_STOP_WORDS_SQL}), o AS ({_OK_TEXT_SQL}),
c AS (SELECT o.label, unnest(k.tokens) AS term FROM k JOIN o USING (line_id)),
n AS (SELECT label, term, count(*) AS count FROM c GROUP BY ALL)
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY count DESC, term DESC) AS INTEGER) AS rank, term, count
FROM n QUALIFY rank <= 20
"""
