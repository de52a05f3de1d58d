"""Term statistics over a long `(doc, term)` table: counts, TF-IDF, hot words, keywords.

Documents carry their tokens as one array column. Everything here explodes that array
into a long table and aggregates; partial (map-side) aggregation keeps each shuffle to
one row per distinct key and partition. Ranked lists use `row_number` windows, which
Spark turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlode.session import ensure_checkpoint_dir
from textlode.functions.hashing import term_bucket


def term_counts(docs: DataFrame, key: str = "path", tokens: str = "tokens") -> DataFrame:
    """`(key, term, tf)`: occurrences of each distinct term per document."""
    return (
        docs.select(key, F.explode(tokens).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def idf(n_docs, df):
    """Smoothed inverse document frequency ln((N + 1) / (df + 1))."""
    return F.log((n_docs + F.lit(1.0)) / (df + F.lit(1.0)))


def tfidf_weights(docs: DataFrame, key: str = "path", tokens: str = "tokens") -> DataFrame:
    """`(key, term, tf, df, weight)` with weight = tf * ln((N + 1) / (df + 1)), unnormalised.

    N counts every input row, including documents without tokens. Both sides of the join by
    term are checkpointed: only a join apart from the grouping lets adaptive execution split a
    term that most documents hold.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tf = term_counts(docs, key, tokens).checkpoint()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).checkpoint()
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    return (
        tf.join(df, "term")
        .crossJoin(F.broadcast(n_docs))
        .select(
            key,
            "term",
            "tf",
            "df",
            (F.col("tf") * idf(F.col("n_docs"), F.col("df"))).alias("weight"),
        )
    )


def hashed_term_counts(docs: DataFrame, num_buckets: int, key: str = "path", tokens: str = "tokens") -> DataFrame:
    """`(key, bucket, count)`: token occurrences per document and hash bucket."""
    return (
        docs.select(key, F.explode(tokens).alias("term"))
        .groupBy(key, term_bucket(F.col("term"), num_buckets).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def hashed_tfidf(docs: DataFrame, num_buckets: int, key: str, tokens: str = "tokens") -> DataFrame:
    """`(key, bucket, tf, weight)` over hash buckets, IDF fitted on the same rows."""
    counts = hashed_term_counts(docs, num_buckets, key, tokens).withColumnRenamed("count", "tf")
    df = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    return (
        counts.join(df, "bucket")
        .crossJoin(F.broadcast(n_docs))
        .select(key, "bucket", "tf", (F.col("tf") * idf(F.col("n_docs"), F.col("df"))).alias("weight"))
    )


def bucket_vocabulary(docs: DataFrame, num_buckets: int, tokens: str = "tokens") -> DataFrame:
    """`(bucket, terms, n_terms)`: the distinct terms sharing each non-empty bucket."""
    distinct_terms = docs.select(F.explode(tokens).alias("term")).distinct()
    return (
        distinct_terms.groupBy(term_bucket(F.col("term"), num_buckets).alias("bucket"))
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .select("bucket", "terms", F.size("terms").alias("n_terms"))
    )


def hot_words(docs: DataFrame, k: int = 300, tokens: str = "tokens") -> DataFrame:
    """`(rank, term, count)`: the k most frequent terms, count then term descending."""
    counts = docs.select(F.explode(tokens).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.desc("term")).limit(k)
    w = Window.orderBy(F.desc("count"), F.desc("term"))
    return top.select(F.row_number().over(w).alias("rank"), "term", "count")


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows of each group in `order`, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def doc_keywords(weights: DataFrame, k: int = 20, min_doc_freq: int = 2, key: str = "path") -> DataFrame:
    """`(key, rank, term, weight)`: each document's top k terms; terms under min_doc_freq weigh 0."""
    w = weights.select(key, "term", F.when(F.col("df") < min_doc_freq, F.lit(0.0)).otherwise(F.col("weight")).alias("weight"))
    ranked = top_k_per_group(w, key, [F.desc(F.round("weight", 9)), F.asc("term")], k)
    return ranked.select(key, F.col("rank").cast("int"), "term", "weight")


def hot_words_tfidf(keywords: DataFrame, k: int = 40) -> DataFrame:
    """`(rank, term, weight_sum)`: terms by summed keyword weight over documents."""
    sums = keywords.groupBy("term").agg(F.sum("weight").alias("weight_sum"))
    order = [F.desc(F.round("weight_sum", 9)), F.desc("term")]
    top = sums.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "term", "weight_sum")


def term_frequencies(docs: DataFrame, min_length: int = 5, key: str = "path", tokens: str = "tokens") -> DataFrame:
    """`(key, term, count)` of tokens with at least `min_length` code points."""
    long_tokens = docs.select(key, F.explode(F.filter(tokens, lambda t: F.char_length(t) >= min_length)).alias("term"))
    return long_tokens.groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


def top_terms(freqs: DataFrame, k: int = 10, key: str = "path") -> DataFrame:
    """`(key, rank, term, count)`: the k most frequent terms per document, ties by term."""
    ranked = top_k_per_group(freqs, key, [F.desc("count"), F.asc("term")], k)
    return ranked.select(key, F.col("rank").cast("int"), "term", "count")


def approx_hot_words(docs: DataFrame, k: int = 300, counters: int = 12_000, tokens: str = "tokens") -> DataFrame:
    """`(rank, term, count)`: hot words from one frequent-items sketch, merged from those of all tasks.

    The sketch keeps at most `counters` terms, whatever the size of the vocabulary. It never
    undercounts a term, and overcounts by at most about 3.5 / `counters` of all tokens.
    """
    top = docs.select(F.explode(tokens).alias("term")).agg(F.expr(f"approx_top_k(term, {int(k)}, {int(counters)})").alias("top"))
    rows = top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("term"), F.col("t.count").alias("count"))
    order = [F.desc("count"), F.desc("term")]
    return rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "count")
