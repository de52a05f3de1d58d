"""Words that a segmentation dictionary lacks, read from the gaps it leaves in segmented text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlode.functions.text import CHINESE


def gaps(tokens: Column, known_letters: str) -> Column:
    """Runs of at least two adjacent one-character Chinese tokens, none of them in `known_letters`.

    `tokens` is a text's longest-match segmentation with stop words still in place.
    """
    letters = F.array_join(F.transform(tokens, lambda t: F.when(F.char_length(t) == 1, t).otherwise(" ")), "")
    if known_letters:
        letters = F.translate(letters, known_letters, " " * len(known_letters))
    return F.filter(F.split(letters, f"[^{CHINESE}]+"), lambda run: F.char_length(run) > 1)


def dictionary_candidates(docs: DataFrame, known_letters: str, lengths: tuple[int, ...] = (2, 3, 4), min_doc_freq: int = 2) -> DataFrame:
    """`(term, count, n_docs)`: strings of the given lengths found in gaps of at least `min_doc_freq` documents.

    `docs` has `path`, once each, and `tokens`. Every position counts, overlaps included.
    """
    runs = docs.select("path", F.explode(gaps(F.col("tokens"), known_letters)).alias("run"))
    sized = runs.select("path", "run", F.explode(F.array(*map(F.lit, lengths))).alias("n")).where(F.col("n") <= F.char_length("run"))
    starts = F.explode(F.sequence(F.lit(1), F.char_length("run") - F.col("n") + 1)).alias("start")
    found = sized.select("path", "run", "n", starts).select("path", F.col("run").substr(F.col("start"), F.col("n")).alias("term"))
    per_doc = found.groupBy("path", "term").agg(F.count("*").alias("count"))
    return per_doc.groupBy("term").agg(F.sum("count").alias("count"), F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_doc_freq)
