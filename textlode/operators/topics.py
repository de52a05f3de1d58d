"""How keywords and passages are shared between documents, and which words are on the rise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.functions.text import keep_chinese
from textlode.operators.terms import top_k_per_group
from textlode.session import ensure_checkpoint_dir

#: Where a text is cut into passages.
PASSAGE_END = "[。！？；\r\n]"


def keyword_links(keywords: DataFrame, min_docs: int = 2) -> DataFrame:
    """`(term_a, term_b, n_docs, strength)` for keywords that at least `min_docs` documents share.

    `keywords` has `path` and `term`, a bounded number for each document. Strength compares the
    documents with both terms to those with either.
    """
    terms = keywords.groupBy("path").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    first = terms.select("terms", F.posexplode("terms").alias("at", "term_a"))
    pairs = first.select("term_a", F.explode(F.slice("terms", F.col("at") + 2, F.size("terms"))).alias("term_b"))
    links = pairs.groupBy("term_a", "term_b").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    totals = keywords.groupBy("term").agg(F.count_distinct("path").alias("n"))
    for side in "ab":
        links = links.join(totals.select(F.col("term").alias(f"term_{side}"), F.col("n").alias(f"n_{side}")), f"term_{side}")
    strength = F.col("n_docs") * F.col("n_docs") / (F.col("n_a") * F.col("n_b"))
    return links.select("term_a", "term_b", "n_docs", strength.alias("strength"))


def passages(sections: DataFrame, min_length: int = 10) -> DataFrame:
    """`(path, since, passage)`: the sentences of each section, as Chinese characters only, that are long enough."""
    pieces = sections.select("path", "since", F.explode(F.split("section", PASSAGE_END)).alias("piece"))
    return pieces.select("path", "since", keep_chinese(F.col("piece")).alias("passage")).where(F.char_length("passage") >= min_length)


def reused_passages(found: DataFrame) -> DataFrame:
    """`(path, passage, source_path)`: each passage that an earlier document holds too, with the earliest of them.

    `found` has `path`, `since` and `passage`, and should be stored: standing apart from the grouping,
    the join can split a passage that very many documents share.
    """
    first = F.min(F.struct("since", "path")).alias("first")
    shared = found.groupBy("passage").agg(first, (F.min("path") != F.max("path")).alias("several")).where("several").checkpoint()
    return found.join(shared, "passage").where("path != first.path").select("path", "passage", F.col("first.path").alias("source_path"))


def reuse_report(sections: DataFrame, found: DataFrame, reused: DataFrame) -> DataFrame:
    """Per document: its passages, the reused ones, and the source that most of those come from."""
    totals = found.groupBy("path").agg(F.count("*").alias("n_passages"))
    by_source = reused.groupBy("path", "source_path").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "source_path")).alias("best")
    sources = by_source.groupBy("path").agg(F.sum("n").alias("n_reused"), best)
    counts = sections.select("path").join(totals, "path", "left").join(sources, "path", "left").fillna(0, ["n_passages", "n_reused"])
    share = F.when(F.col("n_passages") > 0, F.col("n_reused") / F.col("n_passages"))
    from_source = F.coalesce(-F.col("best.less"), F.lit(0)).alias("n_from_source")
    return counts.select("path", "n_passages", "n_reused", share.alias("share"), "best.source_path", from_source)


def rising_words(docs: DataFrame, k: int = 20) -> DataFrame:
    """`(quarter, rank, term, n_docs, share, rise)`: per quarter, the terms whose share of documents grew most.

    `docs` has `received_at` and `tokens`. A quarter is compared with the one right before it, and left
    out if that has no documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    dated = docs.select(F.to_date(F.date_trunc("quarter", "received_at")).alias("quarter"), F.array_distinct("tokens").alias("terms"))
    totals = dated.groupBy("quarter").agg(F.count("*").alias("total"))
    counts = dated.select("quarter", F.explode("terms").alias("term")).groupBy("quarter", "term").agg(F.count("*").alias("n_docs"))
    shares = counts.join(totals, "quarter").select("quarter", "term", "n_docs", (F.col("n_docs") / F.col("total")).alias("share")).checkpoint()
    following = lambda df: df.withColumn("quarter", F.add_months("quarter", 3))
    before = following(shares.select("quarter", "term", F.col("share").alias("share_before")))
    compared = shares.join(following(totals.select("quarter")), "quarter", "left_semi").join(before, ["quarter", "term"], "left")
    grown = compared.withColumn("rise", F.col("share") - F.coalesce("share_before", F.lit(0.0))).where("rise > 0")
    ranked = top_k_per_group(grown, "quarter", [F.desc(F.round("rise", 9)), F.desc("term")], k)
    return ranked.select("quarter", F.col("rank").cast("int"), "term", "n_docs", "share", "rise")
