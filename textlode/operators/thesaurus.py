"""A thesaurus: for every word of the lexicon, the other words closest to it in meaning.

Two senses can only resemble each other as far as their main sememes do, and these only if they
share an ancestor. So senses are indexed by their main sememe: main sememes are compared first, and
only senses whose main sememes are close enough to matter for someone's k nearest meet. Words with
the same part of speech and definition are compared once, as one sense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlode.operators.lexicon import PART_WEIGHTS, item_parts, sememe_similarity
from textlode.operators.senses import concept_similarity, side
from textlode.operators.terms import top_k_per_group
from textlode.session import ensure_checkpoint_dir

_MAIN = ["pos", "substantive", "main"]


def ancestors(sememes: DataFrame) -> DataFrame:
    """`(name, top)`: the highest ancestor of every sememe with a Chinese name."""
    return sememes.where("chinese is not null").select(F.col("chinese").alias("name"), F.element_at("path", 1).alias("top")).distinct()


def close_mains(senses: DataFrame, sememes: DataFrame, k: int) -> DataFrame:
    """Pairs of main sememes, with part of speech, that may hold one of a word's k nearest.

    A sense pair scores between PART_WEIGHTS[0] times the similarity of its main sememes and that
    similarity. Once the nearest main sememes hold more than k other words, those too far away to
    reach these words' lowest possible score are left out.
    """
    mains = senses.groupBy(*_MAIN).agg(F.count_distinct("word").alias("n_words")).checkpoint()
    placed = mains.withColumn("name", item_parts(F.col("main"))["name"]).join(ancestors(sememes), "name", "left")
    # Sememes outside the forest resemble only their own name.
    placed = placed.withColumn("top", F.coalesce("top", F.concat(F.lit("="), F.coalesce("name", F.lit("")))))
    one, two = (placed.select("pos", "substantive", "top", F.col("main").alias(m), F.col("n_words").alias(n)) for m, n in (("x", "n_x"), ("y", "n_y")))
    pairs = one.join(two, ["pos", "substantive", "top"]).drop("top", "n_x").distinct().checkpoint()
    both = pairs.where("x is not null and y is not null")
    scored = pairs.join(sememe_similarity(both.select("x", "y"), sememes), ["x", "y"], "left")
    scored = scored.withColumn("near", F.when(F.col("x").isNull() & F.col("y").isNull(), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))).where("near > 0")
    # A word may count once for each of its main sememes.
    most = senses.groupBy("word").agg(F.count_distinct(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in _MAIN)).alias("n")).agg(F.max("n")).first()[0] or 1
    nearest = Window.partitionBy("pos", "substantive", "x").orderBy(F.desc("near")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.when(F.sum("n_y").over(nearest) > (k + 1) * most, F.col("near"))
    floor = F.coalesce(F.max(reached).over(Window.partitionBy("pos", "substantive", "x")), F.lit(0.0))
    return scored.withColumn("floor", floor * PART_WEIGHTS[0]).where(F.col("near") >= F.col("floor") - 1e-9).select("pos", "substantive", "x", "y")


def related_words(senses: DataFrame, sememes: DataFrame, k: int = 10) -> DataFrame:
    """`(word, rank, related, score)`: each word's k closest other words with a positive score.

    `senses` is the parsed lexicon (see `concept_table`) and `sememes` the sememe forest.
    """
    ensure_checkpoint_dir(senses.sparkSession)
    senses = senses.dropDuplicates(["word", "pos", "define"]).checkpoint()
    # Equal definitions are one sense; the part of speech stands for the word.
    kinds = senses.dropDuplicates(["pos", "define"]).withColumn("word", F.col("pos")).checkpoint()
    close = close_mains(senses, sememes, k)
    left, right = side(kinds, 1), side(kinds, 2)
    met = close.join(left, (close.pos == left.pos1) & (close.substantive == left.sub1) & close.x.eqNullSafe(left.main1))
    met = met.join(right, (close.pos == right.pos2) & (close.substantive == right.sub2) & close.y.eqNullSafe(right.main2))
    pairs = met.select(*left.columns, *right.columns).checkpoint()
    scores = concept_similarity(pairs, sememes).where("score > 0").select(F.col("word1").alias("pos"), F.col("define1").alias("own"), F.col("define2").alias("define"), "score")
    # Of the words that share a sense, no list needs more than the first k and the word itself.
    named = top_k_per_group(senses.select("pos", "define", "word").withColumn("sense", F.struct("pos", "define")), "sense", [F.asc("word")], k + 1)
    order = [F.desc(F.round("score", 9)), F.asc("related")]
    listed = scores.join(named.select("pos", "define", F.col("word").alias("related")), ["pos", "define"])
    best = listed.groupBy("pos", "own", "related").agg(F.max("score").alias("score")).withColumn("sense", F.struct("pos", "own"))
    nearest = top_k_per_group(best, "sense", order, k + 1).select("pos", F.col("own").alias("define"), "related", "score")
    words = senses.select("pos", "define", "word").join(nearest, ["pos", "define"]).where("word != related")
    ranked = top_k_per_group(words.groupBy("word", "related").agg(F.max("score").alias("score")), "word", order, k)
    return ranked.select("word", F.col("rank").cast("int"), "related", "score")
