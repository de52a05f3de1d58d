"""Mix document sources to target weights by repeating or thinning their documents.

The words of each source are added up, a repetition rate follows from the source's target, and
every document is emitted floor(rate) times plus one more time with a probability equal to the
rate's fraction. That last draw is a hash of the document and a seed, so reruns agree.

Defined results: a null text has no words; null sources form one source of their own; a source
without words has target 0 and none of its documents are taken; repeated rows share their draw;
an empty table gives an empty mix. Columns of the input other than `doc_id`, `text` and `source`
are carried through `mix` untouched, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlode.llm.tables import stored, word_count

#: Seeds tried for each source; the one whose draws come nearest to the target is used.
SEEDS = 32


def draw_key() -> Column:
    """What a document's draw depends on."""
    return F.xxhash64("doc_id", "text")


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """How often a document is emitted: floor(rate), plus one with the probability of the fraction."""
    unit = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(2**53))
    return F.floor(rate) + F.when(unit < rate - F.floor(rate), 1).otherwise(0)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """`(source, source_size, target, rate)` from `(source, source_size)`, one row for each source.

    Sources in code point order, null last, take the weights in turn. Together they aim at `share`
    times all words. No target exceeds `max_repeats` times its source; what is cut there goes to
    the others by weight. Sources sorted by how soon they reach their limit make that a running
    sum: a source is cut exactly if its limit is below its part of what those before it left.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = limited.withColumn("level", left / weight_left)
    cut = F.col("limit") <= F.col("weight") * F.col("level")
    # All sources that are not cut share one level: that of the first of them.
    common = F.min(F.when(~cut, F.struct(F.col("limit") / F.col("weight"), "level"))).over(every)["level"]
    target = F.when(cut, F.col("limit")).otherwise(F.col("weight") * common)
    rate = F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(float(max_repeats))))
    return level.select("source", "source_size", target.alias("target"), F.coalesce(rate, F.lit(0.0)).alias("rate"))


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """The measured documents `(doc_id, source, size, draw)` and the mix's sources.

    A source's row also holds the seed, of `SEEDS`, for which its documents' draws add up nearest
    to the target. The sources are aggregated before any shuffle, so a source that holds most of
    the rows costs no more than the others.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw_key().alias("draw")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, max_repeats), "mix-targets")
    taken = [F.sum(F.col("size") * copies(F.col("rate"), F.col("draw"), F.lit(s))).alias(f"s{s}") for s in range(SEEDS)]
    tried = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).groupBy("source", "target").agg(*taken)
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{s}") - F.col("target")), F.lit(s).alias("seed")) for s in range(SEEDS)]))
    seeds = tried.select(F.col("source").alias("of"), best["seed"].alias("seed"))
    return sized, stored(targets.join(seeds, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "mix-sources")


def mix_plan_by_document(docs: DataFrame, **options) -> DataFrame:
    """`(doc_id, size, source_size, target, taken, copies)`, one row for each document."""
    sized, sources = plan_mix(docs, **options)
    joined = sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    n = copies(F.col("rate"), F.col("draw"), F.col("seed"))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * n).alias("taken"), n.alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, with all their columns; a repeated document is a repeated row."""
    _, sources = plan_mix(docs, **options)
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("mix_source"), draw_key().alias("draw"))
    rows = rows.join(sources, F.col("mix_source").eqNullSafe(F.col("source")))
    n = copies(F.col("rate"), F.col("draw"), F.col("seed"))
    return rows.where(n > 0).select("row", F.explode(F.array_repeat(F.lit(0), n.cast("int")))).select("row.*")
