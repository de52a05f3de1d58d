"""Item neighbours from co-ratings: which items the same users rated alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.operators.terms import top_k_per_group
from textlode.session import broadcast_if_small, ensure_checkpoint_dir

# Blocks of items that meet in pairs; a rating travels at most once for each.
BLOCKS = 32


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """`(user_id, item_id, rating)`: each user's last rating of an item, the highest of several at that time."""
    last = F.max(F.struct("ts", "rating")).alias("last")
    return ratings.groupBy("user_id", "item_id").agg(last).select("user_id", "item_id", "last.rating")


def co_rated_pairs(latest: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """`(a, b, dot, n_common)` for items a < b that share users; dot sums the products of their ratings.

    Items are dealt into `blocks`, and every two blocks meet in one part. A user's ratings are sent to the
    parts of the blocks they fall into; pairs are built and summed there, and never travel themselves. One
    very active user's pairs spread over many parts.
    """
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block")
    by_user = latest.repartition("user_id").groupBy("user_id", block).agg(F.collect_list("item_id").alias("items"), F.collect_list("rating").alias("ratings"))
    users = by_user.groupBy("user_id").agg(F.collect_list(F.struct("block", "items", "ratings")).alias("held"))
    low = users.select("held", F.explode("held").alias("low"))
    met = low.select("low", F.explode(F.filter("held", lambda h: h["block"] >= F.col("low.block"))).alias("high"))
    part = (F.col("low.block") * blocks + F.col("high.block")).alias("part")
    sent = met.select(part, *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("low", "high") for c in ("items", "ratings")]).repartition("part")
    one = sent.select("part", F.posexplode("low_items").alias("i", "a"), "low_ratings", "high_items", "high_ratings")
    one = one.select("part", "a", F.get("low_ratings", "i").alias("of_a"), F.posexplode("high_items").alias("j", "b"), "high_ratings")
    # Within one block each pair comes up twice.
    same = F.col("part") % (blocks + 1) == 0
    pairs = one.where(~same | (F.col("a") < F.col("b"))).select("part", "a", "b", (F.col("of_a") * F.get("high_ratings", "j")).alias("product"))
    pair = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return pairs.groupBy("part", *pair).agg(F.sum("product").alias("dot"), F.count("*").alias("n_common")).drop("part")


def similar_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """`(item_id, rank, similar_item_id, n_common, cosine)`: each item's k nearest by the cosine of their ratings."""
    ensure_checkpoint_dir(ratings.sparkSession)
    latest = latest_ratings(ratings).checkpoint()
    norms = latest.groupBy("item_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm")).checkpoint()
    pairs = co_rated_pairs(latest)
    for side in "ab":
        pairs = pairs.join(broadcast_if_small(norms.select(F.col("item_id").alias(side), F.col("norm").alias(f"norm_{side}"))), side)
    ways = F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("similar_item_id")), F.struct(F.col("b").alias("item_id"), F.col("a").alias("similar_item_id"))))
    scored = pairs.select(ways.alias("way"), "n_common", (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("cosine")).select("way.*", "n_common", "cosine")
    ranked = top_k_per_group(scored, "item_id", [F.desc(F.round("cosine", 9)), F.asc("similar_item_id")], k)
    return ranked.select("item_id", F.col("rank").cast("int"), "similar_item_id", "n_common", "cosine")
