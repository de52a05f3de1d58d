"""Deal documents into shards whose bytes, tokens and rows are balanced together.

Groups of equal texts stay together. Each group is a vector of its shares of all bytes, tokens and
rows; groups go, largest first, to the shard where the dot product with the capacity left is
highest. To pack any number of groups with bounded memory, groups below `1 / FINE` of a shard are
first bundled by hash; what is packed is at most a few ten thousand vectors at every data size.
A group larger than a whole shard can't stay together: it is dealt in pieces.

Defined results: a null text counts as an empty one and belongs to the same group; repeated rows
are separate rows of a group; a null `doc_id` is allowed; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlode.llm.tables import stored, word_count

#: A group of at least this part of a shard, in any measure, is packed by itself.
FINE = 1000
#: Smaller groups are bundled into so many vectors.
BUNDLES = 4096
#: Rows of a shard are numbered in so many independent cells.
CELLS = 1024
MEASURES = ("bytes", "tokens", "rows")


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector, by the highest dot product with the residual capacity."""
    totals = vectors.sum(axis=0)
    shares = vectors / np.where(totals > 0, totals, 1)
    residual = np.full((shards, vectors.shape[1]), 1 / shards)
    chosen = np.zeros(len(vectors), dtype=np.int64)
    for i in np.lexsort((np.arange(len(vectors)), -shares.max(axis=1, initial=0))):
        chosen[i] = np.argmax(residual @ shares[i])
        residual[chosen[i]] -= shares[i]
    return chosen


def _group_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """`(doc_id, size, text_crc32, shard)`, one row for each document.

    `size` is the UTF-8 bytes of the text plus 1.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            word_count(text).alias("tokens"),
            _group_key(F.col("text")).alias("group"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    total = rows.agg(F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).first()
    share = F.greatest(*[F.col(m) / float(total[m] or 1) for m in MEASURES])
    alone = share >= 1 / (FINE * shards)
    pieces = F.when(share > 1 / shards, F.ceil(share * shards * 8)).otherwise(1)
    bundled = groups.select(
        F.when(alone, F.col("group")).alias("group"),
        F.when(~alone, F.pmod("group", F.lit(BUNDLES))).alias("bundle"),
        pieces.cast("int").alias("pieces"),
        *MEASURES,
    )
    items = bundled.groupBy("group", "bundle", "pieces").agg(*[F.sum(m).alias(m) for m in MEASURES])
    # At most 3 * FINE * shards single groups and BUNDLES bundles, whatever the table's size.
    packed = _placed(spark, items.orderBy("group", "bundle").collect(), shards)
    single = F.broadcast(packed.where("group is not null").select("group", "places"))
    bundle = F.broadcast(packed.where("bundle is not null").select("bundle", F.col("places").alias("bundle_places")))
    placed = rows.withColumn("bundle", F.pmod("group", F.lit(BUNDLES))).join(single, "group", "left").join(bundle, "bundle", "left")
    places = F.coalesce("places", "bundle_places")
    piece = F.pmod(F.xxhash64("doc_id", "group"), F.size(places)).cast("int")
    return placed.select("doc_id", "size", "text_crc32", F.get(places, piece).alias("shard"))


def _placed(spark: SparkSession, items: list, shards: int) -> DataFrame:
    """`(group, bundle, places)`: the shard of each piece of each item."""
    owner = np.repeat(np.arange(len(items)), [i["pieces"] for i in items]) if items else np.zeros(0, dtype=int)
    vectors = np.array([[items[k][m] / items[k]["pieces"] for m in MEASURES] for k in owner], dtype=float).reshape(-1, len(MEASURES))
    places: list[list[int]] = [[] for _ in items]
    for k, shard in zip(owner.tolist(), pack(vectors, shards).tolist(), strict=True):
        places[k].append(shard)
    rows = [(i["group"], i["bundle"], p) for i, p in zip(items, places, strict=True)]
    return spark.createDataFrame(rows, "group long, bundle long, places array<int>")


def number_slots(placed: DataFrame) -> DataFrame:
    """Add `slot`: the row's place in its shard, without gaps from 0.

    Rows are numbered inside cells of their shard, in parallel, and each cell starts where the
    cells before it end.
    """
    celled = placed.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS)))
    counts = celled.groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    in_cell = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    numbered = celled.join(F.broadcast(starts), ["shard", "cell"])  # shards * CELLS rows at most
    return numbered.withColumn("slot", F.col("start") + F.row_number().over(in_cell) - 1).drop("cell", "start")
