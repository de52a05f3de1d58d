"""128-bit SimHash fingerprints, exact near-duplicate pairs, and near-duplicate families.

A fingerprint is four 32-bit limbs (`l0` least significant). Token hashes are computed with
array `aggregate` over the token's UTF-16 units using limb arithmetic in the JVM; the votes
are counted per document with NumPy over its own hash arrays, so nothing is shuffled.

Pairs within Hamming distance d are found exactly with the pigeonhole principle: the 128
bits are dealt into d + 3 interleaved bands (bit i goes to band i mod (d + 3)); two
fingerprints at distance <= d agree on at least 3 whole bands, so they share the key made of
some 3 bands. Interleaving matters because the high bits of short tokens are almost always
zero: contiguous bands would put most documents under one key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlode.functions.batches import in_slices
from textlode.session import ensure_checkpoint_dir

# Ship this module's vote counter by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMBS = ["l0", "l1", "l2", "l3"]
_MASK32 = 0xFFFFFFFF
_MULTIPLIER = 1000003


def utf16_units(token: Column) -> Column:
    """The token's UTF-16 code units as an array of ints."""
    hexed = F.hex(F.encode(token, "UTF-16BE"))
    count = (F.length(hexed) / 4).cast("int")
    return F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"),
    )


def token_hash(token: Column) -> Column:
    """struct(l0..l3) of the 128-bit token hash: x = c1 * 128; x = (x * 1000003) ^ c per unit; x ^= m."""
    units = F.when(F.length(token) > 0, utf16_units(token)).otherwise(F.array().cast("array<bigint>"))
    first = F.coalesce(F.try_element_at(units, F.lit(1)), F.lit(0).cast("long"))
    init = F.struct((first * 128).alias("l0"), F.lit(0).cast("long").alias("l1"), F.lit(0).cast("long").alias("l2"), F.lit(0).cast("long").alias("l3"))

    def step(acc, c):
        p0 = acc["l0"] * _MULTIPLIER
        p1 = acc["l1"] * _MULTIPLIER + F.shiftright(p0, 32)
        p2 = acc["l2"] * _MULTIPLIER + F.shiftright(p1, 32)
        p3 = acc["l3"] * _MULTIPLIER + F.shiftright(p2, 32)
        return F.struct(
            ((p0.bitwiseAND(_MASK32)).bitwiseXOR(c)).alias("l0"),
            p1.bitwiseAND(_MASK32).alias("l1"),
            p2.bitwiseAND(_MASK32).alias("l2"),
            p3.bitwiseAND(_MASK32).alias("l3"),
        )

    h = F.aggregate(units, init, step)
    m = F.size(units).cast("long")
    return F.struct(h["l0"].bitwiseXOR(m).alias("l0"), h["l1"].alias("l1"), h["l2"].alias("l2"), h["l3"].alias("l3"))


_SHIFTS = np.arange(32, dtype=np.int64)


def _limb_bits(values: np.ndarray) -> int:
    """One fingerprint limb: bit b is set when at least half of the values have bit b set."""
    if len(values) == 0:
        return 0xFFFFFFFF
    ones = ((values.astype(np.int64)[:, None] >> _SHIFTS) & 1).sum(axis=0)
    votes = 2 * ones - len(values)
    return int(((votes >= 0).astype(np.int64) << _SHIFTS).sum())


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in LIMBS]))
def _vote(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def votes(*limbs: pa.ListScalar) -> dict[str, int]:
        return {name: _limb_bits(limb.values.to_numpy(zero_copy_only=False)) for name, limb in zip(LIMBS, limbs, strict=True)}

    yield from in_slices(batches, votes, pa.struct([(name, pa.int64()) for name in LIMBS]))


def fingerprints(docs: DataFrame, key: str = "path", tokens: str = "tokens") -> DataFrame:
    """`(key, l0, l1, l2, l3)`: each bit set where its vote over token occurrences is >= 0.

    Token hashes are computed in the JVM once per occurrence; the 128 bit votes of a
    document are then counted with NumPy over its own hash arrays (Arrow-batched), so
    computing fingerprints needs no shuffle. Documents without tokens get all ones.
    """
    hashes = F.transform(F.coalesce(F.col(tokens), F.array().cast("array<string>")), token_hash)
    hashed = docs.select(key, hashes.alias("h"))
    def field(limb: str):
        return lambda x: x[limb]

    limbs = [F.transform("h", field(limb)) for limb in LIMBS]
    # Marked nondeterministic only so that the optimizer never copies the call into join
    # or filter conditions, where a Python function cannot run.
    voted = hashed.select(key, _vote.asNondeterministic()(*limbs).alias("fp"))
    return voted.select(key, *[F.col(f"fp.{l}").alias(l) for l in LIMBS])


def fingerprint_hex(fp: DataFrame, key: str = "path") -> DataFrame:
    """`(key, fingerprint)`: 32 lower-case hex digits, most significant first."""
    parts = [F.lpad(F.lower(F.hex(F.col(f"l{i}"))), 8, "0") for i in (3, 2, 1, 0)]
    return fp.select(key, F.concat(*parts).alias("fingerprint"))


def hamming(a: str = "a_", b: str = "b_") -> Column:
    """Differing bits between two fingerprints held as l0..l3 columns with prefixes a and b."""
    total = None
    for limb in LIMBS:
        diff = F.bit_count(F.col(a + limb).bitwiseXOR(F.col(b + limb)))
        total = diff if total is None else total + diff
    return total.cast("int")


def _band_masks(n_bands: int) -> list[list[int]]:
    masks = []
    for band in range(n_bands):
        limbs = [0, 0, 0, 0]
        for bit in range(128):
            if bit % n_bands == band:
                limbs[bit // 32] |= 1 << (bit % 32)
        masks.append(limbs)
    return masks


def band_keys(max_distance: int, extra_bands: int = 3) -> list[list[int]]:
    """Limb masks of the band combinations that any pair within `max_distance` must share.

    With b = max_distance + extra_bands interleaved bands, at most max_distance bands can
    differ, so a close pair agrees on some (b - max_distance)-band combination. By default these
    are 3 of 6 bands: 20 copies of each fingerprint, under keys of 64 bits that unrelated
    documents rarely share.
    """
    n_bands = max_distance + extra_bands
    masks = _band_masks(n_bands)
    keys = []
    for combo in combinations(range(n_bands), n_bands - max_distance):
        keys.append([sum(masks[b][i] for b in combo) for i in range(4)])
    return keys


def close_fingerprint_pairs(fps: DataFrame, max_distance: int = 3) -> DataFrame:
    """`(fa, fb, distance)` over distinct fingerprints (as l0..l3 structs), fa < fb, distance <= max."""
    distinct = fps.select(*LIMBS).distinct().withColumn("f", F.struct(*LIMBS))
    keys = band_keys(max_distance)
    key_structs = F.array(
        *[
            F.struct(F.lit(i).alias("kid"), *[F.col(l).bitwiseAND(F.lit(m[j])).alias(f"k{j}") for j, l in enumerate(LIMBS)])
            for i, m in enumerate(keys)
        ]
    )
    keyed = distinct.select("f", *LIMBS, F.explode(key_structs).alias("k")).select(
        "f", *LIMBS, "k.kid", "k.k0", "k.k1", "k.k2", "k.k3"
    )
    a = keyed.select(*[F.col(c).alias("a_" + c) for c in keyed.columns])
    b = keyed.select(*[F.col(c).alias("b_" + c) for c in keyed.columns])
    cond = [F.col("a_kid") == F.col("b_kid")] + [F.col(f"a_k{j}") == F.col(f"b_k{j}") for j in range(4)]
    cand = a.join(b, cond).where(F.col("a_f") < F.col("b_f"))
    pairs = cand.select("a_f", "b_f", *[F.col("a_" + l) for l in LIMBS], *[F.col("b_" + l) for l in LIMBS]).distinct()
    return pairs.select(F.col("a_f").alias("fa"), F.col("b_f").alias("fb"), hamming().alias("distance")).where(
        F.col("distance") <= max_distance
    )


def near_duplicate_pairs(fp: DataFrame, max_distance: int = 3, key: str = "path") -> DataFrame:
    """`(path_a, path_b, distance)`: unordered pairs of distinct paths within `max_distance` bits."""
    with_f = fp.select(key, F.struct(*LIMBS).alias("f"))
    close = close_fingerprint_pairs(fp, max_distance)
    left = with_f.select(F.col(key).alias("pa"), F.col("f").alias("fa"))
    right = with_f.select(F.col(key).alias("pb"), F.col("f").alias("fb"))
    across = close.join(left, "fa").join(right, "fb").select("pa", "pb", "distance")
    same = left.join(right, F.col("fa") == F.col("fb")).where(F.col("pa") < F.col("pb")).select(
        "pa", "pb", F.lit(0).alias("distance")
    )
    both = across.unionByName(same)
    return both.select(
        F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"), "distance"
    ).where(F.col("path_a") != F.col("path_b"))


def near_duplicate_links(fp: DataFrame, max_distance: int = 3, key: str = "path") -> DataFrame:
    """`(path_a, path_b)`: links that connect the same families as `near_duplicate_pairs`, without all pairs.

    Documents with equal fingerprints are each linked to the first of them, and close fingerprints
    by their first documents, so n equal documents need n - 1 links.
    """
    keyed = fp.select(F.col(key).alias("path_b"), F.struct(*LIMBS).alias("f"))
    firsts = keyed.groupBy("f").agg(F.min("path_b").alias("path_a"))
    same = keyed.join(firsts, "f").where(F.col("path_a") != F.col("path_b")).select("path_a", "path_b")
    left = firsts.select(F.col("f").alias("fa"), "path_a")
    right = firsts.select(F.col("f").alias("fb"), F.col("path_a").alias("path_b"))
    close = close_fingerprint_pairs(fp, max_distance).join(left, "fa").join(right, "fb").select("path_a", "path_b")
    return same.unionByName(close)


def connected_components(edges: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """`(node, component)`: smallest node of each connected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn every component
    into a star around its smallest node in O(log^2 n) rounds, whatever the component's
    diameter. Each round is a grouped minimum and a join; lineage is cut with reliable
    checkpoints, and the loop stops when a round leaves the edge set unchanged. Edge sets are
    compared by their size and two sums of hashes, which needs no shuffle.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)

    def undirected(e: DataFrame) -> DataFrame:
        both = e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        return both.where(F.col("src") != F.col("dst")).distinct()

    def large_star(e: DataFrame) -> DataFrame:
        m = e.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
        out = e.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        return undirected(out)

    def small_star(e: DataFrame) -> DataFrame:
        low = e.where(F.col("dst") <= F.col("src"))
        m = low.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
        spokes = low.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        hub = m.select("src", F.col("m").alias("dst"))
        return undirected(spokes.unionByName(hub))

    def digest(e: DataFrame) -> tuple:
        sums = [F.sum(F.xxhash64("src", "dst", F.lit(salt)).cast("decimal(20,0)")) for salt in (1, 2)]
        return tuple(e.agg(F.count(F.lit(1)), *sums).first())

    current = undirected(edges).checkpoint()
    before = digest(current)
    for round_no in count():
        nxt = small_star(large_star(current))
        nxt = nxt.checkpoint() if round_no % checkpoint_every == 0 else nxt.cache()
        current, after = nxt, digest(nxt)
        if after == before:
            break
        before = after
    return current.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.first("src")).alias("component")
    )


def near_duplicate_groups(pairs: DataFrame) -> DataFrame:
    """`(path, group_id, group_size)` for every path in a pair; group_id is the component's smallest path."""
    comp = connected_components(pairs.select(F.col("path_a").alias("src"), F.col("path_b").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("path"), F.col("component").alias("group_id"), F.col("group_size").cast("long")
    )


__all__ = ["fingerprints", "fingerprint_hex", "near_duplicate_pairs", "near_duplicate_groups"]


def close_key_pairs(fps: DataFrame, max_distance: int = 3) -> DataFrame:
    """`(a, b, distance)`: rows of `(key, l0..l3, is_new)` within `max_distance` bits, `a` being new.

    Distinct fingerprints meet through the banded keys, new ones with new and old ones; old ones aren't
    compared again. Rows are joined to the close fingerprints afterwards, so rows with equal fingerprints
    meet once, not under every key. Each pair of keys appears once, with its smallest distance.
    """
    keys = band_keys(max_distance)
    key_structs = F.array(
        *[
            F.struct(F.lit(i).alias("kid"), *[F.col(l).bitwiseAND(F.lit(m[j])).alias(f"k{j}") for j, l in enumerate(LIMBS)])
            for i, m in enumerate(keys)
        ]
    )
    distinct = fps.groupBy(*LIMBS).agg(F.max("is_new").alias("is_new")).withColumn("f", F.struct(*LIMBS))
    keyed = distinct.select("f", "is_new", *LIMBS, F.explode(key_structs).alias("k")).select("f", "is_new", *LIMBS, "k.*")
    a = keyed.where("is_new").select(*[F.col(c).alias("a_" + c) for c in keyed.columns])
    b = keyed.select(*[F.col(c).alias("b_" + c) for c in keyed.columns])
    cond = [F.col("a_kid") == F.col("b_kid")] + [F.col(f"a_k{j}") == F.col(f"b_k{j}") for j in range(4)]
    near = a.join(b, cond).where((F.col("a_f") < F.col("b_f")) | ~F.col("b_is_new")).withColumn("distance", hamming())
    near = near.where(F.col("distance") <= max_distance).select(F.col("a_f").alias("fa"), F.col("b_f").alias("fb"), "distance").distinct()
    equal = distinct.where("is_new").select(F.col("f").alias("fa"), F.col("f").alias("fb"), F.lit(0).alias("distance"))

    rows = fps.select("key", "is_new", F.struct(*LIMBS).alias("f"))
    left, right = (rows.select(F.col("f").alias("f" + s), F.col("key").alias(s), F.col("is_new").alias(s + "_new")) for s in ("a", "b"))
    met = near.unionByName(equal).join(left, "fa").join(right, "fb").where("a <> b and (a_new or b_new)")
    both = F.col("a_new") & F.col("b_new")
    first = F.when(both, F.least("a", "b")).when(F.col("a_new"), F.col("a")).otherwise(F.col("b"))
    second = F.when(both, F.greatest("a", "b")).when(F.col("a_new"), F.col("b")).otherwise(F.col("a"))
    return met.groupBy(first.alias("a"), second.alias("b")).agg(F.min("distance").alias("distance"))
