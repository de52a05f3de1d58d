"""Exact top-k inner-product search by pivot-table elimination.

Distances from every vector to a set of pivots are computed once. For a query q and a candidate x,
the triangle inequality gives |q - x| >= max over pivots p of | |q - p| - |x - p| |, and with both
norms that lower bound on the distance is an upper bound on the inner product. Candidates are
evaluated in the order of their bounds, a page of neighbours at a time; a query stops when the next
bound can't reach its k-th best score, so the result is exact (for scores below 2**53).

Queries and candidates meet in blocks: a pair of blocks is one unit of work of fixed size, and only
k rows for each query leave it.

Defined results: vectors that are null or hold null, NaN or infinite components, and rows without an
id, take no part; of rows that repeat an id, the one with the smallest vector counts; shorter
vectors are filled up with zeros; equal scores go to the smaller id; a query with fewer than k
candidates gets them all; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlode.llm.tables import stored

PIVOTS = 32
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 16384
#: Candidates that share a bound and are evaluated together.
PAGE = 256
BEST = "query_id long, vec_id long, score long"


def quantised(embedding: Column, scale: float) -> Column:
    """floor(scale * x) of each component as doubles; null if a component is null or not finite."""
    wide = F.transform(embedding, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double"))
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, wide)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector (row) to each pivot (column)."""
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1)[None] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def page_bounds(q_norms, q_table, x_norms, x_table, starts) -> np.ndarray:
    """Upper bound on the inner product of each query with any candidate of each page.

    A page is a run of candidates; each pivot's distances to them lie in one interval.
    """
    low, high = np.minimum.reduceat(x_table, starts), np.maximum.reduceat(x_table, starts)
    apart = np.zeros((len(q_table), len(starts)))
    for p in range(q_table.shape[1]):
        near = q_table[:, p, None]
        np.maximum(apart, np.maximum(low[None, :, p] - near, near - high[None, :, p]), out=apart)
    norms = q_norms[:, None] + np.maximum.reduceat(x_norms, starts)[None]
    return (norms - apart**2) / 2 + 1e-6 * (1 + norms)  # the last term is for rounding


def _leading(found: list[tuple], k: int) -> list[tuple]:
    """The k best of each query among `(query, id, score)` arrays; ties go to the smaller id."""
    query, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    first = np.searchsorted(query, query)
    best = np.arange(len(query)) - first < k
    return [(query[best], ids[best], scores[best])]


def best_of_block(q_ids, queries, x_ids, candidates, pivots, k: int) -> tuple:
    """`(query position, candidate id, score)` arrays: the k best of each query in one pair of blocks."""
    x_table = pivot_distances(candidates, pivots)
    order = np.argsort(x_table.argmin(1), kind="stable")  # neighbours share pages, so their bounds are tight
    x_ids, candidates, x_table = x_ids[order], candidates[order], x_table[order]
    starts = np.arange(0, len(candidates), PAGE)
    bounds = page_bounds((queries**2).sum(1), pivot_distances(queries, pivots), (candidates**2).sum(1), x_table, starts)
    turns = np.argsort(-bounds, axis=1)
    top = np.full((len(queries), k), -np.inf)
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
    for turn in turns.T:
        active = bounds[np.arange(len(queries)), turn] >= top.min(1)
        if not active.any():
            break
        for page in np.unique(turn[active]):
            rows = np.flatnonzero(active & (turn == page))
            part = slice(starts[page], starts[page] + PAGE)
            scores = queries[rows] @ candidates[part].T
            scores[q_ids[rows, None] == x_ids[None, part]] = -np.inf
            both = np.concatenate([top[rows], scores], axis=1)
            top[rows] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            i, j = np.nonzero((scores >= top[rows].min(1)[:, None]) & (scores > -np.inf))
            found.append((rows[i], x_ids[part][j], scores[i, j]))
        if sum(len(f[0]) for f in found) > 8 * k * len(queries):
            found = _leading(found, k)
    return _leading(found, k)[0]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """`(query_id, rank, vec_id, score)` over `(vec_id, embedding)`: each query row against all others."""
    valid = vectors.select("vec_id", quantised(F.col("embedding"), scale).alias("v")).where("vec_id is not null and v is not null")
    rows = stored(valid.groupBy("vec_id").agg(F.min("v").alias("v")), "search-vectors")
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("dim"), F.count_if(is_query).alias("queries")).first()
    dim = size["dim"] or 0
    n_blocks, n_query_blocks = -(-size["n"] // CANDIDATE_BLOCK) or 1, -(-size["queries"] // QUERY_BLOCK) or 1
    filled = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(dim) - F.size("v")))
    chosen = rows.select(filled.alias("v")).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r["v"] for r in chosen], dtype=float).reshape(len(chosen), dim)

    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", filled.alias("v"), block(n_blocks, 1).alias("x_block"), every(n_query_blocks).alias("q_block"))
    queries = rows.where(is_query).select("vec_id", filled.alias("v"), block(n_query_blocks, 2).alias("q_block"), every(n_blocks).alias("x_block"))

    def search(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if q.empty or x.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        q_ids, x_ids = q.vec_id.to_numpy(), x.vec_id.to_numpy()
        query, ids, scores = best_of_block(q_ids, np.stack(q.v.to_numpy()), x_ids, np.stack(x.v.to_numpy()), pivots, k)
        return pd.DataFrame({"query_id": q_ids[query], "vec_id": ids, "score": scores.astype("int64")})

    keys = ("q_block", "x_block")
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, BEST)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
