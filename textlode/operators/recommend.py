"""Rating statistics, splits, matrix factorisation and recommendations."""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlode.session import ensure_checkpoint_dir

# Ship this module's scoring by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_COLUMNS = ["user_id", "item_id", "rating", "ts", "split"]


def rating_summary(valid: DataFrame) -> DataFrame:
    """Exact counts of ratings, distinct raters and distinct rated films."""
    return valid.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )


def approx_rating_summary(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rating count; HyperLogLog++ estimates of distinct raters and films."""
    return valid.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("item_id", rsd).alias("n_items"),
    )


def modulo_split(valid: DataFrame, cuts: tuple[int, int] = (6, 8)) -> DataFrame:
    """Split by the last digit of ts: below cuts[0] train, below cuts[1] validation, else test.

    Personal rows always go to training.
    """
    digit = F.pmod(F.col("ts"), F.lit(10))
    split = (
        F.when(F.col("personal"), F.lit("train"))
        .when(digit < cuts[0], F.lit("train"))
        .when(digit < cuts[1], F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return valid.withColumn("split", split)


def random_split(valid: DataFrame, train_share: float = 0.6, seed: int = 11) -> DataFrame:
    """Seeded Bernoulli split into 'train' and 'test' in one pass (disjoint and complete)."""
    return valid.withColumn("split", F.when(F.rand(seed) < train_share, F.lit("train")).otherwise(F.lit("test")))


# Ratings per ALS block: blocks are added for this many up to a few, then only when they grow too large.
RATINGS_PER_BLOCK = 200_000
MOST_BLOCKS = 6
MOST_RATINGS_PER_BLOCK = 20_000_000


def als_blocks(train: DataFrame) -> int:
    """User and item block count for `train`.

    Each iteration sends a user's factors to every block with a film that they rated, so the
    shuffle grows with the blocks as well as with the users. A few blocks keep it in proportion to the users.
    """
    n = train.count()
    cores = train.sparkSession.sparkContext.defaultParallelism
    return max(1, min(-(-n // RATINGS_PER_BLOCK), cores, MOST_BLOCKS), -(-n // MOST_RATINGS_PER_BLOCK))


def als_estimator(rank: int = 10, max_iter: int = 20, reg: float = 0.01, seed: int = 7, blocks: int = 10) -> ALS:
    """Explicit-feedback ALS over (user_id, item_id, rating); unknown users or films are dropped."""
    return ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=5,
    )


def error_stats(model: ALSModel, rows: DataFrame, name: str) -> DataFrame:
    """`(split, n_rows, n_scored, mse, rmse)`: error over the pairs the model can score."""
    scored = model.transform(rows)
    n_rows = rows.agg(F.count(F.lit(1)).alias("n_rows"))
    err = scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"),
    )
    return n_rows.crossJoin(err).select(
        F.lit(name).alias("split"), "n_rows", "n_scored", "mse", F.sqrt("mse").alias("rmse")
    )


def als_model(split: DataFrame, rank: int = 10, max_iter: int = 20, reg: float = 0.01, seed: int = 7):
    """Fit on the 'train' rows; return (model, per-split error table)."""
    ensure_checkpoint_dir(split.sparkSession)
    train = split.where("split = 'train'").cache()
    test = split.where("split = 'test'")
    model = als_estimator(rank, max_iter, reg, seed, als_blocks(train)).fit(train)
    stats = error_stats(model, train, "train").unionByName(error_stats(model, test, "test"))
    return model, stats


# Grid of rank, regularisation and iterations, searched in this nested order.
ALS_GRID = [(r, g, i) for r in (8, 12) for g in (0.1, 10.0) for i in (10, 20)]


def rmse_of(model: ALSModel, rows: DataFrame) -> float | None:
    """RMSE over the rows the model can score (None when it can score none)."""
    return model.transform(rows).agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]


def tune_als(split: DataFrame, grid=ALS_GRID, seed: int = 7):
    """Fit every grid point on train, score on validation; test the first best without refitting.

    Returns (grid table, best model). The grid table is small: one row per grid point.
    """
    spark = split.sparkSession
    ensure_checkpoint_dir(spark)
    train = split.where("split = 'train'").cache()
    validation = split.where("split = 'validation'").cache()
    test = split.where("split = 'test'")
    results = []
    best = None
    blocks = als_blocks(train)
    for rank, reg, max_iter in grid:
        model = als_estimator(rank, max_iter, reg, seed, blocks).fit(train)
        v = rmse_of(model, validation)
        results.append([rank, reg, max_iter, v])
        if v is not None and (best is None or v < best[0]):
            best = (v, len(results) - 1, model)
    test_rmse = rmse_of(best[2], test) if best else None
    rows = [
        (r, g, i, v, best is not None and k == best[1], test_rmse if best is not None and k == best[1] else None)
        for k, (r, g, i, v) in enumerate(results)
    ]
    schema = "rank int, reg double, max_iter int, validation_rmse double, is_best boolean, test_rmse double"
    return spark.createDataFrame(rows, schema), (best[2] if best else None)


def baseline_improvement(split: DataFrame, model_rmse: float | None) -> DataFrame:
    """Mean of train and validation ratings as a constant predictor, against the model's test RMSE."""
    known = split.where("split IN ('train', 'validation')").agg(F.avg("rating").alias("mean_rating"))
    test = split.where("split = 'test'")
    base = test.crossJoin(F.broadcast(known)).agg(
        F.first("mean_rating").alias("mean_rating"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("mean_rating"), 2))).alias("baseline_rmse"),
    )
    m = F.lit(model_rmse).cast("double")
    return base.select(
        "mean_rating",
        "baseline_rmse",
        m.alias("model_rmse"),
        (F.lit(100.0) * (F.col("baseline_rmse") - m) / F.col("baseline_rmse")).alias("improvement_pct"),
    )


def with_fetch_size(rated: DataFrame, k: int, n_films: int) -> DataFrame:
    """`(user_id, fetch)`: k films plus the number the user rated, rounded up to a power of two."""
    power = F.pow(F.lit(2.0), F.ceil(F.log2(F.count(F.lit(1)))))
    return rated.groupBy("user_id").agg(F.least(F.lit(n_films), F.lit(k) + power.cast("int")).alias("fetch"))


# Users and films whose scores one task computes at once.
USERS_PER_BLOCK = 8_192
FILMS_PER_BLOCK = 32_768
# Users and films of one product of factors; its 2 MB of scores stay in a core's cache.
SCORED_USERS, SCORED_FILMS = 64, 8_192


def best_unrated(factors: np.ndarray, rated: tuple[np.ndarray, np.ndarray], films: np.ndarray, k: int):
    """`(user, film, score)` arrays: the k best rows of `films` for each row of `factors`, ties to the first.

    `rated` holds the (user, film) rows left out. Only scores that reach a user's k-th best so far are sorted.
    """
    order = np.argsort(rated[1], kind="stable")
    rated_users, rated_films = rated[0][order], rated[1][order]
    low = np.full(len(factors), np.finfo(films.dtype).min, films.dtype)
    space = np.empty((len(factors), SCORED_FILMS), films.dtype)
    users, found, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, films.dtype)
    for start in range(0, len(films), SCORED_FILMS):
        some = films[start : start + SCORED_FILMS]
        part = np.matmul(factors, some.T, out=space if len(some) == SCORED_FILMS else None)
        seen = slice(*np.searchsorted(rated_films, [start, start + len(some)]))
        part[rated_users[seen], rated_films[seen] - start] = -np.inf
        hit = part >= low[:, None]
        # Where scores rise from part to part, a user's k-th best in this one keeps the rest from being sorted.
        crowded = np.flatnonzero(np.count_nonzero(hit, axis=1) > 8 * k)
        if len(crowded) and len(some) > k:
            low[crowded] = np.maximum(low[crowded], np.partition(part[crowded], -k, axis=1)[:, -k])
            hit[crowded] = part[crowded] >= low[crowded, None]
        u, f = np.divmod(np.flatnonzero(hit), len(some))
        if not len(u):
            continue
        users, found, scores = np.concatenate([users, u]), np.concatenate([found, f + start]), np.concatenate([scores, part[u, f]])
        order = np.lexsort((found, -scores, users))
        users, found, scores = users[order], found[order], scores[order]
        place = np.arange(len(users)) - np.searchsorted(users, users)
        low[users[place == k - 1]] = scores[place == k - 1]
        users, found, scores = users[place < k], found[place < k], scores[place < k]
    return users, found, scores


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    flat = features.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(features), -1)


def recommend(model: ALSModel, valid: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """`(user_id, rank, film_id, title, prediction)`: each user's k best unrated catalogue films.

    Users and films are dealt into blocks. Each pair of blocks is scored by one task, which leaves out
    rated films and keeps k films of each user, so lists don't grow with the number of films a user rated.
    """
    schema = "user_id long, film_id long, prediction double"
    rated = valid.select("user_id", F.col("item_id").alias("film_id")).distinct()
    users = model.userFactors.select(F.col("id").cast("long").alias("user_id"), "features").join(rated, "user_id", "left_semi")
    films = model.itemFactors.select(F.col("id").cast("long").alias("film_id"), "features").join(catalogue, "film_id", "left_semi")
    user_blocks = -(-model.userFactors.count() // USERS_PER_BLOCK)
    film_blocks = -(-model.itemFactors.count() // FILMS_PER_BLOCK)

    def block(key: str, blocks: int):
        return F.pmod(F.xxhash64(key), F.lit(max(1, blocks))).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1)))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["user_id", "film_id", "prediction"]
        right = right.sort_by("film_id")
        ids, film_ids = left["user_id"].to_numpy(), right["film_id"].to_numpy()
        items = _matrix(right["features"]) if len(film_ids) else None
        out = []
        for start in range(0, len(ids) if len(film_ids) else 0, SCORED_USERS):
            some = left.slice(start, SCORED_USERS)
            seen = some["seen"].combine_chunks()
            row, film = pc.list_parent_indices(seen).to_numpy(), seen.flatten().to_numpy()
            at = np.minimum(np.searchsorted(film_ids, film), len(film_ids) - 1)
            known = film_ids[at] == film
            u, f, scores = best_unrated(_matrix(some["features"]), (row[known], at[known]), items, k)
            out.append(pa.table([ids[start + u], film_ids[f], scores.astype(np.float64)], names))
        return pa.concat_tables(out) if out else pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)

    seen = rated.groupBy("user_id", block("film_id", film_blocks).alias("fb")).agg(F.collect_list("film_id").alias("seen"))
    asked = users.withColumn("fb", every(film_blocks)).join(seen, ["user_id", "fb"], "left")
    asked = asked.select("user_id", "features", F.coalesce("seen", F.array().cast("array<bigint>")).alias("seen"), block("user_id", user_blocks).alias("ub"), "fb")
    offered = films.select("film_id", "features", every(user_blocks).alias("ub"), block("film_id", film_blocks).alias("fb"))
    candidates = asked.groupBy("ub", "fb").cogroup(offered.groupBy("ub", "fb")).applyInArrow(score, schema)

    w = Window.partitionBy("user_id").orderBy(F.desc("prediction"), F.asc("film_id"))
    return (
        candidates.join(catalogue.select("film_id", "title"), "film_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int"), "film_id", "title", "prediction")
    )


def unrated_films(valid: DataFrame, catalogue: DataFrame, user: int = 0) -> DataFrame:
    """Catalogue films the user has no valid rating for."""
    rated = valid.where(F.col("user_id") == user).select(F.col("item_id").alias("film_id"))
    return catalogue.join(rated, "film_id", "left_anti").select("film_id", "title")


def rank_films(valid: DataFrame, catalogue: DataFrame, k: int = 100) -> DataFrame:
    """Films by mean rating, then rating count descending, then id; top k with titles."""
    stats = valid.groupBy(F.col("item_id").alias("film_id")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    order = [F.desc("mean_rating"), F.desc("n_ratings"), F.asc("film_id")]
    top = stats.orderBy(*order).limit(k).join(catalogue.select("film_id", "title"), "film_id", "left")
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "film_id",
        "title",
        "n_ratings",
        "mean_rating",
    )


def save_als(model: ALSModel, folder: str) -> str:
    """Write a fitted model; returns its folder."""
    path = os.path.join(folder, "als")
    model.write().save(path)
    return path
