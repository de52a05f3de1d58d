"""Model jobs against closed forms, NumPy and small hand-made data."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from textlode.operators import models, stats

MATRIX = [[1, 0, 0, 0, 2], [0, 0, 3, 0, 0], [0, 0, 0, 0, 0], [0, 4, 0, 0, 0]]


def _rows(spark, data, label=None):
    rows = [(i, None if label is None else float(label[i]), [float(x) for x in r]) for i, r in enumerate(data)]
    return spark.createDataFrame(rows, "sample_id long, label double, features array<double>")


def test_svd_and_pca_fixture(spark):
    df = _rows(spark, MATRIX)
    sing, v = models.svd(df, 5, 3)
    assert np.allclose(sing, [4, 3, math.sqrt(5)])
    comps, share = models.pca(df, 5, 3)
    assert np.allclose(share, [0.602673, 0.313758, 0.083570], atol=1e-6)
    proj = df.select("sample_id", models.project("features", comps).alias("p")).where("sample_id = 2").first()["p"]
    assert proj == [0.0, 0.0, 0.0]


def test_svd_drops_what_only_rounding_leaves(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(60, 2)) @ rng.normal(size=(2, 5))
    sing, _ = models.svd(_rows(spark, data), 5, 3)
    assert np.allclose(sing, np.linalg.svd(data)[1][:2])


def test_regressions_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 8))
    y = x @ np.arange(1, 9) * 0.3 + rng.normal(size=200)
    df = _rows(spark, x.tolist(), y.tolist())
    m = models.moments(df, 8)
    w, mse = models.solve_regression(m)
    assert np.allclose(w, np.linalg.lstsq(x, y, rcond=None)[0])
    assert math.isclose(mse, float(np.mean((y - x @ w) ** 2)), rel_tol=1e-9)
    ridge, _ = models.solve_regression(m, l2=0.01)
    assert np.allclose(ridge, np.linalg.solve(x.T @ x / 200 + 0.01 * np.eye(8), x.T @ y / 200))
    lasso, _ = models.solve_regression(m, l1=0.01)
    grad = x.T @ (x @ lasso - y) / 200
    for g, wj in zip(grad, lasso):
        assert (abs(g + 0.01 * np.sign(wj)) < 1e-8) if wj != 0 else (abs(g) <= 0.01 + 1e-8)


def test_naive_bayes_formula(spark):
    rng = random.Random(5)
    # Made-up count vectors for three classes.
    train = [(i, float(c), [float(rng.randint(0, 5) + (3 if j == c else 0)) for j in range(3)]) for i, c in enumerate([0, 1, 2] * 20)]
    test = [(100 + i, 0.0, [float(rng.randint(0, 6)) for _ in range(3)]) for i in range(30)]
    schema = "sample_id long, label double, features array<double>"
    model = models.LabelledNaiveBayes.fit(spark.createDataFrame(train, schema))
    got = {r["sample_id"]: r["prediction"] for r in model.predict(spark.createDataFrame(test, schema)).collect()}
    classes = sorted({c for _, c, _ in train})
    n = len(train)
    for sid, _, xs in test:
        best, best_score = None, None
        for c in classes:
            rows = [f for _, cc, f in train if cc == c]
            t = [sum(r[j] for r in rows) for j in range(3)]
            score = math.log((len(rows) + 1) / (n + len(classes))) + sum(
                xs[j] * math.log((t[j] + 1) / (sum(t) + 3)) for j in range(3)
            )
            if best_score is None or score > best_score + 1e-12:
                best, best_score = c, score
        assert got[sid] == best


def test_dct_and_correlation(spark):
    df = spark.createDataFrame([([0.0, 1.0, -2.0, 3.0],)], "features array<double>")
    out = df.select(stats.dct("features", 4).alias("d")).first()["d"]
    assert np.allclose(out, [1, -1.148050, 2, -2.771639], atol=1e-6)
    pts = spark.createDataFrame([([1.0, 2.0, 5.0],), ([2.0, 4.0, 5.0],), ([3.0, 7.0, 5.0],)], "features array<double>")
    r = {(x["i"], x["j"]): x["r"] for x in stats.correlation_matrix(pts, 3).collect()}
    assert r[(0, 0)] == 1.0 and r[(2, 2)] is None and r[(0, 1)] == r[(1, 0)]


def test_kmeans_assigns_nearest(spark):
    rng = random.Random(9)
    pts = [(i, f"p{i}", [rng.gauss(c * 10, 1) for _ in range(3)]) for i, c in enumerate([0, 1, 2] * 15)]
    df = spark.createDataFrame(pts, "sample_id long, name string, features array<double>")
    model, out = models.kmeans(df, 3, 20, seed=1)
    centres = [np.array(c) for c in model.clusterCenters()]
    for r in out.collect():
        d = [float(np.sum((np.array(r["features"]) - c) ** 2)) for c in centres]
        assert math.isclose(r["sq_distance"], min(d), rel_tol=1e-9) and d[r["cluster"]] == min(d)


def test_als_blocks_stop_at_the_cores(spark, monkeypatch):
    from textlode.operators import recommend

    monkeypatch.setattr(recommend, "RATINGS_PER_BLOCK", 10)
    cores = spark.sparkContext.defaultParallelism
    assert recommend.als_blocks(spark.range(0)) == recommend.als_blocks(spark.range(10)) == 1
    assert recommend.als_blocks(spark.range(1000 * cores)) == min(cores, 6)
    monkeypatch.setattr(recommend, "MOST_RATINGS_PER_BLOCK", 100)
    assert recommend.als_blocks(spark.range(1000 * cores)) == 10 * cores
