"""Recommended films against a full sort of every score."""

import numpy as np
import pytest

from textlode.operators import recommend as rec


@pytest.mark.parametrize(("size", "k"), [(16, 10), (40, 3)])
def test_best_unrated_equals_a_full_sort(monkeypatch, size, k):
    monkeypatch.setattr(rec, "SCORED_FILMS", size)
    rng = np.random.default_rng(4)
    users, films = (rng.integers(-3, 4, size=(n, 3)).astype(np.float32) for n in (20, 100))
    seen = rng.random((20, 100)) < 0.3
    seen[0] = True
    seen[1, :95] = True
    u, f, s = rec.best_unrated(users, np.nonzero(seen), films, k)
    scores = users @ films.T
    for row in range(20):
        want = sorted((-scores[row, j], j) for j in range(100) if not seen[row, j])[:k]
        assert list(zip(-s[u == row], f[u == row])) == want


def test_lists_of_active_users_hold_k_films_per_block(spark, monkeypatch):
    monkeypatch.setattr(rec, "USERS_PER_BLOCK", 10)
    monkeypatch.setattr(rec, "FILMS_PER_BLOCK", 20)
    rng = np.random.default_rng(5)
    ratings = [(u, i, float(rng.integers(1, 6))) for u in range(30) for i in range(60) if rng.random() < (0.95 if u == 3 else 0.3)]
    valid = spark.createDataFrame(ratings, "user_id long, item_id long, rating double")
    films = spark.createDataFrame([(i, f"film {i}") for i in range(60)], "film_id long, title string")
    model = rec.als_estimator(rank=4, max_iter=2, blocks=1).fit(valid)
    got = {}
    for r in rec.recommend(model, valid, films, 10).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append((r["film_id"], r["prediction"]))
    factors = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    rated = {(u, i) for u, i, _ in ratings}
    for u, mine in factors.items():
        want = sorted((-float(mine @ items[i]), i) for i in items if (u, i) not in rated)[:10]
        assert [i for i, _ in got.get(u, [])] == [i for _, i in want]
        assert np.allclose([p for _, p in got.get(u, [])], [-s for s, _ in want], atol=1e-5)
