"""Film-rating jobs: validation, statistics, splits, matrix factorisation, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlode.operators import recommend as rec
from textlode.operators import tokens
from textlode.operators.neighbours import similar_items
from textlode.plans.reports import output_dir, report, write_and_read
from textlode.session import ensure_checkpoint_dir, table
from textlode.sources import ratings as rt

SIMILAR_K = 10


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return rt.read_ratings_validated(table(spark, root, "ratings"), table(spark, root, "films"))


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    return rt.read_film_catalogue(table(spark, root, "films"))


def read_ratings_validated(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct valid ratings; invalid rows are quarantined with a reason and counts reported."""
    folder = output_dir(spark, "read_ratings_validated", out_dir)
    figures = rt.write_validated(table(spark, root, "ratings"), table(spark, root, "films"), folder)
    report(spark, folder, "counts", figures)
    return _valid(spark, root)


def read_film_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Film id, trimmed title and genre list."""
    return _catalogue(spark, root)


def _public(spark: SparkSession, root: str) -> DataFrame:
    return _valid(spark, root).where(~F.col("personal"))


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings, distinct raters and distinct rated films."""
    return rec.rating_summary(_public(spark, root))


def approx_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact rating count with approximate distinct raters and films."""
    return rec.approx_rating_summary(_public(spark, root))


def modulo_split(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train / validation / test by the last digit of the timestamp; counts per split reported."""
    folder = output_dir(spark, "modulo_split", out_dir)
    split = write_and_read(rec.modulo_split(_valid(spark, root)).select(*rec.SPLIT_COLUMNS), folder, "split")
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    report(spark, folder, "split_counts", counts)
    return split


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 60/40 train-test split of the non-personal valid ratings."""
    return rec.random_split(_public(spark, root)).select(*rec.SPLIT_COLUMNS)


def als_model(spark: SparkSession, root: str) -> DataFrame:
    """ALS (rank 10, 20 iterations, reg 0.01) on the random training split; train and test error."""
    ensure_checkpoint_dir(spark)
    split = rec.random_split(_public(spark, root)).checkpoint()
    _, stats = rec.als_model(split)
    return stats


def _tuned(spark: SparkSession, root: str):
    ensure_checkpoint_dir(spark)
    split = rec.modulo_split(_valid(spark, root)).checkpoint()
    grid, best = rec.tune_als(split)
    return split, grid, best


def tune_als(spark: SparkSession, root: str) -> DataFrame:
    """Grid search over rank, regularisation and iterations on the time-digit split."""
    _, grid, _ = _tuned(spark, root)
    return grid


def baseline_improvement(spark: SparkSession, root: str) -> DataFrame:
    """The tuned model's test RMSE against always predicting the mean known rating."""
    split, grid, _ = _tuned(spark, root)
    best = grid.where("is_best").select("test_rmse").first()
    return rec.baseline_improvement(split, best["test_rmse"] if best else None)


def recommend_films(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate and quarantine ratings, tune ALS, and write each user's ten best unrated films."""
    folder = output_dir(spark, "recommend_films", out_dir)
    rt.write_validated(table(spark, root, "ratings"), table(spark, root, "films"), folder)
    split, _, best = _tuned(spark, root)
    rec.save_als(best, folder)
    valid = spark.read.parquet(f"{folder}/valid").drop("reason")
    recs = rec.recommend(best, valid, _catalogue(spark, root), 10)
    return write_and_read(recs, folder, "recommendations")


def unrated_films(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue films the personal profile has not rated."""
    return rec.unrated_films(_valid(spark, root), _catalogue(spark, root), rt.PERSONAL_USER)


def rank_films(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 films by mean rating, count and id."""
    return rec.rank_films(_public(spark, root), _catalogue(spark, root), 100)


def similar_films(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each film's ten nearest by the cosine of their common raters' ratings; the neighbour table is written out."""
    folder = output_dir(spark, "similar_films", out_dir)
    near = similar_items(_public(spark, root), SIMILAR_K).withColumnsRenamed({"item_id": "film_id", "similar_item_id": "similar_film_id"})
    titles = _catalogue(spark, root).select(F.col("film_id").alias("similar_film_id"), F.col("title").alias("similar_title"))
    named = near.join(titles, "similar_film_id", "left")
    return write_and_read(named.select("film_id", "rank", "similar_film_id", "similar_title", "n_common", "cosine"), folder, "neighbours")


def regex_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased word tokens of each film title."""
    films = table(spark, root, "films")
    return tokens.regex_tokenize(films, "title").select("film_id", "tokens")


def english_terms(spark: SparkSession, root: str) -> DataFrame:
    """Content terms of each film title."""
    films = table(spark, root, "films")
    return tokens.english_terms(films, "title").select("film_id", "terms")


# Reference SQL (DuckDB dialect, tables registered under their names) stating what some of
# the jobs above return; the test suite compares the jobs with it.
VALID_RATINGS_SQL = """
SELECT DISTINCT user_id, item_id, rating, ts, user_id = 0 AS personal
FROM ratings
WHERE rating IN (1, 2, 3, 4, 5) AND item_id IN (SELECT film_id FROM films)
"""

RATING_SUMMARY_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM v WHERE NOT personal
"""

FILM_CATALOGUE_SQL = """
SELECT film_id, regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title,
       CASE WHEN genres IS NULL THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genres
FROM films
"""

UNRATED_FILMS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}), c AS ({FILM_CATALOGUE_SQL})
SELECT film_id, title FROM c WHERE film_id NOT IN (SELECT item_id FROM v WHERE user_id = 0)
"""

MODULO_SPLIT_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT user_id, item_id, rating, ts,
       CASE WHEN personal THEN 'train' WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation'
            ELSE 'test' END AS split
FROM v
"""

RANK_FILMS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}), c AS ({FILM_CATALOGUE_SQL}),
s AS (SELECT item_id AS film_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM v WHERE NOT personal GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, film_id) AS INTEGER) AS rank,
       film_id, title, n_ratings, mean_rating
FROM s LEFT JOIN c USING (film_id)
QUALIFY rank <= 100
"""

SIMILAR_FILMS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}), c AS ({FILM_CATALOGUE_SQL}),
r AS (SELECT user_id, item_id, rating FROM v WHERE NOT personal
      QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1),
n AS (SELECT item_id, sqrt(sum(rating * rating)) AS norm FROM r GROUP BY 1),
p AS (SELECT a.item_id AS film_id, b.item_id AS similar_film_id, count(*) AS n_common, sum(a.rating * b.rating) AS dot
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
s AS (SELECT film_id, similar_film_id, n_common, dot / (x.norm * y.norm) AS cosine
      FROM p JOIN n x ON x.item_id = film_id JOIN n y ON y.item_id = similar_film_id)
SELECT s.film_id, CAST(row_number() OVER (PARTITION BY s.film_id ORDER BY round(cosine, 9) DESC, similar_film_id) AS INTEGER) AS rank,
       similar_film_id, c.title AS similar_title, n_common, cosine
FROM s LEFT JOIN c ON c.film_id = similar_film_id
QUALIFY rank <= 10
"""

REGEX_TOKENIZE_SQL = """
SELECT film_id, list_filter(regexp_split_to_array(lower(title), '[^a-z0-9_]'), lambda x: x <> '') AS tokens
FROM films
"""

ENGLISH_TERMS_SQL = """
SELECT film_id,
       list_filter(
           list_transform(regexp_split_to_array(title, '[^A-Za-z0-9_]+'), lambda x: lower(x)),
           lambda x: length(x) >= 3 AND NOT regexp_matches(x, '[0-9]')
                     AND NOT list_contains(['the', 'a', 'an', 'of', 'or', 'in', 'for', 'by', 'on', 'but', 'is',
                                            'not', 'with', 'as', 'was', 'if', 'they', 'are', 'this', 'and', 'it',
                                            'have', 'from', 'at', 'my', 'be', 'that', 'to', 'what', 'which'], x)
       ) AS terms
FROM films
"""
