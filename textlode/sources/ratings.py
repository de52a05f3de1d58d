"""Film ratings and the film catalogue."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.session import broadcast_if_small

# The personal profile's user id; its rating 0 means "not seen".
PERSONAL_USER = 0
VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def read_film_catalogue(films: DataFrame) -> DataFrame:
    """`(film_id, title, genres)`: title trimmed, genres split at '|' (empty when null)."""
    genres = F.when(F.col("genres").isNull(), F.array().cast("array<string>")).otherwise(
        F.split(F.col("genres"), "\\|", -1)
    )
    return films.select("film_id", F.regexp_replace("title", "(?U)^\\s+|\\s+$", "").alias("title"), genres.alias("genres"))


def _classified(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Distinct rating rows with a `reason` (null when valid) and the personal flag."""
    known = broadcast_if_small(films.select(F.col("film_id").alias("item_id")).distinct())
    flagged = ratings.join(known.withColumn("known", F.lit(True)), "item_id", "left")
    personal = F.col("user_id") == PERSONAL_USER
    reason = (
        F.when(personal & (F.col("rating") == 0), F.lit("not_seen"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~F.col("rating").isin(*VALID_STARS), F.lit("bad_rating"))
        .when(F.col("known").isNull(), F.lit("unknown_film"))
    )
    return flagged.select("user_id", "item_id", "rating", "ts", personal.alias("personal"), reason.alias("reason"))


def read_ratings_validated(ratings: DataFrame, films: DataFrame, check_personal: bool = True) -> DataFrame:
    """`(user_id, item_id, rating, ts, personal)`: distinct valid ratings.

    Valid means a whole star 1-5 and a catalogue film. The personal profile's 0 ratings
    ("not seen") are dropped without counting as invalid. With `check_personal`, the job
    fails when the personal profile has rows but none is valid.
    """
    rows = _classified(ratings.distinct(), films)
    valid = rows.where(F.col("reason").isNull()).select("user_id", "item_id", "rating", "ts", "personal")
    if check_personal:
        stats = rows.where("personal").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNull()).alias("ok")
        ).first()
        if stats["n"] > 0 and stats["ok"] == 0:
            raise ValueError("the personal profile has ratings but none is valid")
    return valid


def write_validated(ratings: DataFrame, films: DataFrame, out_dir: str) -> dict:
    """Write valid rows and quarantined invalid rows with a reason; return the counts."""
    distinct = ratings.distinct()
    rows = _classified(distinct, films)
    rows.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(os.path.join(out_dir, "valid"))
    rows.where(F.col("reason").isNotNull() & (F.col("reason") != "not_seen")).write.mode("errorifexists").parquet(
        os.path.join(out_dir, "quarantine")
    )
    spark = ratings.sparkSession
    n_read = ratings.count()
    n_distinct = distinct.count()
    n_valid = spark.read.parquet(os.path.join(out_dir, "valid")).count()
    n_invalid = spark.read.parquet(os.path.join(out_dir, "quarantine")).count()
    return {"read": n_read, "duplicate": n_read - n_distinct, "valid": n_valid, "invalid": n_invalid}
