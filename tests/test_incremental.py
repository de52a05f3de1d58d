"""Parts of jobs that build on earlier results: rankings by batch, fetch sizes, new against old rows, named files."""

from pyspark.sql import functions as F

from textlode.operators import simhash
from textlode.operators.recommend import with_fetch_size
from textlode.sources.files import read_named_vectors, write_named_vectors


def test_an_active_user_does_not_lengthen_other_lists(spark):
    rated = spark.createDataFrame([(1, i) for i in range(900)] + [(2, 1), (2, 2), (2, 3), (3, 1)], "user_id long, film_id long")
    assert {r["user_id"]: r["fetch"] for r in with_fetch_size(rated, 10, 1000).collect()} == {1: 1000, 2: 14, 3: 11}


def test_new_rows_meet_old_ones_but_old_ones_not_each_other(spark):
    rows = [(1, 0, False), (2, 1, False), (3, 3, True), (4, 3, True), (5, 255, True), (1, 7, False)]
    table = spark.createDataFrame(rows, "key long, l0 long, is_new boolean").select("key", "l0", *[F.lit(0).cast("long").alias(f"l{i}") for i in (1, 2, 3)], "is_new")
    got = {(r["a"], r["b"]): r["distance"] for r in simhash.close_key_pairs(table).collect()}
    # Row 1 was stored twice; its nearer fingerprint counts.
    assert got == {(3, 1): 1, (3, 2): 1, (3, 4): 0, (4, 1): 1, (4, 2): 1}


def test_named_vectors_keep_their_names(spark, tmp_path):
    rows = [("Tom, Jr", [1.0, -2.5e-9, 3.0]), (None, [0.1]), (" padded ", [1e300, 5e-324])]
    write_named_vectors(spark.createDataFrame(rows, "name string, features array<double>"), f"{tmp_path}/points")
    got = {r["name"]: r["features"] for r in read_named_vectors(spark, f"{tmp_path}/points").collect()}
    assert got == dict(rows)
