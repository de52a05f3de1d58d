"""k-means over hashed TF-IDF document vectors.

Each document's tokens map to hash-bucket ids inside its own row; `CountVectorizer` over
those ids builds sparse count vectors (its vocabulary is bounded by the number of buckets),
`IDF` weights them, and `pyspark.ml` k-means clusters them. A vocabulary index is just a
relabelling of bucket ids, so distances are the same as in bucket space; centres are
saved back in bucket ids.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.functions.hashing import term_bucket
from textlode.operators.terms import hashed_tfidf


def cluster_hashed(docs: DataFrame, folder: str, k: int = 20, max_iter: int = 20, num_buckets: int = 10000, seed: int = 1):
    """Cluster `(path, tokens)`; returns (assignments `(path, cluster, sq_distance)`, total cost)."""
    spark = docs.sparkSession
    ids = docs.select("path", F.transform("tokens", lambda t: term_bucket(t, num_buckets).cast("string")).alias("ids"))
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="ids", outputCol="tf", vocabSize=num_buckets, minDF=1.0),
            IDF(inputCol="tf", outputCol="features"),
            KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(ids)
    model.write().save(os.path.join(folder, "model"))
    vocabulary = [int(v) for v in model.stages[0].vocabulary]
    centres = model.stages[2].clusterCenters()
    rows = [
        (c, vocabulary[j], float(v))
        for c, centre in enumerate(centres)
        for j, v in enumerate(centre)
        if v != 0.0
    ]
    centre_df = spark.createDataFrame(rows, "cluster int, bucket int, value double")
    centre_df.write.mode("errorifexists").parquet(os.path.join(folder, "centres"))
    centre_df = spark.read.parquet(os.path.join(folder, "centres"))

    assigned = model.transform(ids).select("path", F.col("cluster").cast("int"))
    x = hashed_tfidf(docs, num_buckets, "path")
    x_norm = x.groupBy("path").agg(F.sum(F.col("weight") * F.col("weight")).alias("xx"))
    c_norm = centre_df.groupBy("cluster").agg(F.sum(F.col("value") * F.col("value")).alias("cc"))
    # Centres hold at most k * num_buckets values, a bound set by the parameters.
    dots = (
        x.join(assigned, "path")
        .join(F.broadcast(centre_df), ["cluster", "bucket"])
        .groupBy("path")
        .agg(F.sum(F.col("weight") * F.col("value")).alias("xc"))
    )
    out = (
        assigned.join(x_norm, "path", "left")
        .join(dots, "path", "left")
        .join(F.broadcast(c_norm), "cluster", "left")
        .select(
            "path",
            "cluster",
            F.greatest(
                F.coalesce("xx", F.lit(0.0)) - 2 * F.coalesce("xc", F.lit(0.0)) + F.coalesce("cc", F.lit(0.0)),
                F.lit(0.0),
            ).alias("sq_distance"),
        )
    )
    stored_path = os.path.join(folder, "assignments")
    out.write.mode("errorifexists").parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    cost = stored.agg(F.sum("sq_distance")).first()[0]
    return stored, cost
