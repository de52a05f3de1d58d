"""Multinomial Naive Bayes over a long `(doc, bucket, weight)` feature table.

Text features here are hashed into up to 500,000 buckets. Rather than building wide
vectors, the model is fitted and applied as aggregates and joins over the long table:

    score(doc, c) = ln((n_c + 1) / (N + C)) - ln(t_c + D) * sum_j x_j + sum_j x_j * ln(t_cj + 1)

where the last sum runs only over buckets seen in class c. The fitted model is three small
tables (classes, per-class bucket totals, IDF), which are written to a folder and read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlode.operators.terms import hashed_term_counts, idf
from textlode.session import broadcast_if_small


def fit_idf(counts: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bucket document frequencies and the number of training rows (empty ones included)."""
    df = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    return df, n_docs


def apply_idf(counts: DataFrame, df: DataFrame, n_docs: DataFrame) -> DataFrame:
    """x = tf * ln((N + 1) / (df + 1)); buckets unseen in training get df = 0."""
    return (
        counts.join(df, "bucket", "left")
        .crossJoin(F.broadcast(n_docs))
        .withColumn("x", F.col("count") * idf(F.col("n_docs"), F.coalesce(F.col("df"), F.lit(0))))
        .drop("df", "n_docs")
    )


class HashedNaiveBayes:
    """Fit / save / load / predict for the long-table Naive Bayes with smoothing `alpha`."""

    def __init__(self, classes: DataFrame, totals: DataFrame, idf_df: DataFrame, n_docs: DataFrame, num_features: int):
        self.classes = classes  # label, log_prior, log_denominator
        self.totals = totals  # label, bucket, log_count
        self.idf_df = idf_df  # bucket, df
        self.n_docs = n_docs  # n_docs
        self.num_features = num_features

    @classmethod
    def fit(cls, train: DataFrame, key: str, num_features: int, alpha: float = 1.0, tokens: str = "tokens"):
        """`train` holds `(key, label, tokens)`; returns the fitted model."""
        counts = hashed_term_counts(train, num_features, key, tokens)
        df, n_docs = fit_idf(counts, train)
        weighted = apply_idf(counts, df, n_docs).join(train.select(key, "label"), key)
        totals = weighted.groupBy("label", "bucket").agg(F.sum("x").alias("t"))
        per_class = totals.groupBy("label").agg(F.sum("t").alias("t_c"))
        sizes = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
        stats = sizes.join(per_class, "label", "left").withColumn("t_c", F.coalesce("t_c", F.lit(0.0)))
        # One row per class: a window over the whole (tiny) class table gives N and C.
        n_train = F.sum("n_c").over(Window.partitionBy())
        n_classes = F.count(F.lit(1)).over(Window.partitionBy())
        classes = stats.select(
            "label",
            F.log((F.col("n_c") + alpha) / (n_train + n_classes * alpha)).alias("log_prior"),
            F.log(F.col("t_c") + num_features * alpha).alias("log_denominator"),
        )
        model_totals = totals.select("label", "bucket", F.log(F.col("t") + alpha).alias("log_count"))
        return cls(classes, model_totals, df, n_docs, num_features)

    def save(self, folder: str) -> None:
        """Write the model tables under `folder`."""
        self.classes.write.mode("errorifexists").parquet(os.path.join(folder, "classes"))
        self.totals.write.mode("errorifexists").parquet(os.path.join(folder, "totals"))
        self.idf_df.write.mode("errorifexists").parquet(os.path.join(folder, "idf"))
        self.n_docs.write.mode("errorifexists").parquet(os.path.join(folder, "n_docs"))
        spark = self.classes.sparkSession
        spark.createDataFrame([(self.num_features,)], "num_features int").write.mode("errorifexists").parquet(
            os.path.join(folder, "params")
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HashedNaiveBayes":
        """Read a saved model; no training data is needed."""
        def read(name: str) -> DataFrame:
            return spark.read.parquet(os.path.join(folder, name))

        num_features = read("params").first()["num_features"]
        return cls(read("classes"), read("totals"), read("idf"), read("n_docs"), num_features)

    def predict(self, docs: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
        """`(key, prediction)`: the class with the highest score, ties to the smaller label."""
        counts = hashed_term_counts(docs, self.num_features, key, tokens)
        x = apply_idf(counts, self.idf_df, self.n_docs)
        sum_x = x.groupBy(key).agg(F.sum("x").alias("sum_x"))
        dots = x.join(self.totals, "bucket").groupBy(key, "label").agg(F.sum(F.col("x") * F.col("log_count")).alias("dot"))
        # One row per class label, so every document is paired with few rows.
        all_docs = docs.select(key).join(sum_x, key, "left").fillna(0.0, ["sum_x"])
        scored = (
            all_docs.crossJoin(broadcast_if_small(self.classes))
            .join(dots, [key, "label"], "left")
            .select(
                key,
                "label",
                (F.col("log_prior") - F.col("log_denominator") * F.col("sum_x") + F.coalesce("dot", F.lit(0.0))).alias(
                    "score"
                ),
            )
        )
        best = scored.groupBy(key).agg(F.max(F.struct(F.round("score", 9), (-F.col("label")).alias("neg"))).alias("b"))
        return best.select(key, (-F.col("b.neg")).alias("prediction"))
