"""Summary statistics and element-wise feature transforms over `array<double>` columns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_features(df: DataFrame, keys: list[str], features: str = "features") -> DataFrame:
    """Long table `(keys..., feature, x)` with 0-based feature positions."""
    return df.select(*keys, F.posexplode(features).alias("feature", "x")).withColumn("feature", F.col("feature").cast("int"))


def column_stats(rows: DataFrame, group: str = "set_name") -> DataFrame:
    """Per group and feature: n, mean, sample variance, min, max and non-zero count."""
    long = explode_features(rows, [group])
    return long.groupBy(group, "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.var_samp("x").alias("variance"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.count_if(F.col("x") != 0).alias("nonzero"),
    )


def pearson(x, y):
    """Sample covariance over the product of sample deviations; null for constant series."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def pearson_label_feature(rows: DataFrame, group: str = "set_name") -> DataFrame:
    """`(group, feature, r)`: correlation of the label with each feature."""
    long = explode_features(rows, [group, "label"])
    return long.groupBy(group, "feature").agg(pearson(F.col("x"), F.col("label")).alias("r"))


def correlation_matrix(rows: DataFrame, width: int) -> DataFrame:
    """`(i, j, r)` for every ordered feature pair, diagonal included; r is symmetric."""
    idx = F.sequence(F.lit(0), F.lit(width - 1))
    pairs = rows.select(
        F.explode(
            F.flatten(
                F.transform(
                    idx,
                    lambda i: F.transform(
                        idx,
                        lambda j: F.struct(
                            i.alias("i"),
                            j.alias("j"),
                            F.element_at("features", i + 1).alias("a"),
                            F.element_at("features", j + 1).alias("b"),
                        ),
                    ),
                )
            )
        ).alias("p")
    )
    # Unordered pairs are computed once, so r(i, j) and r(j, i) are the same number.
    lo = F.least("p.i", "p.j")
    hi = F.greatest("p.i", "p.j")
    a = F.when(F.col("p.i") <= F.col("p.j"), F.col("p.a")).otherwise(F.col("p.b"))
    b = F.when(F.col("p.i") <= F.col("p.j"), F.col("p.b")).otherwise(F.col("p.a"))
    stats = (
        pairs.where(F.col("p.i") <= F.col("p.j"))
        .select(lo.alias("lo"), hi.alias("hi"), a.alias("a"), b.alias("b"))
        .groupBy("lo", "hi")
        .agg(pearson(F.col("a"), F.col("b")).alias("r"))
        .withColumn("r", F.when((F.col("lo") == F.col("hi")) & F.col("r").isNotNull(), F.lit(1.0)).otherwise(F.col("r")))
    )
    both = stats.select(F.col("lo").alias("i"), F.col("hi").alias("j"), "r").unionByName(
        stats.where("lo <> hi").select(F.col("hi").alias("i"), F.col("lo").alias("j"), "r")
    )
    return both.select(F.col("i").cast("int"), F.col("j").cast("int"), "r")


def binarize(col: str, threshold: float = 0.5):
    """1.0 where an element is strictly above the threshold, else 0.0."""
    return F.transform(F.col(col), lambda x: F.when(x > threshold, F.lit(1.0)).otherwise(F.lit(0.0)))


def dct(col: str, width: int):
    """Orthonormal DCT-II of a fixed-width array column."""
    ks = F.sequence(F.lit(0), F.lit(width - 1))
    xs = F.col(col)

    def coefficient(k):
        scale = F.when(k == 0, F.lit(math.sqrt(1.0 / width))).otherwise(F.lit(math.sqrt(2.0 / width)))
        total = F.aggregate(
            ks,
            F.lit(0.0),
            lambda acc, n: acc + F.element_at(xs, n + 1) * F.cos(F.lit(math.pi / width) * (n + 0.5) * k),
        )
        return scale * total

    return F.transform(ks, coefficient)


def slice_features(col: str, indices: list[int], names: list[str], feature_names: list[str]):
    """Selected elements: first by 0-based index, then by name; the two may not overlap."""
    by_name = [feature_names.index(n) for n in names]
    overlap = set(indices) & set(by_name)
    if overlap:
        raise ValueError(f"features chosen both by index and by name: {sorted(overlap)}")
    return F.array(*[F.element_at(F.col(col), i + 1) for i in list(indices) + by_name])
