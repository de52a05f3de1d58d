"""Jobs over the numeric sample sets: validation, statistics, transforms and models."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlode.operators import models, stats
from textlode.plans.reports import output_dir, report, write_and_read
from textlode.session import table
from textlode.sources import samples as sv
from textlode.sources.files import read_named_vectors, write_named_vectors


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "samples")


def _ok(spark: SparkSession, root: str, set_name: str) -> DataFrame:
    return sv.ok_set(_samples(spark, root), set_name)


def read_sample_vectors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every sample with its status; rows that are not ok are quarantined."""
    folder = output_dir(spark, "read_sample_vectors", out_dir)
    parsed = sv.read_sample_vectors(_samples(spark, root))
    sv.write_quarantine(parsed, folder)
    return parsed.drop("name")


def libsvm_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the tree set as LIBSVM text and read it back with 10 features."""
    folder = output_dir(spark, "libsvm_points", out_dir)
    path = os.path.join(folder, "libsvm")
    sv.write_libsvm(_ok(spark, root, "tree"), path)
    return sv.read_libsvm(spark, path, 10)


def named_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the named points as `name,f<TAB>f<TAB>f` text and read them back with their names.

    A name with a line break can't be written as one line; such rows are left out and counted.
    """
    folder = output_dir(spark, "named_points", out_dir)
    points = _ok(spark, root, "points").select("name", "features")
    broken = F.coalesce(F.col("name").rlike("[\r\n]"), F.lit(False))
    report(spark, folder, "left_out", {"rows": points.where(broken).count()})
    path = os.path.join(folder, "points")
    write_named_vectors(points.where(~broken), path)
    return read_named_vectors(spark, path)


def column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per set and feature: count, mean, sample variance, min, max, non-zeros."""
    ok = sv.read_sample_vectors(_samples(spark, root)).where("status = 'ok'")
    return stats.column_stats(ok)


def pearson_label_feature(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the label with each feature of the labelled sets."""
    ok = sv.read_sample_vectors(_samples(spark, root)).where("status = 'ok'").where(
        F.col("set_name").isin("linear", "tree", "bayes")
    )
    return stats.pearson_label_feature(ok)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every feature pair of the regression set."""
    return stats.correlation_matrix(_ok(spark, root, "linear"), 8)


def binarize_features(spark: SparkSession, root: str) -> DataFrame:
    """0/1 features of the matrix set, threshold 0.5."""
    return _ok(spark, root, "matrix").select("sample_id", stats.binarize("features", 0.5).alias("features"))


def dct_features(spark: SparkSession, root: str) -> DataFrame:
    """Orthonormal DCT-II of each regression vector."""
    return _ok(spark, root, "linear").select("sample_id", stats.dct("features", 8).alias("dct"))


def slice_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature 1 by position and feature 'f3' by name, in that order."""
    names = [f"f{i + 1}" for i in range(8)]
    return _ok(spark, root, "linear").select(
        "sample_id", stats.slice_features("features", [1], ["f3"], names).alias("sliced")
    )


def _bayes(spark: SparkSession, root: str):
    train, test = models.mod_split(_ok(spark, root, "bayes"))
    return models.LabelledNaiveBayes.fit(train, 1.0), test


def naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial Naive Bayes on the count set: 60% by id trains, the rest is scored."""
    model, test = _bayes(spark, root)
    return model.predict(test).select("sample_id", "label", "prediction")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and error rate of the Naive Bayes test predictions."""
    return models.accuracy_table(naive_bayes(spark, root))


def save_load_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save the Naive Bayes model, load it in a new session, and predict the test rows with the loaded copy."""
    folder = output_dir(spark, "save_load_model", out_dir)
    model, test = _bayes(spark, root)
    model.save(folder)
    loaded = models.LabelledNaiveBayes.load(spark.newSession(), folder)
    return loaded.predict(test).select("sample_id", "label", "prediction")


def kmeans_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """k-means (k = 3) on the named points; centres saved and cost reported."""
    folder = output_dir(spark, "kmeans_points", out_dir)
    model, assigned = models.kmeans(_ok(spark, root, "points"), 3, 20, seed=1)
    models.save_centres(model, os.path.join(folder, "centres"))
    out = write_and_read(assigned.select("sample_id", "name", "cluster", "sq_distance"), folder, "assignments")
    report(spark, folder, "cost", {"cost": out.agg(F.sum("sq_distance")).first()[0]})
    return out


def decision_tree(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Gini tree of depth 5 on the tree set; training error reported."""
    folder = output_dir(spark, "decision_tree", out_dir)
    _, pred = models.decision_tree(_ok(spark, root, "tree"), 5, 32)
    out = write_and_read(pred.select("sample_id", "label", "prediction"), folder, "predictions")
    err = out.agg(F.avg((F.col("label") != F.col("prediction")).cast("double"))).first()[0]
    report(spark, folder, "training_error", {"training_error": err})
    return out


def random_forest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Regression forest of three trees (depth 4); test MSE reported and the trees dumped as text."""
    folder = output_dir(spark, "random_forest", out_dir)
    model, pred = models.random_forest(_ok(spark, root, "tree"), 3, 4, 32, 0.7, seed=1)
    spark.createDataFrame([(model.toDebugString,)], "value string").coalesce(1).write.mode("errorifexists").text(
        os.path.join(folder, "trees")
    )
    out = write_and_read(pred.select("sample_id", "label", "prediction"), folder, "predictions")
    mse = out.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]
    report(spark, folder, "test_mse", {"test_mse": mse})
    return out


def _regression(spark: SparkSession, root: str, l2: float, l1: float, zero_below: float = 0.0) -> DataFrame:
    rows = _ok(spark, root, "linear")
    m = models.moments(rows, 8)
    w, _ = models.solve_regression(m, l2=l2, l1=l1)
    if zero_below:
        w = [0.0 if abs(v) <= zero_below else float(v) for v in w]
    mse = models.train_mse(rows, w)
    return models.regression_table(spark, w, mse)


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares weights without intercept, and the training MSE."""
    return _regression(spark, root, 0.0, 0.0)


def ridge_regression(spark: SparkSession, root: str) -> DataFrame:
    """Ridge weights (penalty 0.01/2 |w|^2) without intercept, and the training MSE."""
    return _regression(spark, root, 0.01, 0.0)


def lasso_regression(spark: SparkSession, root: str) -> DataFrame:
    """Lasso weights (penalty 0.01 |w|_1) without intercept, and the training MSE."""
    return _regression(spark, root, 0.0, 0.01, zero_below=1e-6)


def svd_components(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Top three singular values and right vectors of the matrix set; U is written per sample."""
    folder = output_dir(spark, "svd_components", out_dir)
    rows = _ok(spark, root, "matrix")
    sing, v = models.svd(rows, 5, 3)
    u_basis = v / sing if len(sing) else v
    rows.select("sample_id", models.project("features", u_basis).alias("u")).write.mode("errorifexists").parquet(
        os.path.join(folder, "u")
    )
    out = [(i + 1, float(s), [float(x) for x in v[:, i]]) for i, s in enumerate(sing)]
    return spark.createDataFrame(out, "component int, singular_value double, v array<double>")


def pca_projection(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Top three principal components; each raw row projected; explained variance reported."""
    folder = output_dir(spark, "pca_projection", out_dir)
    rows = _ok(spark, root, "matrix")
    comps, share = models.pca(rows, 5, 3)
    report(spark, folder, "explained_variance", {"explained_variance": [float(x) for x in share]})
    return rows.select("sample_id", models.project("features", comps).alias("projection"))


__all__ = ["write_and_read"]


# Reference SQL (DuckDB dialect, tables registered under their names) stating what some of
# the jobs above return; the test suite compares the jobs with it.
OK_SAMPLES_SQL = """
SELECT * FROM samples
WHERE features IS NOT NULL
  AND len(features) = CASE set_name WHEN 'linear' THEN 8 WHEN 'tree' THEN 10 WHEN 'bayes' THEN 3
                                    WHEN 'points' THEN 3 WHEN 'matrix' THEN 5 END
  AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
  AND NOT (set_name IN ('linear', 'tree', 'bayes') AND label IS NULL)
"""

COLUMN_STATS_SQL = f"""
WITH ok AS ({OK_SAMPLES_SQL}),
long AS (SELECT set_name, unnest(features) AS x, unnest(range(len(features))) AS feature FROM ok)
SELECT set_name, CAST(feature AS INTEGER) AS feature, count(*) AS n, avg(x) AS mean, var_samp(x) AS variance,
       min(x) AS min, max(x) AS max, count(*) FILTER (WHERE x <> 0) AS nonzero
FROM long GROUP BY ALL
"""

BINARIZE_FEATURES_SQL = f"""
WITH ok AS ({OK_SAMPLES_SQL})
SELECT sample_id, list_transform(features, lambda x: CASE WHEN x > 0.5 THEN 1.0 ELSE 0.0 END) AS features
FROM ok WHERE set_name = 'matrix'
"""

SLICE_FEATURES_SQL = f"""
WITH ok AS ({OK_SAMPLES_SQL})
SELECT sample_id, [features[2], features[3]] AS sliced FROM ok WHERE set_name = 'linear'
"""

READ_SAMPLE_VECTORS_SQL = """
SELECT sample_id, set_name, label, features,
       CASE WHEN features IS NULL
              OR len(features) <> CASE set_name WHEN 'linear' THEN 8 WHEN 'tree' THEN 10 WHEN 'bayes' THEN 3
                                                WHEN 'points' THEN 3 WHEN 'matrix' THEN 5 END
              OR len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'bad_vector'
            WHEN set_name IN ('linear', 'tree', 'bayes') AND label IS NULL THEN 'no_label'
            ELSE 'ok' END AS status
FROM samples
"""

PEARSON_LABEL_FEATURE_SQL = f"""
WITH ok AS ({OK_SAMPLES_SQL}),
long AS (SELECT set_name, label, unnest(features) AS x, unnest(range(len(features))) AS feature
         FROM ok WHERE set_name IN ('linear', 'tree', 'bayes'))
SELECT set_name, CAST(feature AS INTEGER) AS feature,
       covar_samp(x, label) / nullif(stddev_samp(x) * stddev_samp(label), 0) AS r
FROM long GROUP BY ALL
"""
