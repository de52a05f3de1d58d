"""Model jobs on labelled points: Naive Bayes, trees, k-means, regressions, SVD and PCA.

Estimators from `pyspark.ml` are used where their objective is the one wanted. The
regressions and decompositions work from sufficient statistics instead: one distributed
pass sums X'X, X'y and the column sums (d^2 numbers for d features), and the tiny d x d
problem is solved exactly on the driver. That is the same plan Spark's normal-equation
solver uses, without its internal label scaling, so the penalties mean what they say.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes, NaiveBayesModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.mllib.linalg import Vectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_vector(rows: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    """Add a dense ML vector built from an `array<double>` column."""
    return rows.withColumn(out, array_to_vector(F.col(features)))


# -- Naive Bayes -------------------------------------------------------------------------
class LabelledNaiveBayes:
    """`pyspark.ml` multinomial Naive Bayes that predicts class labels, not internal indices.

    Training labels are numbered in ascending numeric order, so an exact score tie goes
    to the smaller label, and the label list is saved next to the model.
    """

    def __init__(self, model: NaiveBayesModel, labels: list[float]):
        self.model = model
        self.labels = labels

    @classmethod
    def fit(cls, train: DataFrame, smoothing: float = 1.0) -> "LabelledNaiveBayes":
        labels = sorted(r[0] for r in train.select("label").distinct().collect())
        index = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")) - 1
        data = with_vector(train).withColumn("label_idx", index.cast("double"))
        nb = NaiveBayes(featuresCol="vec", labelCol="label_idx", smoothing=smoothing, modelType="multinomial")
        return cls(nb.fit(data), labels)

    def predict(self, rows: DataFrame) -> DataFrame:
        out = self.model.transform(with_vector(rows))
        labels = F.array(*[F.lit(x) for x in self.labels])
        return out.withColumn("prediction", F.element_at(labels, F.col("prediction").cast("int") + 1)).drop(
            "vec", "rawPrediction", "probability"
        )

    def save(self, folder: str) -> None:
        self.model.write().save(os.path.join(folder, "model"))
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(x,) for x in self.labels], "label double").coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(folder, "labels")
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LabelledNaiveBayes":
        model = NaiveBayesModel.load(os.path.join(folder, "model"))
        labels = sorted(r[0] for r in spark.read.parquet(os.path.join(folder, "labels")).collect())
        return cls(model, labels)


def mod_split(rows: DataFrame, key: str = "sample_id", train_below: int = 6):
    """Fixed split on the last digit of an id: below `train_below` trains, the rest tests."""
    digit = F.pmod(F.col(key), F.lit(10))
    return rows.where(digit < train_below), rows.where(digit >= train_below)


def accuracy_table(predictions: DataFrame) -> DataFrame:
    """`(n, accuracy, error_rate)` of label against prediction."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")
    ).withColumn("error_rate", F.lit(1.0) - F.col("accuracy"))


# -- k-means -----------------------------------------------------------------------------
def kmeans(rows: DataFrame, k: int, max_iter: int = 20, seed: int = 1, features: str = "features"):
    """Fit `pyspark.ml` k-means (k-means|| initialisation); return (model, assignments).

    Assignments carry `cluster` and `sq_distance`, the squared distance to that centre.
    """
    data = with_vector(rows, features)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vec", predictionCol="cluster").fit(data)
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    out = model.transform(data).drop("vec")
    centre = F.element_at(centres, F.col("cluster") + 1)
    sq = F.aggregate(
        F.zip_with(F.col(features), centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
    )
    return model, out.withColumn("cluster", F.col("cluster").cast("int")).withColumn("sq_distance", sq)


def save_centres(model, folder: str) -> None:
    """Write cluster centres as `(cluster, centre)` rows."""
    spark = SparkSession.getActiveSession()
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    spark.createDataFrame(rows, "cluster int, centre array<double>").write.mode("errorifexists").parquet(folder)


# -- trees -------------------------------------------------------------------------------
def decision_tree(train: DataFrame, max_depth: int = 5, max_bins: int = 32, seed: int = 1):
    """Gini classification tree on labels 0/1; returns (model, predictions on the training rows)."""
    data = with_vector(train)
    tree = DecisionTreeClassifier(
        featuresCol="vec", labelCol="label", impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    model = tree.fit(data)
    return model, model.transform(data).drop("vec", "rawPrediction", "probability")


def random_forest(
    rows: DataFrame, trees: int = 3, max_depth: int = 4, max_bins: int = 32, train_share: float = 0.7, seed: int = 1
):
    """Regression forest (variance impurity, automatic feature subsets); returns (model, test predictions)."""
    split = rows.withColumn("_r", F.rand(seed))
    train = with_vector(split.where(F.col("_r") < train_share).drop("_r"))
    test = with_vector(split.where(F.col("_r") >= train_share).drop("_r"))
    forest = RandomForestRegressor(
        featuresCol="vec",
        labelCol="label",
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="auto",
        impurity="variance",
        seed=seed,
    )
    model = forest.fit(train)
    return model, model.transform(test).drop("vec")


# -- least squares from sufficient statistics --------------------------------------------
def moments(rows: DataFrame, width: int, label: str | None = "label", features: str = "features") -> dict:
    """One pass: n, column sums, X'X and (with a label) X'y and y'y."""
    x = [F.element_at(F.col(features), i + 1) for i in range(width)]
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.sum(x[i]).alias(f"s{i}") for i in range(width)]
    exprs += [F.sum(x[i] * x[j]).alias(f"g{i}_{j}") for i in range(width) for j in range(i, width)]
    if label:
        y = F.col(label)
        exprs += [F.sum(x[i] * y).alias(f"b{i}") for i in range(width)]
        exprs += [F.sum(y * y).alias("yy"), F.sum(y).alias("sy")]
    row = rows.agg(*exprs).first()
    n = row["n"]
    gram = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            gram[i, j] = gram[j, i] = row[f"g{i}_{j}"] or 0.0
    out = {"n": n, "gram": gram, "sums": np.array([row[f"s{i}"] or 0.0 for i in range(width)])}
    if label:
        out["xty"] = np.array([row[f"b{i}"] or 0.0 for i in range(width)])
        out["yy"] = row["yy"] or 0.0
    return out


def solve_regression(m: dict, l2: float = 0.0, l1: float = 0.0, tol: float = 1e-14, max_sweeps: int = 100000):
    """Minimise (1/2n)|y - Xw|^2 + (l2/2)|w|^2 + l1|w|_1 exactly; returns (w, training mse)."""
    n = m["n"]
    a = m["gram"] / n
    b = m["xty"] / n
    d = len(b)
    if l1 == 0.0:
        w = np.linalg.lstsq(a + l2 * np.eye(d), b, rcond=None)[0]
    else:
        # Cyclic coordinate descent on the convex quadratic-plus-L1 objective.
        w = np.zeros(d)
        for _ in range(max_sweeps):
            delta = 0.0
            for j in range(d):
                if a[j, j] + l2 == 0:
                    continue
                rho = b[j] - a[j] @ w + a[j, j] * w[j]
                new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (a[j, j] + l2)
                delta = max(delta, abs(new - w[j]))
                w[j] = new
            if delta < tol:
                break
    mse = (m["yy"] - 2 * w @ m["xty"] + w @ m["gram"] @ w) / n
    return w, float(mse)


def regression_table(spark: SparkSession, w, mse: float, zero_below: float = 0.0) -> DataFrame:
    """`(feature, weight, train_mse)` rows."""
    rows = [(i, 0.0 if abs(float(v)) <= zero_below else float(v), mse) for i, v in enumerate(w)]
    return spark.createDataFrame(rows, "feature int, weight double, train_mse double")


def train_mse(rows: DataFrame, w) -> float:
    """Mean squared training error of weights `w`, computed on the executors."""
    pred = F.aggregate(
        F.zip_with(F.col("features"), F.array(*[F.lit(float(v)) for v in w]), lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    return rows.agg(F.avg(F.pow(F.col("label") - pred, 2))).first()[0]


# -- decompositions ----------------------------------------------------------------------
def _signed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its entry of largest magnitude is positive."""
    out = vectors.copy()
    for k in range(out.shape[1]):
        j = int(np.argmax(np.abs(out[:, k])))
        if out[j, k] < 0:
            out[:, k] = -out[:, k]
    return out


def svd(rows: DataFrame, width: int, k: int = 3, rcond: float = 1e-9):
    """Top-k singular values and right vectors of the row matrix.

    They are those of the small R of its QR decomposition, which resolves values that the Gram
    matrix would lose to rounding.
    """
    matrix = RowMatrix(rows.select("features").rdd.map(lambda row: Vectors.dense(row[0])))
    _, sing, right = np.linalg.svd(matrix.tallSkinnyQR(computeQ=False).R.toArray())
    vecs = right.T
    keep = [i for i in range(min(k, width)) if sing[0] > 0 and sing[i] >= rcond * sing[0]]
    return sing[keep], _signed(vecs[:, keep])


def pca(rows: DataFrame, width: int, k: int = 3):
    """Top-k principal components (sample covariance) and their explained variance shares."""
    m = moments(rows, width, label=None)
    n = m["n"]
    mean = m["sums"] / n
    cov = (m["gram"] - n * np.outer(mean, mean)) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    comps = _signed(vecs[:, order][:, :k])
    share = vals[:k] / vals.sum() if vals.sum() > 0 else np.zeros(k)
    return comps, share


def project(col: str, basis: np.ndarray):
    """Row times each basis column, as an array column."""
    cols = []
    for c in range(basis.shape[1]):
        coeffs = F.array(*[F.lit(float(v)) for v in basis[:, c]])
        cols.append(
            F.aggregate(F.zip_with(F.col(col), coeffs, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        )
    return F.array(*cols)
