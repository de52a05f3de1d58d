"""Numeric sample points per data set, and LIBSVM text exchange."""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Expected vector length of each data set.
EXPECTED_LENGTH = {"linear": 8, "tree": 10, "bayes": 3, "points": 3, "matrix": 5}
# Data sets whose rows need a label.
LABELLED = ["linear", "tree", "bayes"]


def read_sample_vectors(samples: DataFrame) -> DataFrame:
    """`(sample_id, set_name, label, features, status)` with status 'ok', 'bad_vector' or 'no_label'."""
    expected = F.create_map(*[F.lit(x) for kv in EXPECTED_LENGTH.items() for x in kv])[F.col("set_name")]
    feats = F.col("features")
    good_vector = (
        feats.isNotNull()
        & (F.size(feats) == expected)
        & F.forall(feats, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    )
    needs_label = F.col("set_name").isin(*LABELLED)
    status = (
        F.when(~F.coalesce(good_vector, F.lit(False)), F.lit("bad_vector"))
        .when(needs_label & F.col("label").isNull(), F.lit("no_label"))
        .otherwise(F.lit("ok"))
    )
    return samples.select("sample_id", "set_name", "label", "features", status.alias("status"), "name")


def ok_set(samples: DataFrame, set_name: str) -> DataFrame:
    """The ok rows of one data set."""
    return read_sample_vectors(samples).where((F.col("status") == "ok") & (F.col("set_name") == set_name))


def write_quarantine(parsed: DataFrame, out_dir: str) -> None:
    """Rows whose status is not ok, for inspection."""
    parsed.where("status <> 'ok'").write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))


def to_libsvm_lines(rows: DataFrame) -> DataFrame:
    """`value` lines: label, then `index:value` for non-zero features, 1-based and ascending."""
    pairs = F.filter(
        F.transform(F.col("features"), lambda x, i: F.struct((i + 1).alias("i"), x.alias("x"))),
        lambda p: p["x"] != 0,
    )
    cells = F.transform(pairs, lambda p: F.concat(p["i"].cast("string"), F.lit(":"), p["x"].cast("string")))
    return rows.select(F.concat_ws(" ", F.col("label").cast("string"), F.array_join(cells, " ")).alias("value"))


def write_libsvm(rows: DataFrame, folder: str) -> None:
    """Write labelled points as LIBSVM text files."""
    to_libsvm_lines(rows).write.mode("errorifexists").text(folder)


def read_libsvm(spark: SparkSession, folder: str, num_features: int) -> DataFrame:
    """`(label, indices, values)` of the non-zero features read back from LIBSVM text."""
    df = spark.read.format("libsvm").option("numFeatures", num_features).load(folder)
    dense = vector_to_array(F.col("features"))
    idx = F.filter(F.sequence(F.lit(0), F.lit(num_features - 1)), lambda i: F.element_at(dense, i + 1) != 0)
    return df.select(
        "label",
        idx.cast("array<int>").alias("indices"),
        F.transform(idx, lambda i: F.element_at(dense, i + 1)).alias("values"),
    )
