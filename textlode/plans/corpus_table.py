"""The path-keyed corpus table: an append-only log of per-path versions, merged on read.

A merge reduces its batch to one current delivery per path (decoded once) and appends that
to the table's log as one segment; it never rewrites what is stored, so its cost follows
the batch, not the table. Reading resolves each path with the same order-free rule as the
batch job (latest arrival, then greatest bytes; arrival sets unioned). Appending a batch
twice, or batches in any order, therefore gives the same current table. A stream passes its
batch id, so a replayed batch rewrites its own segment instead of adding another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlode.sources.grant_files import decode_rows, pick_current

_RAW = ["received_at", "content", "modified_at", "org_id", "file_name", "fmt"]
_DECODED = ["format", "encoding", "status", "text", "page"]


def _log_path(folder: str) -> str:
    return os.path.join(folder, "corpus_log")


def merge_into_corpus(batch: DataFrame, folder: str, batch_id: int | str | None = None) -> None:
    """Append the current versions of raw deliveries `batch` to the corpus table under `folder`."""
    segment = f"segment={batch_id if batch_id is not None else uuid.uuid4().hex}"
    rows = decode_rows(pick_current(batch)).drop("versions")
    rows.write.mode("overwrite").parquet(os.path.join(_log_path(folder), segment))


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of a corpus table: one per path, with `versions` (distinct arrival times)."""
    log = spark.read.parquet(_log_path(folder))
    best = F.max(F.struct(*_RAW, *_DECODED)).alias("best")
    merged = log.groupBy("path").agg(best, F.array_distinct(F.flatten(F.collect_list("arrivals"))).alias("arrivals"))
    return merged.select(
        "path",
        *[F.col(f"best.{c}").alias(c) for c in _RAW + _DECODED],
        "arrivals",
        F.size("arrivals").cast("long").alias("versions"),
    )
