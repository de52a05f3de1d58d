"""Session helpers: table loading, the shared work folder, and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have before we refuse to broadcast it.
DEFAULT_BROADCAST_ROWS = 2_000_000


def build_session(master: str = "local[*]", app_name: str = "textlode", **conf) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table `name` that lives under the folder `root`."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stream_source(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from `spark.checkpoint.dir` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder, which is also
    registered as its checkpoint folder.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        found = jdir.get() if jdir.isDefined() else None
    if not found:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        found = tempfile.mkdtemp(prefix="textlode-")
        spark.sparkContext.setCheckpointDir(found)
    ensure_checkpoint_dir(spark, found)
    return found


def ensure_checkpoint_dir(spark: SparkSession, folder: str | None = None) -> None:
    """Register a checkpoint folder so that iterative jobs can cut their lineage."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(folder or shared_dir(spark))


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of the job `name`."""
    return os.path.join(shared_dir(spark).rstrip("/"), "jobs", f"{name}-{uuid.uuid4().hex[:12]}")


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast `df` when it has at most `max_rows` rows (DEFAULT_BROADCAST_ROWS); otherwise leave the join to a shuffle."""
    return F.broadcast(df) if df.count() <= (DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows) else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small lookup table to the driver after checking its size."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is too large to collect")
    return rows
