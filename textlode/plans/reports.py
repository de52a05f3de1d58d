"""Small helpers for job outputs: where to write, and how to report run figures."""

from __future__ import annotations

import json
import logging
import os

from pyspark.sql import DataFrame, SparkSession

from textlode.session import job_dir

log = logging.getLogger("textlode")


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """`out_dir` when given, else a fresh folder for this run under the shared folder."""
    return out_dir or job_dir(spark, name)


def report(spark: SparkSession, folder: str, name: str, figures: dict) -> dict:
    """Log run figures and keep them as a one-line JSON table next to the job's output."""
    log.info("%s: %s", name, figures)
    spark.createDataFrame([(json.dumps(figures, default=str),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(os.path.join(folder, f"_report_{name}"))
    return figures


def write_and_read(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` as Parquet under `folder/name` and return the stored table."""
    path = os.path.join(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
