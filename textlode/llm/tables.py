"""Helpers the training-data operators share: stored intermediate tables and word expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlode.session import job_dir

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    This cuts the lineage in a way that survives lost executors, and gives the optimizer the
    table's true size, so that it broadcasts small results and shuffles large ones by itself.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null. One linear pass, no array of words."""
    marks = F.regexp_replace(F.ltrim(text, F.lit(SPACES)), r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def sampled(df: DataFrame, rows: int, seed: int = 11) -> DataFrame:
    """About `rows` rows of `df`, or all if it has fewer; taken where they lie, without a shuffle."""
    return df.sample(min(1.0, rows / max(df.count(), 1)), seed=seed)
