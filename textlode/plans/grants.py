"""Jobs over delivered grant files: decoding, the current corpus, lines and sections.

Every job takes `(spark, root)`, where `root` is the folder holding the input tables, and
returns a DataFrame. Jobs that must leave files behind write them under a fresh folder in
the shared work folder and return what they stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlode.functions import text as tx
from textlode.operators import sections
from textlode.plans.reports import output_dir, report, write_and_read
from textlode.session import table
from textlode.sources import grant_files as gf


def _files(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "grant_files")


def ingest_grant_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decode every distinct delivery; write decoded rows and quarantine failures."""
    folder = output_dir(spark, "ingest_grant_files", out_dir)
    counts = gf.write_ingested(_files(spark, root), folder)
    report(spark, folder, "status_counts", counts)
    return spark.read.parquet(os.path.join(folder, "decoded"))


def corpus_upsert(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merge all deliveries into the path-keyed corpus table and return the current rows."""
    from textlode.plans.corpus_table import merge_into_corpus, read_corpus

    folder = output_dir(spark, "corpus_upsert", table_dir)
    merge_into_corpus(_files(spark, root), folder)
    return read_corpus(spark, folder).select(*gf.CORPUS_COLUMNS)


def collapse_blank_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current readable texts with runs of blank lines collapsed."""
    return gf.collapsed_corpus(_files(spark, root))


def extract_section(spark: SparkSession, root: str) -> DataFrame:
    """Background section between its start and end headings, with a status."""
    return sections.extract_section(gf.collapsed_corpus(_files(spark, root)))


def extract_titled_section(spark: SparkSession, root: str) -> DataFrame:
    """Project title and background section."""
    return sections.extract_titled_section(gf.collapsed_corpus(_files(spark, root)))


def filter_blank_documents(spark: SparkSession, root: str) -> DataFrame:
    """Blank-title and blank-section flags; keep rows with both present."""
    titled = sections.extract_titled_section(gf.collapsed_corpus(_files(spark, root)))
    return sections.filter_blank_documents(titled, "any")


def extract_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Every phone-and-mail line with its groups."""
    return sections.extract_contacts(gf.current_ok(_files(spark, root)))


def extract_latin_words(spark: SparkSession, root: str) -> DataFrame:
    """Every Latin-letter word with its position."""
    return sections.extract_latin_words(gf.current_ok(_files(spark, root)))


def file_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of each current readable text."""
    return gf.file_lines(_files(spark, root))


# Literal strings counted over corpus lines.
NEEDLES = ["邮箱", "补充", "a"]


def count_containing(spark: SparkSession, root: str) -> DataFrame:
    """Lines containing each needle."""
    return sections.count_containing(gf.file_lines(_files(spark, root)), NEEDLES)


def transcode_corpus(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Re-encode current text and HTML files as UTF-8 rows; report skipped paths."""
    folder = output_dir(spark, "transcode_corpus", out_dir)
    skipped = gf.write_transcoded(_files(spark, root), folder)
    report(spark, folder, "skipped", {"skipped_paths": skipped})
    return spark.read.parquet(os.path.join(folder, "files"))


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per institution: exact document count and approximate length percentiles."""
    cur = gf.current_ok(_files(spark, root)).select("org_id", F.char_length("text").alias("n_chars"))
    q = F.percentile_approx("n_chars", [0.5, 0.9, 0.99], 10000)
    agg = cur.groupBy("org_id").agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q"))
    return agg.select(
        "org_id",
        "n_docs",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def to_half_width(spark: SparkSession, root: str) -> DataFrame:
    """Sentence pairs with full-width forms mapped to half width."""
    pairs = table(spark, root, "sentence_pairs")
    return pairs.select("pair_id", tx.to_half_width(F.col("left_text")).alias("left_text"), tx.to_half_width(F.col("right_text")).alias("right_text"))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Sentence pairs normalised as the segmenter's cleaner does."""
    pairs = table(spark, root, "sentence_pairs")
    return pairs.select("pair_id", tx.normalize_text(F.col("left_text")).alias("left_text"), tx.normalize_text(F.col("right_text")).alias("right_text"))


def keep_chinese(spark: SparkSession, root: str) -> DataFrame:
    """Per pair and side: whether it has Chinese, and its reduced text."""
    pairs = table(spark, root, "sentence_pairs")
    sides = F.explode(
        F.array(
            F.struct(F.lit("left").alias("side"), F.col("left_text").alias("raw")),
            F.struct(F.lit("right").alias("side"), F.col("right_text").alias("raw")),
        )
    )
    long = pairs.select("pair_id", sides.alias("s")).select("pair_id", "s.side", "s.raw")
    return long.select("pair_id", "side", tx.has_chinese(F.col("raw")).alias("has_chinese"), tx.keep_chinese(F.col("raw")).alias("text"))


def trim_text(spark: SparkSession, root: str) -> DataFrame:
    """Word pairs trimmed of white space, BOM, no-break and ideographic spaces."""
    pairs = table(spark, root, "word_pairs")
    return pairs.select("pair_id", tx.trim_text(F.col("word1")).alias("word1"), tx.trim_text(F.col("word2")).alias("word2"))


__all__ = ["write_and_read"]
