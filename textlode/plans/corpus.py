"""The shared front end: delivered files to one cleaned, sectioned, segmented row per path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.functions.text import collapse_blank_lines, section_bounds, title_of
from textlode.operators.sections import BACKGROUND_END, BACKGROUND_START, TITLE_PATTERN, extract_titled_section
from textlode.operators.segmentation import Segmenter
from textlode.sources.dictionary import read_dictionary
from textlode.sources.grant_files import current_versions

PREPARED_COLUMNS = ["path", "org_id", "received_at", "status", "title", "title_tokens", "tokens"]


def segmenter_for(dict_entries: DataFrame) -> Segmenter:
    """Read the configured word lists once and build the segmenter for a run."""
    return Segmenter.from_dictionary(read_dictionary(dict_entries))


def titled_sections(grant_files: DataFrame) -> DataFrame:
    """Titles and background sections of the current readable versions (blank lines collapsed)."""
    cur = current_versions(grant_files).where(F.col("status") == "ok")
    docs = cur.select("path", collapse_blank_lines(F.col("text")).alias("text"))
    return extract_titled_section(docs)


def current_sections(grant_files: DataFrame) -> DataFrame:
    """`(path, section)` of the current versions that are readable and have a background section."""
    return titled_sections(grant_files).where(F.col("status") == "ok").select("path", "section")


def prepare_corpus(grant_files: DataFrame, segmenter: Segmenter) -> DataFrame:
    """One row per path: current version, status, title and segmented title and section.

    `status` is the decode status when that is not ok, else the section status; title and
    tokens are filled only for ok rows. Each stage is its own projection, so the cleaned
    text is computed once and then referenced, not re-derived inside later expressions.
    """
    cur = current_versions(grant_files).select(
        "path", "org_id", "received_at", "status", collapse_blank_lines(F.col("text")).alias("text")
    )
    section, section_status = section_bounds(F.col("text"), BACKGROUND_START, BACKGROUND_END)
    cut = cur.select(
        "path",
        "org_id",
        "received_at",
        F.when(F.col("status") == "ok", section_status).otherwise(F.col("status")).alias("status"),
        title_of(F.col("text"), TITLE_PATTERN).alias("title"),
        section.alias("section"),
    )
    ok = F.col("status") == "ok"
    cut = cut.withColumn("words", segmenter.segment_each(F.when(ok, F.col("title")), F.when(ok, F.col("section"))))
    return cut.select(
        "path",
        "org_id",
        "received_at",
        "status",
        F.when(ok, F.col("title")).alias("title"),
        F.when(ok, segmenter.drop_stop_words(F.col("words")[0])).alias("title_tokens"),
        F.when(ok, segmenter.drop_stop_words(F.col("words")[1])).alias("tokens"),
    )


def write_prepared(prepared: DataFrame, out_dir: str) -> dict:
    """Write the prepared corpus table and return row counts per status."""
    path = os.path.join(out_dir, "prepared")
    prepared.write.mode("errorifexists").parquet(path)
    stored = prepared.sparkSession.read.parquet(path)
    return {r["status"]: r["n"] for r in stored.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}


# -- jobs over the prepared corpus ---------------------------------------------------------
def _inputs(spark, root: str):
    from textlode.session import table

    return table(spark, root, "grant_files"), table(spark, root, "dict_entries")


def prepared_ok(spark, root: str) -> DataFrame:
    """Prepared rows with status ok: `(path, org_id, received_at, title, title_tokens, tokens)`.

    Decoding and segmentation are the expensive part of every corpus job and most jobs read
    the result more than once, so it is materialised with a reliable checkpoint in the
    shared folder: computed once per job, and not recomputed when an executor is lost.
    """
    from textlode.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    files, words = _inputs(spark, root)
    return prepare_corpus(files, segmenter_for(words)).where(F.col("status") == "ok").drop("status").checkpoint()


def prepare_corpus_job(spark, root: str, out_dir: str | None = None) -> DataFrame:
    """Prepare the corpus once per run, write it as a table, and report counts per status."""
    from textlode.plans.reports import output_dir, report

    folder = output_dir(spark, "prepare_corpus", out_dir)
    files, words = _inputs(spark, root)
    counts = write_prepared(prepare_corpus(files, segmenter_for(words)), folder)
    report(spark, folder, "status_counts", counts)
    return spark.read.parquet(os.path.join(folder, "prepared"))


def segment_corpus(spark, root: str) -> DataFrame:
    """Longest-match tokens of each ok document's title and background section."""
    return prepared_ok(spark, root).select("path", "title_tokens", "tokens")


def segment_corpus_fine(spark, root: str) -> DataFrame:
    """Every dictionary occurrence in each ok document's background section."""
    files, words = _inputs(spark, root)
    seg = segmenter_for(words)
    ok = titled_sections(files).where(F.col("status") == "ok")
    return ok.select("path", seg.cut_fine(seg.clean(F.col("section"))).alias("tokens"))
