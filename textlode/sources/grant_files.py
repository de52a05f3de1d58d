"""Delivered grant files: decoding, the current-version corpus, and line and file views.

Raw deliveries arrive as `(path, file_name, org_id, fmt, content, modified_at, received_at)`.
Decoding is the one step that needs Python (strict UTF-8 / GBK decoding and reading Word
archives); it runs as an Arrow-batched function. Everything else is DataFrame work.
"""

from __future__ import annotations

import io
import os
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from textlode.functions.batches import in_slices
from textlode.functions.text import collapse_blank_lines

# Ship this module's decoder by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED = T.StructType(
    [
        T.StructField("format", T.StringType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("page", T.StringType()),
    ]
)

_BOM = b"\xef\xbb\xbf"
_ZIP_MAGIC = b"PK\x03\x04"
_OLE_MAGIC = b"\xd0\xcf\x11\xe0"
_TAG = re.compile(r"<[^>]*>")
_WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def _docx_text(raw: bytes) -> str | None:
    """Paragraph text of a Word archive, or None when it is not a readable one."""
    try:
        with zipfile.ZipFile(io.BytesIO(raw)) as archive:
            xml = archive.read("word/document.xml")
        root = ElementTree.fromstring(xml)
    except Exception:
        return None
    paragraphs = []
    for para in root.iter(f"{_WORD_NS}p"):
        parts = []
        for node in para.iter():
            if node.tag == f"{_WORD_NS}t" and node.text:
                parts.append(node.text)
            elif node.tag == f"{_WORD_NS}tab":
                parts.append("\t")
            elif node.tag == f"{_WORD_NS}br":
                parts.append("\n")
        paragraphs.append("".join(parts))
    return "\n".join(paragraphs)


def _article_text(page: str) -> str:
    """Text between the first <article> and the next </article>, tags removed."""
    start = page.find("<article>")
    if start >= 0:
        start += len("<article>")
        end = page.find("</article>", start)
        body = page[start:] if end < 0 else page[start:end]
    else:
        body = page
    return _TAG.sub("", body)


def decode_bytes(raw: bytes | None) -> tuple:
    """(format, encoding, status, text, page) for one delivery's bytes."""
    if raw is None or len(raw) == 0:
        return ("empty", None, "empty", None, None)
    raw = bytes(raw)
    if raw.startswith(_ZIP_MAGIC):
        text = _docx_text(raw)
        if text is None:
            return ("docx", None, "corrupt", None, None)
        return ("docx", "utf-8", "ok", text, text)
    if raw.startswith(_OLE_MAGIC):
        return ("ole", None, "unsupported", None, None)
    body = raw[len(_BOM):] if raw.startswith(_BOM) else raw
    try:
        page, encoding = body.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        try:
            page, encoding = body.decode("gbk"), "gbk"
        except UnicodeDecodeError:
            return ("text", None, "undecodable", None, None)
    if page.lstrip().lower().startswith("<html"):
        return ("html", encoding, "ok", _article_text(page), page)
    return ("text", encoding, "ok", page, page)


@F.arrow_udf(DECODED)
def decode_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Arrow-batched decoder: one struct of format, encoding, status, text and full page per row."""
    names = DECODED.names
    kind = pa.struct([(name, pa.string()) for name in names])
    yield from in_slices(batches, lambda raw: dict(zip(names, decode_bytes(raw.as_py()), strict=True)), kind)


def decode_rows(raw: DataFrame) -> DataFrame:
    """Add format, encoding, status, decoded text and full page to rows carrying `content`."""
    # Marked nondeterministic only so that the optimizer keeps the decoder in its own
    # projection instead of copying it into every expression that reads its output.
    decoded = raw.withColumn("d", decode_content.asNondeterministic()(F.col("content")))
    return decoded.select(
        *[c for c in raw.columns],
        F.col("d.format").alias("format"),
        F.col("d.encoding").alias("encoding"),
        F.col("d.status").alias("status"),
        F.col("d.text").alias("text"),
        F.col("d.page").alias("page"),
    )


def deliveries(grant_files: DataFrame) -> DataFrame:
    """Distinct deliveries, each decoded once, hash-partitioned by path.

    Partitioning by path first lets the exact-duplicate removal reuse that one shuffle.
    """
    return decode_rows(grant_files.repartition("path").distinct())


INGEST_COLUMNS = [
    "path",
    "received_at",
    "modified_at",
    "org_id",
    "format",
    "encoding",
    "status",
    "text",
    "n_chars",
]


def ingest_grant_files(grant_files: DataFrame) -> DataFrame:
    """One row per distinct delivery with format, encoding, status, text and length in code points."""
    d = deliveries(grant_files)
    return d.withColumn("n_chars", F.when(F.col("status") == "ok", F.char_length("text")).cast("int")).select(
        *INGEST_COLUMNS
    )


def write_ingested(grant_files: DataFrame, out_dir: str) -> dict:
    """Write decoded deliveries to `out_dir/decoded` and failed ones to `out_dir/quarantine`."""
    ingested = ingest_grant_files(grant_files)
    ingested.write.mode("errorifexists").parquet(os.path.join(out_dir, "decoded"))
    stored = ingested.sparkSession.read.parquet(os.path.join(out_dir, "decoded"))
    stored.where(F.col("status") != "ok").select("path", "received_at", "status").write.mode("errorifexists").parquet(
        os.path.join(out_dir, "quarantine")
    )
    counts = {r["status"]: r["n"] for r in stored.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    return counts


CORPUS_COLUMNS = ["path", "received_at", "modified_at", "org_id", "status", "text", "versions"]


def pick_current(grant_files: DataFrame) -> DataFrame:
    """Each path's current raw delivery: latest received_at, then greatest content bytes.

    The pick is a max over a struct ordered by (received_at, content, ...), so it does not
    depend on the order or batching of deliveries, and exact duplicates cannot change it.
    `arrivals` keeps the distinct arrival times, so `versions` stays mergeable.
    """
    best = F.max(F.struct("received_at", "content", "modified_at", "org_id", "file_name", "fmt")).alias("best")
    grouped = grant_files.groupBy("path").agg(best, F.collect_set("received_at").alias("arrivals"))
    return grouped.select(
        "path",
        "best.received_at",
        "best.content",
        "best.modified_at",
        "best.org_id",
        "best.file_name",
        "best.fmt",
        "arrivals",
        F.size("arrivals").cast("long").alias("versions"),
    )


def current_versions(grant_files: DataFrame) -> DataFrame:
    """Current delivery per path, decoded. Only current versions pay for decoding."""
    return decode_rows(pick_current(grant_files))


def corpus_upsert(grant_files: DataFrame) -> DataFrame:
    """One row per path: its current delivery's decode status and text, and its version count."""
    return current_versions(grant_files).select(*CORPUS_COLUMNS)


def current_ok(grant_files: DataFrame) -> DataFrame:
    """Current versions whose decode status is ok, with their text."""
    return corpus_upsert(grant_files).where(F.col("status") == "ok")


def collapsed_corpus(grant_files: DataFrame) -> DataFrame:
    """Current readable texts with runs of blank lines collapsed (the text every section job reads)."""
    return current_ok(grant_files).select("path", collapse_blank_lines(F.col("text")).alias("text"))


def file_lines(grant_files: DataFrame) -> DataFrame:
    """One row per line of each current readable text; CR before LF dropped, empty lines kept."""
    docs = current_ok(grant_files)
    return docs.select(
        "path", F.posexplode(F.split(F.col("text"), "\r?\n", -1)).alias("pos", "line")
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def transcode_corpus(grant_files: DataFrame) -> DataFrame:
    """Current text and HTML files re-encoded as UTF-8, under lower-cased paths."""
    cur = current_versions(grant_files)
    keep = cur.where(F.col("format").isin("text", "html") & (F.col("status") == "ok"))
    return keep.select(
        F.lower("path").alias("path"),
        F.col("encoding").alias("source_encoding"),
        F.encode(F.col("page"), "UTF-8").alias("content"),
    )


def skipped_by_transcode(grant_files: DataFrame) -> DataFrame:
    """Paths whose current version cannot be transcoded, with the reason."""
    cur = current_versions(grant_files)
    return cur.where(~(F.col("format").isin("text", "html") & (F.col("status") == "ok"))).select(
        "path", "format", "status"
    )


def write_transcoded(grant_files: DataFrame, out_dir: str) -> int:
    """Write one UTF-8 file per document (binary rows, one Parquet row per file) and the skip report."""
    spark: SparkSession = grant_files.sparkSession
    transcode_corpus(grant_files).write.mode("errorifexists").parquet(os.path.join(out_dir, "files"))
    skipped_by_transcode(grant_files).write.mode("errorifexists").parquet(os.path.join(out_dir, "skipped"))
    return spark.read.parquet(os.path.join(out_dir, "skipped")).count()
