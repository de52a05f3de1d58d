"""WARC archives of web pages with a two-level capture index.

Pages are sorted by reversed host, path and id and written as gzipped WARC records, one archive for
each range of keys. Each archive's captures are listed in compressed index blocks; the first level
of the index holds the first key of each archive, the second the first key of each block. A lookup
searches both by bisection, opens the blocks it needs and reads only the records' byte ranges.

A payload that several pages share is stored once, with the smallest page id; the others are
revisit records that refer to it.

Archives are written by tasks into a folder that all executors share. A task that runs again writes
a new archive; only archives named in the index count. File systems are those that Arrow opens.

Defined results: a null html is an empty payload; a null url has an empty key; rows that repeat a
page are records of their own; rows without a `page_id` are archived too, and never referred to
while another row has an id; an empty table gives an empty index.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlode.llm.tables import stored
from textlode.session import job_dir

#: Captures listed in one index block.
BLOCK_CAPTURES = 1000
#: Neighbouring records are read together up to so many bytes.
READ_BYTES = 4 << 20
#: Compressed bytes that one task reads back, or so.
TASK_BYTES = 16 << 20
CAPTURES = "archive string, block int, first_key string, captures binary"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def capture_key(url: Column, page_id: Column) -> Column:
    """`org,example,www)/path 17`: the reversed host first, so that a host's captures are neighbours."""
    url = F.coalesce(url, F.lit(""))
    rest = F.regexp_replace(url, r"^[^:/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    reversed_host = F.concat_ws(",", F.reverse(F.split(host, r"\.")))
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.concat(reversed_host, F.lit(")"), path, F.lit(" "), F.coalesce(page_id.cast("string"), F.lit("-")))


def _filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (pyarrow.fs.LocalFileSystem(), folder) if folder.startswith("/") else pyarrow.fs.FileSystem.from_uri(folder)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}\r\n" for k, v in lines.items() if v is not None).encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with one record."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + _header(head) + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple:
    """The fields of RECORD. A response's size and digest are taken from its payload as read."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "").startswith("<urn:page:") else None
    common = page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To")
    if fields["WARC-Type"] == "revisit":
        return *common, int(http.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    return *common, len(payload), base32_sha1(payload), payload.decode("utf-8", "replace")


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the pages' archives to the shared folder and return their index `(archive, block, first_key, captures)`."""
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"), capture_key(F.col("url"), F.col("page_id")).alias("key"))
    shared = keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
    shared = stored(shared.agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page"))
    rows = keyed.join(shared, "sha1", "left").select("key", "page_id", "url", "html", refers.alias("refers_to"))
    folder = job_dir(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        name, out, offset, block, held = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0, 0, []

        def listed() -> pa.RecordBatch:
            data = zlib.compress("\n".join(json.dumps(c) for c in held).encode())
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([block], pa.int32()), pa.array([held[0][0]]), pa.array([data])], ["archive", "block", "first_key", "captures"])

        for batch in batches:
            for key, page_id, url, text, refers_to in zip(*(c for c in batch.columns), strict=True):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(name, compression=None)
                key = key.as_py()
                if len(held) >= BLOCK_CAPTURES and held[-1][0] != key:
                    yield listed()
                    block, held = block + 1, []
                record = warc_record(page_id.as_py(), url.as_py(), text.as_py().encode(), refers_to.as_py(), date)
                out.write(record)
                held.append((key, offset, len(record)))
                offset += len(record)
        if out is not None:
            out.close()
            yield listed()

    return stored(rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, CAPTURES), "warc-index")


def locate(index: DataFrame, keys: DataFrame) -> DataFrame:
    """`(archive, offset, length)` of every capture of the given `key`s."""
    # One row for each archive: their number follows from the size of archives, not from that of pages.
    tops = index.groupBy("archive").agg(F.min("first_key").alias("first_key")).orderBy("first_key").collect()
    first_keys, names = [t["first_key"] for t in tops], [t["archive"] for t in tops]

    @F.pandas_udf("string")
    def archive_of(key: pd.Series) -> pd.Series:
        return key.map(lambda k: names[max(bisect_right(first_keys, k) - 1, 0)] if names else None)

    def search(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        firsts, data = blocks.first_key.tolist(), blocks.captures.tolist()
        found, opened, captures = [], None, []
        for key in sorted(wanted.key):
            at = bisect_right(firsts, key) - 1
            if at < 0:
                continue
            if at != opened:
                opened, captures = at, [json.loads(line) for line in zlib.decompress(data[at]).decode().split("\n")]
                listed = [c[0] for c in captures]
            for _, offset, length in captures[bisect_left(listed, key) : bisect_right(listed, key)]:
                found.append((blocks.archive.iloc[0], offset, length))
        return pd.DataFrame(found, columns=["archive", "offset", "length"])

    asked = keys.select("key").distinct().withColumn("archive", archive_of("key"))
    return asked.groupBy("archive").cogroup(index.groupBy("archive")).applyInPandas(search, "archive string, offset long, length long")


def read_records(captures: DataFrame) -> DataFrame:
    """The records at `(archive, offset, length)`, read by byte range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        opened, source = None, None
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            start = 0
            while start < len(rows):
                archive, first, _ = rows[start]
                end = start + 1
                while end < len(rows) and rows[end][0] == archive and rows[end][1] == sum(rows[end - 1][1:]) and sum(rows[end][1:]) - first <= READ_BYTES:
                    end += 1
                if archive != opened:
                    files, path = _filesystem(archive)
                    opened, source = archive, files.open_input_file(path)
                data = source.read_at(sum(rows[end - 1][1:]) - first, first)
                records = [parse_record(data[o - first : o - first + n]) for _, o, n in rows[start:end]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records, strict=True), types, strict=True)], names)
                start = end

    # The pointers are small, so the number of tasks follows from the bytes that they point to.
    captures = stored(captures.select("archive", "offset", "length"), "warc-captures")
    tasks = -(-(captures.agg(F.sum("length")).first()[0] or 1) // TASK_BYTES)
    ordered = captures.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(run, RECORD)
