"""Order-free corpus merges and streaming jobs against their batch twins."""

import datetime as dt
import os

from pyspark.sql import functions as F

from textlode.plans.corpus_table import merge_into_corpus, read_corpus
from textlode.sources import grant_files as gf

SCHEMA = "path string, file_name string, org_id bigint, fmt string, content binary, modified_at timestamp_ntz, received_at timestamp_ntz"


def _deliveries(spark):
    t = dt.datetime
    # Made-up deliveries: a re-delivery, a late older copy, a tie broken by bytes, an empty file.
    rows = [
        ("a/x.txt", "x.txt", 1, "txt", "一、立项背景与意义旧二、研究内容与方案".encode(), t(2023, 1, 1), t(2023, 1, 2)),
        ("a/x.txt", "x.txt", 1, "txt", "一、立项背景与意义新二、研究内容与方案".encode(), t(2023, 1, 3), t(2023, 2, 1)),
        ("a/x.txt", "x.txt", 1, "txt", "旧的".encode(), t(2022, 1, 1), t(2023, 1, 20)),
        ("b/y.txt", "y.txt", 2, "txt", b"aaa", t(2023, 1, 1), t(2023, 3, 1)),
        ("b/y.txt", "y.txt", 2, "txt", b"bbb", t(2023, 1, 1), t(2023, 3, 1)),
        ("c/z.txt", "z.txt", 3, "txt", None, t(2023, 1, 1), t(2023, 3, 1)),
        ("c/z.txt", "z.txt", 3, "txt", None, t(2023, 1, 1), t(2023, 3, 1)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _as_set(df):
    return sorted(tuple(r) for r in df.select(*gf.CORPUS_COLUMNS).collect())


def test_merge_is_order_free_and_idempotent(spark, scratch):
    full = _deliveries(spark)
    want = _as_set(gf.corpus_upsert(full))
    first = full.where(F.col("received_at") >= "2023-01-20")
    second = full.where(F.col("received_at") < "2023-01-20")
    for k, parts in enumerate([(first, second), (second, first), (full, full)]):
        folder = os.path.join(scratch, f"t{k}")
        for part in parts:
            merge_into_corpus(part, folder)
        assert _as_set(read_corpus(spark, folder)) == want
    rows = {r["path"]: r for r in gf.corpus_upsert(full).collect()}
    assert rows["a/x.txt"]["versions"] == 3 and "新" in rows["a/x.txt"]["text"]
    assert rows["b/y.txt"]["text"] == "bbb"
    assert rows["c/z.txt"]["status"] == "empty"
