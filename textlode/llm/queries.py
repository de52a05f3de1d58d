"""The training-data jobs over a folder of tables: each takes `(spark, root)` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlode.llm import alignment, bpe, decontaminate, jaccard, mixing, pii, quality, sharding, topk, toxicity, urls, warc
from textlode.session import table

URL_RULES = [
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
]


def tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's content, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(name: str = "piece_bpe_32k.model") -> bytes:
    """A piece vocabulary's content, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of its sources takes."""
    return mixing.mix_plan_by_document(table(spark, root, "documents")).drop("copies")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, with the shards' bytes, tokens and rows balanced."""
    slots = sharding.number_slots(sharding.assign_shards(table(spark, root, "documents"), shards=8))
    return slots.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether it passes the quality rules."""
    return quality.judge(table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches, by inner product, of every twentieth embedding among all others."""
    return topk.top_k(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of three-word shingles and the smallest id among its near copies."""
    return jaccard.jaccard_groups(table(spark, root, "documents"), words=3, percent=90)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens and digests of its ids and of the text they decode to."""
    return bpe.token_digests(table(spark, root, "documents"), tokenizer_json())


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record, look each up in the index and read it back."""
    pages = table(spark, root, "pages")
    index = warc.write_archives(pages)
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    records = warc.read_records(warc.locate(index, keys))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judge_page_urls(spark: SparkSession, root: str, labelled: DataFrame | None = None) -> DataFrame:
    """Whether each page's URL is allowed, by the host rules or by trees trained on labelled URLs, else on what the rules decide."""
    return urls.judge_urls(table(spark, root, "pages"), URL_RULES, labelled)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's mail and IP addresses, card and phone numbers."""
    docs = table(spark, root, "documents")
    return pii.find_spans(docs, pii.train(docs))


def grade_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's expected severity and whether it is toxic."""
    docs = table(spark, root, "documents")
    return toxicity.judge(docs, toxicity.train(docs, table(spark, root, "labels")))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How each document's tokens under two vocabularies correspond, and how common its links are in the corpus."""
    aligned = alignment.align_texts(table(spark, root, "documents"), tokenizer_json(), piece_model())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and a digest of those items."""
    found = decontaminate.find_passages(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    n_hit = decontaminate.covered_words()
    items = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return found.select(F.col("document.doc_id").cast("long").alias("doc_id"), "n_words", n_hit.alias("n_hit"), n_items, items, (n_hit > 0).alias("contaminated"))
