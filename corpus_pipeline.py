"""From raw documents to tokens: filter, deduplicate, mask, mix and encode a training corpus.

Each stage takes `(spark, docs, root)`, where `root` is the folder of the input tables, and returns
a DataFrame. `run` writes each stage's result to the shared folder and hands it to the next stage,
so a lost executor repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlode.llm import bpe, jaccard, mixing, pii, toxicity
from textlode.llm.queries import tokenizer_json
from textlode.llm.tables import stored
from textlode.session import table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the severity model, trained on the labelled ones, finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, table(spark, root, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by 80% of their five-word shingles."""
    return jaccard.one_of_each_group(docs, words=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace mail and IP addresses, card and phone numbers by their kind."""
    return pii.redact(docs, pii.train(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and thin documents until the sources have their target shares."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """`(doc_id, ids, decoded)`: token ids as little-endian 32-bit numbers, and the text they decode to."""
    return bpe.encode_texts(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to `documents` and return the last one's result."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
