"""Severity of toxic texts by cumulative-link ordinal regression on sparse word features.

One weight for each hashed word is shared by all grades; ordered thresholds separate them:
P(grade <= k) = sigmoid(threshold_k - score). The model gives the expected severity and the
probability that a text is toxic at all.

The labels only tell whether a text is toxic. Toxic training texts are split at the median share of
their telling words (those far more frequent in toxic texts) into grades 1 and 2; others are grade 0.

Defined results: a null or blank text has severity 0 and is not toxic; repeated rows are judged
alike; null labels are left out; without labels of both kinds nothing is toxic; an empty table gives
no rows. Columns of the input are carried through `drop_toxic` untouched, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.llm.words import slices, word_hashes

#: Labelled texts of each kind that the model is fitted on, at most.
TRAINING_ROWS = 2500
FEATURES = 1 << 18
GRADES = 3
#: Texts in which a word must occur before it counts.
LEAST_TEXTS = 3
#: Pull of each word's weight towards its naive Bayes value.
PENALTY = 1e-5
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """`(features, starts)`: each text's words, lower-cased and without punctuation around them, as feature numbers."""
    hashes, starts = word_hashes(texts, lambda words: pc.utf8_trim(pc.utf8_lower(words), characters=PUNCTUATION))
    return (hashes % np.uint64(FEATURES)).astype(np.int64), starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sum of a text's word weights over the root of its length."""
        total = np.concatenate([[0.0], np.cumsum(self.weights[features])])
        return (total[starts[1:]] - total[starts[:-1]]) / np.sqrt(np.maximum(np.diff(starts), 1))

    def exceed(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text (row) and threshold k (column); 0 for texts without words."""
        above = _sigmoid(self.scores(features, starts)[:, None] - self.thresholds)
        return above * (np.diff(starts) > 0)[:, None]


def fit(features: np.ndarray, starts: np.ndarray, toxic: np.ndarray, steps: int = 150, rate: float = 0.05) -> SeverityModel:
    """Fit the regression by gradient descent (Adam) from naive Bayes weights."""
    nothing = SeverityModel(np.zeros(FEATURES), np.full(GRADES - 1, 40.0))
    if not 0 < toxic.sum() < len(toxic):
        return nothing
    lengths = np.diff(starts)
    owner = np.repeat(np.arange(len(toxic)), lengths)
    seen = np.unique(owner * FEATURES + features)
    texts = [np.bincount(seen[toxic[seen // FEATURES] == kind] % FEATURES, minlength=FEATURES) for kind in (0, 1)]
    ratio = np.log((texts[1] + 0.5) / (toxic.sum() + 1)) - np.log((texts[0] + 0.5) / ((toxic == 0).sum() + 1))
    # What chance alone could explain (two standard errors) doesn't count.
    doubt = 2 * np.sqrt(1 / (texts[1] + 0.5) + 1 / (texts[0] + 0.5))
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - doubt, 0)
    ratio[texts[0] + texts[1] < LEAST_TEXTS] = 0

    telling = np.bincount(owner, ratio[features] > 1, minlength=len(toxic)) / np.maximum(lengths, 1)
    grade = np.where(toxic == 1, 1 + (telling > np.median(telling[toxic == 1])), 0)

    scale = 1 / np.sqrt(np.maximum(lengths, 1))
    importance = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (toxic == 0).sum())
    # Parameters: a factor for each word's ratio, the first threshold, and the logs of the gaps to the next.
    values = np.concatenate([np.ones(FEATURES), [1.0], np.zeros(GRADES - 2)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[FEATURES + 1 :])
        thresholds = values[FEATURES] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(owner, (ratio * values[:FEATURES])[features], minlength=len(toxic)) * scale
        below = np.column_stack([np.zeros(len(score)), _sigmoid(thresholds - score[:, None]), np.ones(len(score))])
        slope = below * (1 - below)
        rows = np.arange(len(score))
        chance = np.maximum(below[rows, grade + 1] - below[rows, grade], 1e-12)
        up, down = slope[rows, grade + 1] / chance * importance, slope[rows, grade] / chance * importance
        by_score = (up - down) * scale
        by_threshold = np.array([down[grade == k + 1].sum() - up[grade == k].sum() for k in range(GRADES - 1)])
        by_word = np.bincount(features, by_score[owner], minlength=FEATURES) * ratio + PENALTY * (values[:FEATURES] - 1)
        by_gap = gaps * np.cumsum(by_threshold[::-1])[::-1][1:]
        gradient = np.concatenate([by_word, [by_threshold.sum()], by_gap])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    thresholds = values[FEATURES] + np.concatenate([[0.0], np.cumsum(np.exp(values[FEATURES + 1 :]))])
    return SeverityModel(ratio * values[:FEATURES], thresholds)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on at most `rows` toxic and `rows` other documents, chosen by a hash of their id."""
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).where("labelled is not null and toxic in (0, 1)")
    order = (F.xxhash64("labelled"), "labelled")
    chosen = [known.where(F.col("toxic") == kind).orderBy(*order).limit(rows) for kind in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col("doc_id") == F.col("labelled"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                features, starts = word_features(part.column("text"))
                words = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(features, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), words], ["doc_id", "toxic", "features"])

    found = sample.select(F.col("doc_id").cast("long"), "toxic", "text").mapInArrow(run, "doc_id long, toxic int, features array<int>").toArrow()
    found = found.sort_by([("doc_id", "ascending")]).combine_chunks()
    features = pc.list_flatten(found.column("features")).to_numpy().astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(found.column("features")).to_numpy())]).astype(np.int64)
    return fit(features, starts, found.column("toxic").to_numpy())


def judge(docs: DataFrame, model: SeverityModel, least: float = 0.4) -> DataFrame:
    """`(doc_id, severity, toxic_probability, toxic)`, one row for each document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                above = shared.value.exceed(*word_features(part.column("text")))
                columns = [part.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= least)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "toxic_probability", "toxic"])

    schema = "doc_id long, severity double, toxic_probability double, toxic boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: SeverityModel, least: float = 0.4) -> DataFrame:
    """The documents that aren't toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def toxic(text: pd.Series) -> pd.Series:
        whole = pa.RecordBatch.from_arrays([pa.array(text, pa.string())], ["text"])
        above = [shared.value.exceed(*word_features(part.column("text")))[:, 0] for part in slices(whole)]
        return pd.Series(np.concatenate(above or [np.zeros(0)]) >= least)

    return docs.where(~toxic("text"))
