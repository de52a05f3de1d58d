"""Personal data in texts: fixed patterns, and a linear-chain conditional random field for the rest.

Patterns find mail addresses, IP addresses, card numbers and phone numbers. The random field labels
words by their shapes and those of their neighbours; it is trained on words that the patterns label
in a bounded sample, and adds spans where damaged or unusual forms escape the patterns. It reads
only words near a digit or an at sign, in training and use alike, and decodes them by Viterbi in
NumPy batches.

A span is `kind:start:end` in code points, the end exclusive. Defined results: a null text counts as
an empty one, without spans; repeated rows have equal spans; an empty table gives no rows. Columns
of the input are carried through `redact` untouched, but for `text` and `n_chars`.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.llm.tables import sampled
from textlode.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
TAGS = ("", *KINDS)
#: Documents sampled to train the random field; those without a digit or at sign teach it nothing.
TRAINING_ROWS = 20_000
FEATURES = 1 << 14

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
SPACES = frozenset(" \t\n\x0b\x0c\r")
#: Longer words, as in text without spaces, are read in pieces: each from the signs before a digit or at
#: sign to the last such character within reach.
LONG_WORD = 48
PIECE = re.compile(r"[(+*#.-]{0,4}[0-9@](?:\S{0,42}[0-9@])?[)*#]{0,4}")
WORD_END = re.compile(r"[^ \t\n\x0b\x0c\r]*+")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign with all that can stand before it; scanning starts from the signs, so it stays linear."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by kind and start."""
    spans = [("email", *s) for s in _emails(text)]
    if MARK.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def segments(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words that hold a digit or at sign, with the word before and after each."""
    run: list[tuple[int, int]] = []
    covered = 0
    for mark in MARK.finditer(text):
        if mark.start() < covered:
            continue
        start = mark.start()
        while start > covered and text[start - 1] not in SPACES:
            start -= 1
        before = start - 1
        while before > covered and text[before - 1] not in SPACES:
            before -= 1
        if run and before > covered + 1:
            yield run
            run = []
        if 0 <= before < start - 1 and before >= covered:
            run.append((before, start - 1))
        end = WORD_END.match(text, mark.end()).end()
        run += [(start, end)] if end - start <= LONG_WORD else [m.span() for m in PIECE.finditer(text, start, end)]
        after = WORD_END.match(text, min(end + 1, len(text))).end()
        covered = end
        if after > end + 1 and not MARK.search(text, end + 1, after):
            run.append((end + 1, after))
            covered = after
    if run:
        yield run


def shape(word: str) -> str:
    """`+9 (999)` style: digits by number, letters as one `a`, noise at the end left out."""
    core = re.sub(r"[^\W\d_]+", "a", word.rstrip("!#$%&*,.;:|\"'"))
    return re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 17)}" if len(m[0]) < 5 else f"8{min(len(m[0]), 20) // 4}", core)


def word_features(text: str, run: list[tuple[int, int]]) -> np.ndarray:
    """Feature numbers of each word of a segment."""
    shapes = ["<", *(shape(text[s:e]) for s, e in run), ">"]
    rows = []
    for i, (start, end) in enumerate(run, 1):
        one = shapes[i]
        digits = re.sub("[^0-9]", "", text[start:end])
        names = (f"w{one}", f"p{shapes[i - 1]}", f"n{shapes[i + 1]}", f"b{shapes[i - 1]} {one}", f"f{one} {shapes[i + 1]}", f"c{re.sub('[0-9]+', '9', one)}", f"l{len(digits) > 12 and luhn(digits)} {one}")
        rows.append([zlib.crc32(n.encode()) % FEATURES for n in names])
    return np.array(rows, dtype=np.int64)


def batches_by_length(sequences: list[np.ndarray], cells: int = 1 << 16) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """`(numbers, features, mask)` of sequences of like lengths, filled up to the longest."""
    order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
    while order:
        taken = [order.pop()]
        longest = len(sequences[taken[0]])
        while order and (len(taken) + 1) * longest <= cells and 2 * len(sequences[order[-1]]) >= longest:
            taken.append(order.pop())
        features = np.zeros((len(taken), longest, sequences[taken[0]].shape[1]), dtype=np.int64)
        mask = np.zeros((len(taken), longest), dtype=bool)
        for row, i in enumerate(taken):
            features[row, : len(sequences[i])] = sequences[i]
            mask[row, : len(sequences[i])] = True
        yield taken, features, mask


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class TagModel:
    """Weights of a linear-chain conditional random field over TAGS."""

    words: np.ndarray
    steps: np.ndarray

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The most likely tags of each sequence."""
        found: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(sequences)
        for taken, features, mask in batches_by_length(sequences):
            scores = self.words[features].sum(2)
            best, back = scores[:, 0], np.zeros(scores.shape, dtype=np.int64)
            for t in range(1, scores.shape[1]):
                paths = best[:, :, None] + self.steps
                live = mask[:, t, None]
                back[:, t] = np.where(live, paths.argmax(1), np.arange(len(TAGS)))
                best = np.where(live, paths.max(1) + scores[:, t], best)
            tags = np.zeros(mask.shape, dtype=np.int64)
            tags[:, -1] = best.argmax(1)
            for t in range(scores.shape[1] - 1, 0, -1):
                tags[:, t - 1] = back[np.arange(len(taken)), t, tags[:, t]]
            for row, i in enumerate(taken):
                found[i] = tags[row, : len(sequences[i])]
        return found


def fit(sequences: list[np.ndarray], tags: list[np.ndarray], rounds: int = 80, rate: float = 0.2) -> TagModel:
    """Maximise the likelihood of the tags, with a penalty on large weights, by gradient steps (Adagrad)."""
    k = len(TAGS)
    model = TagModel(np.zeros((FEATURES, k)), np.zeros((k, k)))
    if not sequences:
        model.words[:, 0] = 1.0
        return model
    total = sum(map(len, sequences))
    data = [(f, m, _filled([tags[i] for i in taken], m.shape)) for taken, f, m in batches_by_length(sequences)]
    history = [np.full_like(model.words, 1e-8), np.full_like(model.steps, 1e-8)]
    for _ in range(rounds):
        gradient = [1e-4 * model.words / total, 1e-4 * model.steps / total]
        for features, mask, truth in data:
            scores = model.words[features].sum(2)
            n, length = mask.shape
            ahead, behind = np.zeros((n, length, k)), np.zeros((n, length, k))
            ahead[:, 0] = scores[:, 0]
            for t in range(1, length):
                ahead[:, t] = np.where(mask[:, t, None], _log_sum(ahead[:, t - 1, :, None] + model.steps, 1) + scores[:, t], ahead[:, t - 1])
            for t in range(length - 2, -1, -1):
                follow = _log_sum(model.steps + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
                behind[:, t] = np.where(mask[:, t + 1, None], follow, 0)
            norm = _log_sum(ahead[:, -1], 1)
            excess = np.exp(ahead + behind - norm[:, None, None]) * mask[:, :, None]
            excess[np.nonzero(mask) + (truth[mask],)] -= 1
            for column in range(features.shape[2]):
                np.add.at(gradient[0], features[:, :, column][mask], excess[mask] / total)
            for t in range(1, length):
                live = mask[:, t]
                joint = ahead[live, t - 1, :, None] + model.steps + (scores[live, t] + behind[live, t])[:, None] - norm[live, None, None]
                gradient[1] += np.exp(joint).sum(0) / total
                np.add.at(gradient[1], (truth[live, t - 1], truth[live, t]), -1 / total)
        for weights, g, h in zip((model.words, model.steps), gradient, history, strict=True):
            h += g**2
            weights -= rate * g / np.sqrt(h)
    return model


def _filled(rows: list[np.ndarray], size: tuple[int, int]) -> np.ndarray:
    out = np.zeros(size, dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> TagModel:
    """Fit on the words near digits and at signs of a bounded sample, labelled by the patterns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, tags = [], []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text)
                for words in segments(text):
                    features.append(word_features(text, words).ravel())
                    tags.append([next((TAGS.index(k) for k, a, b in spans if a < e and s < b), 0) for s, e in words])
            columns = [pa.array(features, pa.list_(pa.int32())), pa.array(tags, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["features", "tags"])

    sample = sampled(docs.select("text"), rows).where(F.col("text").rlike("[0-9@]"))
    found = sample.mapInArrow(run, "features array<int>, tags array<int>").toPandas()
    tags = [np.asarray(t, dtype=np.int64) for t in found.tags]
    return fit([np.asarray(f, dtype=np.int64).reshape(len(t), -1) for f, t in zip(found.features, tags, strict=True)], tags)


def touched(words: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[bool]:
    """Whether any span, given in order, touches each word."""
    # The first span that ends after a word's start is also the earliest such span.
    ends = list(accumulate((b for _, b in spans), max))
    firsts = [bisect_right(ends, s) for s, _ in words]
    return [i < len(spans) and spans[i][0] < e for i, (_, e) in zip(firsts, words, strict=True)]


def all_spans(texts: list[str], model: TagModel) -> list[tuple[list, list]]:
    """`(pattern spans, all spans)` of each text; added spans never touch those of the patterns."""
    based = [pattern_spans(t) for t in texts]
    owners, runs, covers = [], [], []
    for i, text in enumerate(texts):
        spans = sorted((a, b) for _, a, b in based[i])
        for run in segments(text):
            covered = touched(run, spans)
            # Words that the patterns cover need no second opinion.
            if any(not c and MARK.search(text, s, e) for c, (s, e) in zip(covered, run, strict=True)):
                owners.append(i)
                runs.append(run)
                covers.append(covered)
    added: list[list] = [[] for _ in texts]
    tagged = model.decode([word_features(texts[i], run) for i, run in zip(owners, runs, strict=True)])
    for i, run, covered, tags in zip(owners, runs, covers, tagged, strict=True):
        # A covered word ends a span, so that its neighbours are still added.
        tags = np.where(covered, 0, tags)
        at = 0
        while at < len(run):
            end = at + 1
            while end < len(run) and tags[end] == tags[at]:
                end += 1
            start, stop = run[at][0], run[end - 1][1]
            if tags[at] and MARK.search(texts[i], start, stop):
                added[i].append((TAGS[tags[at]], start, stop))
            at = end
    order = lambda s: (KINDS.index(s[0]), s[1])
    return [(b, sorted(b + a, key=order)) for b, a in zip(based, added, strict=True)]


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_spans(docs: DataFrame, model: TagModel) -> DataFrame:
    """`(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)`; counts and digest are those of the patterns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = all_spans([t or "" for t in part.column("text").to_pylist()], shared.value)
                counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS]
                digests = pa.array([hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in found])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, digests, pa.array([joined(s) for _, s in found])], names)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans, the first."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, model: TagModel) -> DataFrame:
    """The documents with personal data masked in `text`, and `n_chars` brought in line."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def clean(text: pd.Series) -> pd.Series:
        texts = [t if isinstance(t, str) else "" for t in text]
        found = all_spans(texts, shared.value)
        return pd.Series([masked(t, s) if isinstance(o, str) else None for o, t, (_, s) in zip(text, texts, found, strict=True)], dtype=object)

    cleaned = docs.withColumn("text", clean("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
