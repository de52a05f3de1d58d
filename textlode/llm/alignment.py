"""Alignment of a text's tokens under two vocabularies, and how the corpus links their ids.

A text is encoded by a byte-level BPE vocabulary (A) and by a piece vocabulary (B). Where tokens of
both end at the same byte, the text falls into groups; a dictionary from end to token number is kept
for each side, and the sorted ends that both hold cut the two id lists. Tokens of a group whose bytes
overlap are linked. Scores then tell how many documents link a pair of ids, so that vocabularies can
be mapped onto each other.

No token of either vocabulary crosses from a word into the space behind it, so each distinct word of
a batch, with the space before it, is aligned once and its groups are reused.

Defined results: a null or empty text has no tokens; neither has a text that a vocabulary can't give
back byte by byte. Repeated rows are counted as documents of their own; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlode.llm.bpe import load_encoding
from textlode.llm.tables import stored
from textlode.llm.words import slices
from textlode.session import broadcast_if_small

#: Words that a task remembers; beyond that, it starts again. Words aligned as one text.
REMEMBERED, AT_ONCE = 150_000, 3_000
#: A space behind white space or at the end belongs to the word before it.
RUN = re.compile(r"\s(?: |\Z)")
WORD_END = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def split_words(text: str) -> list[str]:
    """The text's words, each of which has a space before it that isn't part of the result."""
    return WORD_END.split(text) if RUN.search(text) or text[0].isspace() else text.split(" ")


def common_cuts(ends_a: list[int], ends_b: list[int]) -> np.ndarray:
    """How many tokens of each list lie before every end that both have, from `(0, 0)` on."""
    index_a = dict(zip(ends_a, range(1, len(ends_a) + 1), strict=True))
    index_b = dict(zip(ends_b, range(1, len(ends_b) + 1), strict=True))
    common = sorted(index_a.keys() & index_b.keys())
    return np.array([[0, *map(index_a.get, common)], [0, *map(index_b.get, common)]]).T


@lru_cache(maxsize=100_000)
def overlaps(ends_a: tuple[int, ...], ends_b: tuple[int, ...]) -> np.ndarray:
    """The numbers of all token pairs of a group whose bytes overlap; ends count from the group's start."""
    a = b = 0
    found = []
    while a < len(ends_a):
        found.append((a, b))
        end = min(ends_a[a], ends_b[b])
        a, b = a + (ends_a[a] == end), b + (ends_b[b] == end)
    return np.array(found)


def expand_links(cuts: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`(links, starts)`: the token numbers that group i links are `links[starts[i]:starts[i + 1]]`."""
    sizes = np.diff(cuts, axis=0)
    starts = np.concatenate([[0], np.cumsum(sizes.sum(1) - 1)])
    counts = np.diff(starts)
    # Where one side is a single token, it meets each token of the other side.
    nth = np.arange(starts[-1]) - np.repeat(starts[:-1], counts)
    links = np.repeat(cuts[:-1], counts, axis=0) + nth[:, None] * np.repeat(sizes > 1, counts, axis=0)
    mixed = np.flatnonzero(sizes.min(1) > 1)
    for start, (a, b), (next_a, next_b) in zip(starts[mixed].tolist(), cuts[mixed].tolist(), cuts[mixed + 1].tolist(), strict=True):
        before = ends_a[a - 1] if a else 0
        found = overlaps(tuple((ends_a[a:next_a] - before).tolist()), tuple((ends_b[b:next_b] - before).tolist()))
        links[start : start + len(found)] = (a, b) + found
    return links, starts


class Words(NamedTuple):
    """Aligned words: numbers of A tokens, B tokens, groups and links of each; its groups as text; all links in order."""

    sizes: np.ndarray
    groups: list[str]
    links: np.ndarray


def joined(parts: list[Words]) -> Words:
    return Words(np.concatenate([p.sizes for p in parts]), [g for p in parts for g in p.groups], np.concatenate([p.links for p in parts]))


NO_WORDS = Words(np.zeros((0, 4), dtype="<i8"), [], np.zeros(0, dtype="<i8"))


class Aligner:
    """Aligns texts under both vocabularies."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.bytewise = load_encoding(tokenizer_json)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [(i, self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())]
        self.bytes_a = {i: self.bytewise.decode_single_token_bytes(i) for i in range(self.bytewise.n_vocab)}
        self.bytes_b = {i: bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in names}
        self.lengths_a, self.lengths_b = (np.array(list(map(len, b.values()))) for b in (self.bytes_a, self.bytes_b))
        ids = range(max(len(self.bytes_a), len(names)))
        #: Each id as text, followed by what separates it from the next one.
        self.written = {mark: np.array([f"{i}{mark}" for i in ids], dtype=object) for mark in ",|;\n"}
        #: The words aligned so far: each one's row in `words`.
        self.rows: dict[str, int] = {}
        self.words = NO_WORDS

    def align_words(self, words: list[str]) -> Words:
        """Align words, each with the space before it, as one text; a word that can't be given back has no tokens."""
        text = " ".join(["", *words])
        ids_a, ids_b = self.bytewise.encode_ordinary(text), self.pieces.encode(text[1:])
        if not b"".join(map(self.bytes_a.get, ids_a)) == b"".join(map(self.bytes_b.get, ids_b)) == text.encode():
            return joined([self.align_words([w]) for w in words]) if len(words) > 1 else Words(np.zeros((1, 4), dtype="<i8"), [""], NO_WORDS.links)
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        cuts = common_cuts(ends_a.tolist(), ends_b.tolist())
        links, starts = expand_links(cuts, ends_a, ends_b)
        # The groups before each word's end.
        groups = np.concatenate([[0], np.searchsorted(ends_a[cuts[1:, 0] - 1], np.cumsum([len(w.encode()) + 1 for w in words])) + 1])
        sizes = np.diff(np.column_stack([cuts[groups], groups, starts[groups]]), axis=0)
        return Words(sizes, self._write(ids_a, ids_b, cuts, groups), ids_a[links[:, 0]] << 32 | ids_b[links[:, 1]])

    def _write(self, ids_a: np.ndarray, ids_b: np.ndarray, cuts: np.ndarray, groups: np.ndarray) -> list[str]:
        """Each word's groups as text."""
        texts_a, texts_b = self.written[","][ids_a], self.written[","][ids_b]
        last_a, last_b = (cuts[1:] - 1).T
        texts_a[last_a] = self.written["|"][ids_a[last_a]]
        texts_b[last_b] = self.written[";"][ids_b[last_b]]
        word_ends = last_b[groups[1:] - 1]
        texts_b[word_ends] = self.written["\n"][ids_b[word_ends]]
        before = np.repeat(cuts[:-1, 1], np.diff(cuts[:, 0])), np.repeat(cuts[1:, 0], np.diff(cuts[:, 1]))
        written = np.empty(len(ids_a) + len(ids_b), dtype=object)
        written[np.arange(len(ids_a)) + before[0]] = texts_a
        written[np.arange(len(ids_b)) + before[1]] = texts_b
        return "".join(written.tolist()).split("\n")[:-1]

    def align(self, texts: list[str | None]) -> list[np.ndarray | list]:
        """Of each text: numbers of A tokens, B tokens, groups and links, its groups, where its links start, and
        then the distinct links of all texts in order and how often they occur."""
        split = [split_words(t) if t else [] for t in texts]
        if len(self.rows) > REMEMBERED:
            self.rows, self.words = {}, NO_WORDS
        new = set().union(*split) - self.rows.keys()
        # White space at the end, or the character that stands for a space in pieces, would run on into the next word.
        alone = [w for w in new if w[-1:].isspace() or "▁" in w]
        together = list(new.difference(alone))
        self.rows |= zip(together + alone, range(len(self.rows), len(self.rows) + len(new)), strict=True)
        parts = [*(list(part) for part in batched(together, AT_ONCE)), *([w] for w in alone)]
        self.words = words = joined([self.words, *map(self.align_words, parts)])
        codes = [np.fromiter(map(self.rows.get, t), dtype=np.int64, count=len(t)) for t in split]
        codes = [c if words.sizes[c, 0].all() else c[:0] for c in codes]
        sizes = np.array([words.sizes[c].sum(0) for c in codes])
        groups = [";".join(map(words.groups.__getitem__, c.tolist())) for c in codes]

        every = np.concatenate(codes)
        counts = words.sizes[every, 3]
        first = np.cumsum(words.sizes[:, 3]) - words.sizes[:, 3]
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        distinct, kinds = np.unique(words.links, return_inverse=True)
        owner = np.repeat(np.arange(len(texts)), sizes[:, 3])
        pairs, times = np.unique(owner * max(len(distinct), 1) + kinds[np.repeat(first[every], counts) + nth], return_counts=True)
        owners, kinds = np.divmod(pairs, max(len(distinct), 1))
        return [*sizes.T, groups, np.searchsorted(owners, np.arange(len(texts) + 1)), distinct[kinds], times]


def align_texts(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Each text's groups as `a1,a2|b1;a3|b2,b3`, and its distinct links.

    A link is one number, A's id times 2^32 plus B's id; `times` says how often the text holds it.
    """
    files = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            for part in slices(batch):
                aligner = aligner or Aligner(*files.value)
                *counts, groups, starts, pairs, times = aligner.align(part.column("text").to_pylist())
                lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), v) for v in (pa.array(pairs, pa.int64()), pa.array(times, pa.int32()))]
                columns = [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(groups, pa.string()), *lists]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def link_rates(aligned: DataFrame) -> DataFrame:
    """`(pair, n_docs, best)`: the documents that link two ids, and whether A's id has no pair with more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    highest = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("n_docs") == highest)


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace `pairs` and `times` by `n_best`, the links that are the best of their A id, and `count_sum`, the documents of all links."""
    numbered = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    rates = broadcast_if_small(stored(link_rates(numbered), "link-rates"))
    links = numbered.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    n_best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
    scores = links.join(rates, "pair").groupBy("row").agg(n_best, F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return numbered.drop("pairs", "times").join(scores, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
