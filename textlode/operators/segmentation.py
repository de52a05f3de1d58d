"""Dictionary segmentation of cleaned Chinese text.

Longest-match segmentation takes the longest dictionary word at each position; where none
starts, a run of ASCII word characters or else one character. The tokens concatenate back to the
cleaned text. Fine segmentation lists every dictionary word at every position, overlaps included.

Both scan each text in an Arrow-batched pandas function. A position costs one set lookup for each
word length, however many words the dictionary has. The word set is collected once per job, after
a size check, and travels once per executor as a broadcast variable.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlode.functions.batches import in_slices
from textlode.functions.text import CHINESE, keep_chinese
from textlode.session import collect_bounded

# Ship this module's scan function by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on the dictionary and stop-list entries collected.
MAX_DICTIONARY_TERMS = 20_000_000


class Segmenter:
    """Segments cleaned text against a dictionary and removes stop words.

    Build it once per job (`from_dictionary`); its expressions can then be used in any
    number of DataFrames without re-reading the word lists.
    """

    def __init__(self, terms: list[str], stop_words: list[str]):
        self.terms = sorted(set(t for t in terms if t))
        self.stop_words = sorted(set(t for t in stop_words if t))
        self.lengths = sorted({len(t) for t in self.terms}, reverse=True)
        self._shared = None

    def _broadcast(self):
        """The word set and lengths as a broadcast variable, created once per segmenter."""
        if self._shared is None:
            spark = SparkSession.getActiveSession()
            self._shared = spark.sparkContext.broadcast((frozenset(self.terms), tuple(self.lengths)))
        return self._shared

    def _scan(self, cut: Callable):
        """An Arrow function that cuts each text with `cut` and the word set; few texts' tokens are held at once."""
        shared = self._broadcast()

        @F.arrow_udf(T.ArrayType(T.StringType()))
        def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            words, lengths = shared.value
            yield from in_slices(batches, lambda text: cut(text.as_py() or "", words, lengths), pa.list_(pa.string()))

        return scan

    @classmethod
    def from_dictionary(cls, dictionary: DataFrame, max_terms: int = MAX_DICTIONARY_TERMS) -> "Segmenter":
        """Collect the `(term, role)` table of `read_dictionary` after checking its size."""
        rows = collect_bounded(dictionary.select("term", "role"), 2 * max_terms, "dictionary")
        terms = [r["term"] for r in rows if r["role"] == "dictionary"]
        stops = [r["term"] for r in rows if r["role"] == "stop"]
        return cls(terms, stops)

    # -- cleaning -------------------------------------------------------------------------
    @staticmethod
    def clean(text: Column) -> Column:
        """The segmenter's cleaner: Chinese only when the text has Chinese, else normalised."""
        return keep_chinese(F.coalesce(text, F.lit("")))

    # -- stop words -----------------------------------------------------------------------
    def drop_stop_words(self, tokens: Column) -> Column:
        """Tokens without those equal to a stop word (case-sensitive); order and repeats kept."""
        if not self.stop_words:
            return tokens
        stops = [F.lit(s) for s in self.stop_words]
        return F.filter(tokens, lambda t: ~t.isin(*stops))

    # -- longest match --------------------------------------------------------------------
    def cut_all(self, cleaned: Column) -> Column:
        """Longest-match tokens of already cleaned text, stop words still in."""
        return self._scan(longest_matches)(cleaned)

    def cut(self, cleaned: Column) -> Column:
        """Longest-match tokens of cleaned text with stop words removed."""
        return self.drop_stop_words(self.cut_all(cleaned))

    def segment(self, text: Column) -> Column:
        """Clean then cut raw text; null counts as empty."""
        return self.cut(self.clean(text))

    def segment_each(self, *texts: Column) -> Column:
        """An array of the tokens of each raw text, stop words still in, all cut by one Python worker for a task."""
        shared = self._broadcast()

        @F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
        def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            words, lengths = shared.value

            def cut_each(row: pa.ListScalar) -> list[list[str]]:
                return [longest_matches(text, words, lengths) for text in row.as_py()]

            yield from in_slices(batches, cut_each, pa.list_(pa.list_(pa.string())))

        # Marked nondeterministic only so that the optimizer never copies the call for each text read from its result.
        return scan.asNondeterministic()(F.array(*map(self.clean, texts)))

    # -- every occurrence -----------------------------------------------------------------
    def cut_fine(self, cleaned: Column) -> Column:
        """Every dictionary occurrence (overlaps included) plus uncovered single characters.

        Tokens are ordered by start position, longer first; stop words are then removed.
        """
        return self.drop_stop_words(self._scan(all_occurrences)(cleaned))


def _ascii_word(ch: str) -> bool:
    return ch.isascii() and (ch.isalnum() or ch == "_")


def longest_matches(text: str, words: frozenset, lengths: tuple) -> list[str]:
    """Left-to-right longest dictionary match; else a run of ASCII word characters; else one character."""
    out = []
    i = 0
    n = len(text)
    while i < n:
        hit = next((text[i:i + L] for L in lengths if i + L <= n and text[i:i + L] in words), None)
        if hit is None:
            j = i
            while j < n and _ascii_word(text[j]):
                j += 1
            hit = text[i:j] if j > i else text[i]
        out.append(hit)
        i += len(hit)
    return out


def all_occurrences(text: str, words: frozenset, lengths: tuple) -> list[str]:
    """Dictionary words at every start (longer first), plus characters no word covers."""
    out = []
    covered_until = 0
    for i in range(len(text)):
        found = [text[i:i + L] for L in lengths if i + L <= len(text) and text[i:i + L] in words]
        if found:
            out.extend(found)
            covered_until = max(covered_until, i + len(found[0]))
        elif i >= covered_until:
            out.append(text[i])
    return out


__all__ = ["Segmenter", "all_occurrences", "longest_matches", "CHINESE"]
