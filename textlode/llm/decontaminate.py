"""Removal of benchmark passages from training texts, found by a suffix automaton of the test items.

Both sides are lower-cased (A to Z) and cut into words of letters and digits. All test items together
form one generalised suffix automaton over words. A training text is streamed through it word by
word, which gives the longest passage of any item that ends at each word. Passages of at least
WINDOW words, and whole items shorter than that, count as found. `remove` cuts them out, and drops
texts of which they cover too much.

The automaton is held by every task, so items are taken in blocks of bounded size, one pass over the
texts for each. Defined results: null texts have no words; an item without words is never found, and
one without an id is found but can't be listed. Repeated rows have equal results; an empty table
gives no rows, and without items nothing is found. Columns of the input pass through `remove`
untouched, but for `text` and `n_chars`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlode.llm.tables import stored
from textlode.llm.words import slices

#: Words in a row that make a passage.
WINDOW = 10
SPANS = "array<struct<start:int,end:int>>"
#: Bytes of item texts that one automaton may hold.
BLOCK_BYTES = 2 << 20
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Lower-cases A to Z and turns every other ASCII character that isn't a letter or digit into a space.
CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class PassageIndex:
    """A generalised suffix automaton over the words of test items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.window = window
        self.number: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, [self.number.setdefault(w, len(self.number)) for w in text.encode().translate(CLEAN).split()]) for name, text in items]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        #: For each state, the state of its last `window` words, or -1 if it has fewer.
        self.passage = [-1] * len(self.link)
        #: For each state, the nearest one on its path of suffixes that is a whole short item.
        self.short = [-1] * len(self.link)
        self.items: dict[int, set[str | None]] = {}
        self._mark(texts)
        #: The state behind each state and word, under one number for both; far smaller than a dictionary for each state.
        self.after = {state * len(self.number) + word: to for state, steps in enumerate(self.next) for word, to in steps.items()}
        del self.next

    def _extend(self, last: int, word: int) -> int:
        """Add a word behind the state `last` and return the state of the longer text."""
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter texts of the state `known`, which now also end elsewhere, a state of their own."""
        copy = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _mark(self, texts: list[tuple[str | None, list[int]]]) -> None:
        """Note which items hold each passage, and which states are whole short items."""
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in order:
            if self.length[state] >= self.window:
                above = self.passage[self.link[state]]
                self.passage[state] = above if above >= 0 else state
        for name, words in texts:
            state = 0
            for word in words:
                state = self.next[state][word]
                if self.passage[state] >= 0:
                    self.items.setdefault(self.passage[state], set()).add(name)
            if 0 < len(words) < self.window:
                self.items.setdefault(state, set()).add(name)
                self.short[state] = state
        for state in order:
            if self.short[state] < 0:
                self.short[state] = self.short[self.link[state]]

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """`(spans, items)`: the parts of a text, in words, that passages cover, and the items they are from."""
        after, link, length, window, size = self.after, self.link, self.length, self.window, len(self.number)
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        state = matched = 0
        for at, word in enumerate(map(self.number.get, words), 1):
            if word is None:
                state = matched = 0
                continue
            while (longer := after.get(state * size + word)) is None:  # the first state knows every word
                state = link[state]
                matched = length[state]
            state, matched = longer, matched + 1
            covered = 0
            if matched >= window:
                covered = matched
                found.add(self.passage[state])
            # A state's own short item is its longest text, so it must have matched in full.
            short = self.short[state]
            if short == state and matched < length[state]:
                short = self.short[link[state]]
            while short > 0:
                covered = max(covered, length[short])
                found.add(short)
                short = self.short[link[short]]
            if covered:
                start = at - covered
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, set().union(*(self.items[s] for s in found))


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, str]]]:
    """The items that have a text, in blocks of about `block_bytes`."""
    texts = items.select(F.col("item_id").cast("string"), "text").where("text is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [tuple(row) for row in part.toLocalIterator()]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`(document, text, n_words, spans, item_ids)`: each row of `docs`, and what passages of `items` cover in it.

    `spans` are the covered words, ends exclusive, and `item_ids` the items they are from, in order.
    `items` has `item_id` and `text`.
    """
    found = docs.select(F.struct("*").alias("document"), F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("item_ids"))
    for number, block in enumerate(item_blocks(items, block_bytes)):
        found = _search(stored(found, "passages") if number else found, PassageIndex(block, window))
    return found


def _search(docs: DataFrame, index: PassageIndex) -> DataFrame:
    """Add what one block of items finds to what is known."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = docs.columns
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts, spans, items = [], [], []
                for text, *known in zip(*(part.column(c).to_pylist() for c in ("text", "spans", "item_ids")), strict=True):
                    words = (text or "").encode().translate(CLEAN).split()
                    new, ids = shared.value.search(words)
                    counts.append(len(words))
                    spans.append(merged([(s["start"], s["end"]) for s in known[0]], new))
                    items.append(sorted((ids - {None}).union(known[1])))
                columns = [pa.array(counts, pa.int64()), pa.array(spans, span), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column("document"), part.column("text"), *columns], names)

    return docs.mapInArrow(run, docs.schema)


def merged(known: list[tuple[int, int]], new: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Both lists of spans as one, where spans that touch are joined."""
    spans: list[dict[str, int]] = []
    for start, end in sorted(known + new):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    return spans


def covered_words() -> Column:
    """How many words of a text its `spans` cover."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove(docs: DataFrame, items: DataFrame, most_covered: float = 0.5) -> DataFrame:
    """The documents without benchmark passages; those that passages cover by more than `most_covered` are dropped."""

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without(t, [(s["start"], s["end"]) for s in found]) for t, found in zip(text, spans, strict=True)], dtype=object)

    found = find_passages(docs, items).where(covered_words() <= most_covered * F.col("n_words"))
    text = F.when(F.size("spans") > 0, cut("text", "spans")).otherwise(F.col("text"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return found.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def without(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without the words of the spans and what stands between them."""
    if not spans:
        return text
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data.lower())]
    parts, at = [], 0
    for start, end in spans:
        parts.append(data[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*parts, data[at:]]).decode()
