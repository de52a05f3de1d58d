"""Senses of unknown words, composed in the light of the word they are compared with.

An unknown word takes its senses from its parts. Compared with another word, each sense of that
word guides the composition: sememes that have a counterpart in the guide stay, and take over its
symbols and roles. If both words are unknown, they guide each other in turn.

The joins that bring each pair its parts' senses run in Spark; only the composition of one pair,
which depends on its own earlier results, is a Python function.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.operators.lexicon import MAX_LEXICON_ROWS, SYMBOLS, concept_table
from textlode.operators.senses import side, split_unknown_words
from textlode.session import collect_bounded

# Ship this module's functions by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Main sememes at least this close let the guide choose among the tail's sememes.
SAME_KIND = 0.5
# A tail sememe stays, and a head sememe takes the guide's symbol, from these closenesses on.
TAIL_STAYS, HEAD_ADAPTS = 0.6, 0.8
COMPOSED = "word1 string, word2 string, word string, pos string, define string"


@dataclass(frozen=True)
class Sense:
    """A parsed definition; `others` holds second, symbol and relation items, in that order."""

    substantive: bool
    main: str | None
    others: tuple[str, ...]


def parse_sense(define: str) -> Sense:
    text = define.strip(" ")
    function_word = text.startswith("{") and text.endswith("}")
    items = [x for x in (text[1:-1] if function_word else text).split(",") if x]
    kinds: tuple[list[str], ...] = ([], [], [])
    for item in items[1:]:
        kinds[1 if item[0] in SYMBOLS else 2 if item.find("=") > 0 else 0].append(item)
    return Sense(not function_word, items[0] if items else None, (*kinds[0], *kinds[1], *kinds[2]))


def split_item(item: str) -> tuple[str, str, str]:
    """`(lead, bare, trail)` of a sememe item: role and symbol, the sememe itself, and a closing parenthesis."""
    text = item.strip(" ")
    lead, trail = ("(", ")") if text.startswith("(") and text.endswith(")") and len(text) > 1 else ("", "")
    bare = text[1:-1] if lead else text
    cut = bare.find("=") + 1 if bare.find("=") > 0 else 0
    cut += bare[cut : cut + 1] in tuple("#%$*+&~@?^!")
    return lead + bare[:cut], bare[cut:], trail


class Composer:
    """Composes senses over a forest of sememes, given as the id paths of each name."""

    def __init__(self, paths: dict[str, list[list[str]]]):
        self.paths = paths

    def closeness(self, x: str | None, y: str | None) -> float:
        """Similarity of two sememe items: 0 unless role, symbol and parentheses agree."""
        if not (x or "").strip(" ") or not (y or "").strip(" "):
            return float(not (x or "").strip(" ") and not (y or "").strip(" "))
        (lead1, bare1, _), (lead2, bare2, _) = split_item(x), split_item(y)
        if x == y or lead1 != lead2:
            return float(x == y)
        a, b = (s[s.find("|") + 1 :] for s in (bare1, bare2))
        if a == b:
            return 1.0
        best = 0.0
        for p in self.paths.get(a, []):
            for q in self.paths.get(b, []):
                common = next((i for i, (s, t) in enumerate(zip(p, q, strict=False)) if s != t), min(len(p), len(q)))
                best = max(best, 2.0 * common / (len(p) + len(q)))
        return best

    def match(self, item: str, others: list[str], bare: bool = False) -> tuple[float, str]:
        """The closest of `others`, the first of equals; `bare` leaves roles and symbols aside."""
        best = (0.0, "")
        for other in others:
            near = self.closeness(split_item(item)[1], split_item(other)[1]) if bare else self.closeness(item, other)
            if near > best[0]:
                best = (near, other)
        return best

    def combine(self, head: tuple[str, str], tail: tuple[str, str], guide: Sense | None) -> tuple[str, str]:
        """`(pos, define)` of a word whose last part has the sense `tail` and the part before it `head`."""
        first, last = parse_sense(head[1]), parse_sense(tail[1])
        if not last.substantive:
            return head
        define = tail[1]
        added = [x for x in (first.main, *first.others) if x is not None]
        if guide is not None and guide.substantive:
            kind = self.closeness(last.main, guide.main)
            free = list(guide.others)
            if kind >= SAME_KIND and last.main is not None:
                define = last.main
                for item in last.others:
                    near, matched = self.match(item, free)
                    if round(near * kind, 9) >= TAIL_STAYS:
                        define += "," + item
                        free.remove(matched)
            for i, item in enumerate(added):
                near, matched = self.match(item, free, bare=True)
                if round(near * kind, 9) >= HEAD_ADAPTS:
                    lead, _, trail = split_item(matched)
                    added[i] = lead + split_item(item)[1] + trail
        for item in added:
            if item not in define:
                define += "," + item
        return tail[0], define

    def compose(self, parts: list[list[tuple[str, str]]], guides: list[tuple[str, str]]) -> list[tuple[str, str]]:
        """Senses `(pos, define)` of a word from those of its parts, last part first."""
        lights = [parse_sense(d) for d in sorted({g[1] for g in guides})] or [None]
        senses: list[tuple[str, str]] = []
        for heads in parts:
            if senses:
                heads = {self.combine(h, t, light) for h in heads for t in senses for light in lights}
            smallest: dict[str, str] = {}
            for pos, define in heads:
                smallest[define] = min(pos, smallest.get(define, pos))
            senses = [(pos, define) for define, pos in sorted(smallest.items())]
        return senses

    def compose_pair(self, known: list, parts: list) -> list[list[tuple[str, str]]]:
        """Composed senses of each of two words; none for a word that the lexicon knows."""
        if known[0] or known[1]:
            return [[] if known[i] else self.compose(parts[i], known[1 - i]) for i in (0, 1)]
        senses = [self.compose(parts[0], []), []]
        for i in (1, 0, 1):
            senses[i] = self.compose(parts[i], senses[1 - i])
        return senses


def guided_senses(word_pairs: DataFrame, concepts: DataFrame, sememe_table: DataFrame) -> DataFrame:
    """`(word1, word2, word, pos, define)`: senses of the unknown words of distinct pairs.

    Pairs of equal, null or empty words have none.
    """
    asked = word_pairs.where("word1 <> '' and word2 <> '' and word1 <> word2").select("word1", "word2").distinct()
    words = asked.select(F.explode(F.array("word1", "word2")).alias("word")).distinct()
    # A word has a handful of senses and at most three parts, so these arrays stay short.
    known = concepts.groupBy("word").agg(F.collect_set(F.struct("pos", "define")).alias("senses"))
    cut = split_unknown_words(words.join(known, "word", "left_anti"), concepts)
    parts = cut.select("word", F.posexplode("parts").alias("k", "part")).join(known.withColumnRenamed("word", "part"), "part", "left")
    parts = parts.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("k", "senses"))).alias("parts"))
    info = words.join(known, "word", "left").join(parts, "word", "left")
    rows = asked
    for n in (1, 2):
        rows = rows.join(info.toDF(f"word{n}", f"senses{n}", f"parts{n}"), f"word{n}")
    rows = rows.where("senses1 is null or senses2 is null")

    paths: dict[str, list[list[str]]] = {}
    for row in collect_bounded(sememe_table.where("chinese is not null").select("chinese", "path"), MAX_LEXICON_ROWS, "sememes"):
        paths.setdefault(row["chinese"], []).append(row["path"])
    shared = concepts.sparkSession.sparkContext.broadcast(paths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        composer = Composer(shared.value)
        listed = lambda senses: [(s["pos"], s["define"]) for s in senses or []]
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                pair = row["word1"], row["word2"]
                known = [listed(row[f"senses{n}"]) for n in (1, 2)]
                parts = [[listed(p["senses"]) for p in row[f"parts{n}"] or []] for n in (1, 2)]
                for word, senses in zip(pair, composer.compose_pair(known, parts), strict=True):
                    found += [(*pair, word, *sense) for sense in senses]
            names = [c.split()[0] for c in COMPOSED.split(", ")]
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names)

    return rows.mapInArrow(run, COMPOSED)


def guided_sense_pairs(word_pairs: DataFrame, table: DataFrame, composed: DataFrame) -> DataFrame:
    """Every sense of word1 with every sense of word2, unknown words with their guided senses."""
    asked = word_pairs.select("word1", "word2").distinct()
    parsed = concept_table(composed.select("word", "pos", "define").distinct())

    def senses(n: int) -> DataFrame:
        own = composed.where(F.col("word") == F.col(f"word{n}"))
        own = own.select("word1", "word2", F.col("pos").alias(f"pos{n}"), F.col("define").alias(f"define{n}"))
        own = own.join(side(parsed, n), [f"word{n}", f"pos{n}", f"define{n}"])
        return asked.join(side(table, n), f"word{n}").unionByName(own)

    return senses(1).join(senses(2), ["word1", "word2"]).dropDuplicates(["word1", "define1", "word2", "define2"])


__all__ = ["Composer", "guided_sense_pairs", "guided_senses"]
