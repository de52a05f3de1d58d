"""Judge documents by a cascade of quality rules, cheapest rejection first.

`text_measures` adds the counts that the rules read. `order_rules` runs each rule over a bounded
sample, takes its time and the share of rows it rejects, and sorts the rules by rejection per
cost. `first_failed` chains them into one CASE expression: a rule is evaluated only for documents
that passed all rules before it. The order changes the work, never the verdict.

Defined results: null and blank texts have no words and all counts are 0; repeated rows are judged
alike; an empty table gives no rows. Texts of any length are measured whole: the repeated windows
are found by sorting, never by comparing all pairs.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlode.llm.tables import SPACES, sampled, stored

#: Documents on which rules are timed; more only makes the order steadier.
SAMPLE_ROWS = 2000
#: Low bits of a window's code that hold its position; the rest is its hash.
POSITION = (1 << 31) - 1


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected."""

    name: str
    rejects: Column


def _neighbours_equal(array: str, key) -> Column:
    """Elements of a sorted array whose `key` equals that of the element before or after."""
    return F.filter(
        F.col(array),
        lambda x, i: F.coalesce(key(x) == key(F.get(F.col(array), i - 1)), F.lit(False))
        | F.coalesce(key(x) == key(F.get(F.col(array), i + 1)), F.lit(False)),
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """`(doc_id, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)` of each document.

    `n_repeat_words` counts the words inside three-word windows that the text holds twice or more.
    The windows' codes (33 bits of hash, then position) are sorted; equal neighbours are compared
    again by 64-bit hash, and the positions left are merged into runs of words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.trim(text, F.lit(SPACES))
    worded = docs.select(
        "doc_id",
        "text",
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(SPACES))) > 0).alias("lines"),
        F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")).alias("words"),
    )

    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(3)])

    counted = worded.select(
        "doc_id",
        "text",
        "word_chars",
        "n_symbols",
        "words",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(
            F.transform(
                F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                lambda w, i: window(i).bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long")),
            )
        ).alias("codes"),
    )
    kept = ["doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    alike = counted.select(*kept, "words", _neighbours_equal("codes", lambda c: F.shiftright(c, 31)).alias("alike"))
    place = lambda c: c.bitwiseAND(F.lit(POSITION)).cast("int")
    exact = alike.select(
        *kept, F.sort_array(F.transform("alike", lambda c: F.struct(window(place(c)).alias("h"), place(c).alias("at")))).alias("exact")
    )
    repeated = exact.select(*kept, _neighbours_equal("exact", lambda s: s["h"]).alias("repeated"))
    starts = repeated.select(*kept, F.sort_array(F.transform("repeated", lambda s: s["at"])).alias("starts"))
    covered = F.aggregate(
        F.transform("starts", lambda p, k: F.least(F.lit(3), F.coalesce(F.get(F.col("starts"), k + 1) - p, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return starts.select(*kept, covered.cast("long").alias("n_repeat_words"))


def standard_rules() -> list[Rule]:
    """Rules against symbol noise, shouting, table debris, repeated lines and odd word lengths."""
    text, words, chars = F.coalesce(F.col("text"), F.lit("")), F.col("n_words"), F.col("word_chars")
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    lines = F.length(F.regexp_replace(text, r"[^\n]+", "")) + 1
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * words),
        Rule("capitals", capitals > 0.3 * chars),
        Rule("few_letters", letters < 0.6 * chars),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.6 * lines),
        Rule("word_length", (chars < 2 * words) | (chars > 20 * words)),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected share per second, highest first, as found on a sample."""
    sample = stored(text_measures(sampled(docs, sample_rows)), "rule-sample")
    rows = max(sample.count(), 1)
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        worth[rule.name] = rejected / rows / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -worth[r.name])


def first_failed(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the document, else null; later rules aren't evaluated."""
    chain = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        chain = chain.when(rule.rejects, F.lit(rule.name))
    return chain


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The measures of each document with `base_failed`, `failed_rule` and `kept`.

    Documents under 50 words, or with over half their words in repeated windows, fail at once and
    never enter the cascade.
    """
    measured = text_measures(docs)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ordered = order_rules(docs, rules or standard_rules())
    judged = measured.withColumn("base_failed", base).withColumn("failed_rule", F.when(~F.col("base_failed"), first_failed(ordered)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()).drop("text")
