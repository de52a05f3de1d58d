"""Judge URLs by rules and, where no rule fits, by gradient-boosted trees on lexical features.

Rules name a host and a path prefix; a rule fits its host and all subdomains, and the longest that
fits decides. The trees are trained on labelled URLs and see only the URL: length, depth, digit
ratio, character entropy, number of parameters, and how often labelled URLs are blocked that have the
same host suffix or a word of the host in common.

Defined results: a null url, or one without `://`, has an empty host and path and is judged by the
model; repeated rows are judged alike; without labelled URLs of both kinds the model allows
everything; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlode.llm.tables import stored

#: Labelled URLs that the trees are trained on, at most.
TRAINING_ROWS = 20_000
#: A URL that no rule fits is blocked from this probability on; kinds of labels weigh the same.
BLOCK_FROM = 0.8
FEATURES = ["url_length", "path_depth", "digit_ratio", "entropy", "parameters", "host_labels", "suffix_rate", "word_rate"]


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        return ((F.col("host") == self.host) | F.col("host").endswith("." + self.host)) & F.col("path").startswith(self.path)


def split_url(pages: DataFrame) -> DataFrame:
    """`(page_id, url, host, path)`; only A-Z is lower-cased in hosts."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    return pages.select("page_id", "url", F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias("path"))


def longest_rule(rules: Sequence[UrlRule], value) -> Column:
    """`value(rule)` of the longest fitting rule, else null; for rule lists that fit into one expression."""
    chain = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=lambda r: -len(r.name)):
        chain = chain.when(rule.fits(), F.lit(value(rule)))
    return chain


def host_suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def host_words(host: Column) -> Column:
    """The distinct words of a host, cut at dots and hyphens."""
    return F.array_distinct(F.split(host, "[.-]"))


def with_features(split: DataFrame, suffixes: DataFrame, words: DataFrame) -> DataFrame:
    """Add FEATURES to `(url, host, path)`; `suffixes` has `(suffix, suffix_rate)`, `words` `(word, rate)`.

    A host's `word_rate` is that of its most often blocked word, one half at least; it is looked up once
    for each distinct host.
    """
    hosts = split.select("host").distinct().select("host", F.explode(host_words(F.col("host"))).alias("word"))
    known = stored(hosts.join(words, "word").groupBy("host").agg(F.max("rate").alias("word_rate")), "url-hosts")
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.length(url)
    each = F.array_distinct(F.split(url, ""))
    share = lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.filter(each, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    return split.withColumn("suffix", host_suffix(F.col("host"))).join(suffixes, "suffix", "left").join(known, "host", "left").select(
        *split.columns,
        length.cast("double").alias("url_length"),
        F.size(F.split("path", "/")).cast("double").alias("path_depth"),
        F.when(length > 0, F.length(F.regexp_replace(url, "[^0-9]+", "")) / length).otherwise(0.0).alias("digit_ratio"),
        F.when(length > 0, entropy).otherwise(0.0).alias("entropy"),
        F.length(F.regexp_replace(url, "[^=]+", "")).cast("double").alias("parameters"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_labels"),
        F.coalesce("suffix_rate", F.lit(0.5)).alias("suffix_rate"),
        F.greatest("word_rate", F.lit(0.5)).alias("word_rate"),
    )


def train(labelled: DataFrame, seed: int = 7):
    """`(model, suffixes, words)` from `(url, host, path, blocked)`; no model if one kind of label is missing.

    The trees are fitted on TRAINING_ROWS at most; the rates of suffixes and words count all labelled URLs.
    A rate is smoothed towards one half, as if two more of its URLs had been labelled.
    """
    sample = stored(labelled.orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS), "url-labels")
    rate = (F.sum("blocked") + 1) / (F.count("*") + 2)
    suffixes = stored(labelled.groupBy(host_suffix(F.col("host")).alias("suffix")).agg(rate.alias("suffix_rate")), "url-suffixes")
    each = labelled.select("blocked", F.explode(host_words(F.col("host"))).alias("word"))
    words = stored(each.groupBy("word").agg(rate.alias("rate")), "url-words")
    rows, blocked = sample.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    if blocked in (0, rows):
        return None, suffixes, words
    weight = F.when(F.col("blocked") == 1, rows / blocked).otherwise(rows / (rows - blocked))
    trees = GBTClassifier(featuresCol="features", labelCol="blocked", weightCol="weight", maxIter=8, maxDepth=3, seed=seed)
    featured = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(sample, suffixes, words))
    return trees.fit(featured.select("features", F.col("blocked").cast("double"), weight.alias("weight"))), suffixes, words


def of_mixed_suffixes(labelled: DataFrame) -> DataFrame:
    """The labelled URLs whose host suffix has labels of both kinds."""
    suffix = host_suffix(F.col("host"))
    mixed = labelled.groupBy(suffix.alias("suffix")).agg(F.min("blocked").alias("least"), F.max("blocked").alias("most")).where("least < most")
    return labelled.join(stored(mixed.select("suffix"), "url-mixed-suffixes"), suffix == F.col("suffix"), "left_semi")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], labelled: DataFrame | None = None) -> DataFrame:
    """`(page_id, host, path, rule, verdict, blocked_probability)`, one row for each page.

    Without a table of labelled URLs, those that the rules decide are the labels. A rule speaks for
    its own paths only, so a suffix whose rules all say the same teaches nothing about its other pages;
    only suffixes with labels of both kinds are used then.
    """
    ruled = split_url(pages).withColumn("rule", longest_rule(rules, lambda r: r.name)).withColumn("ruled", longest_rule(rules, lambda r: r.verdict))
    if labelled is None:
        labelled = of_mixed_suffixes(ruled.where("ruled is not null").select("url", "host", "path", (F.col("ruled") == "block").cast("int").alias("blocked")))
    model, suffixes, words = train(labelled)
    if model is None:
        scored = ruled.withColumn("blocked_probability", F.lit(0.0))
    else:
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(ruled, suffixes, words))
        scored = model.transform(rows).withColumn("blocked_probability", vector_to_array("probability")[1])
    guessed = F.when(F.col("blocked_probability") >= BLOCK_FROM, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", guessed).alias("verdict"), "blocked_probability")
