"""Lexicon jobs: word lists, senses, sememes, and word, sense and sentence similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlode.functions.text import trim_text as trim_col
from textlode.operators import lexicon as lx
from textlode.operators import guided
from textlode.operators import senses as sn
from textlode.operators import thesaurus
from textlode.plans.corpus import segmenter_for
from textlode.plans.reports import output_dir, write_and_read
from textlode.session import ensure_checkpoint_dir, table
from textlode.sources.dictionary import read_dictionary as read_dictionary_table


def read_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The segmentation dictionary and stop list as `(term, role)` rows."""
    return read_dictionary_table(table(spark, root, "dict_entries"))


def _concepts(spark: SparkSession, root: str) -> DataFrame:
    return lx.read_concepts(table(spark, root, "concepts"))


def _sememes(spark: SparkSession, root: str) -> DataFrame:
    return lx.read_sememes(table(spark, root, "sememes"))


def read_concepts(spark: SparkSession, root: str) -> DataFrame:
    """Unique senses per (word, define), base file first."""
    return _concepts(spark, root)


def read_sememes(spark: SparkSession, root: str) -> DataFrame:
    """The sememe forest with names, parent, depth and root."""
    return _sememes(spark, root)


def _table(spark: SparkSession, root: str) -> DataFrame:
    return lx.concept_table(_concepts(spark, root))


def concept_table(spark: SparkSession, root: str) -> DataFrame:
    """Every definition parsed into its sememe items."""
    return _table(spark, root)


def lexicon_types(spark: SparkSession, root: str) -> DataFrame:
    """Type of every sense and every sememe."""
    return lx.lexicon_types(_concepts(spark, root), table(spark, root, "sememes"))


def concept_sememes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bare sememes per sense."""
    return lx.concept_sememes(_table(spark, root))


def _asked_words(spark: SparkSession, root: str) -> DataFrame:
    pairs = table(spark, root, "word_pairs")
    words = pairs.select(trim_col(F.col("word1")).alias("word")).unionByName(
        pairs.select(trim_col(F.col("word2")).alias("word"))
    )
    return words.where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def lookup_concepts(spark: SparkSession, root: str) -> DataFrame:
    """For each asked word: known or not, and its number of senses."""
    return lx.lookup_concepts(_asked_words(spark, root), _concepts(spark, root))


def _trimmed_pairs(spark: SparkSession, root: str) -> DataFrame:
    pairs = table(spark, root, "word_pairs")
    return pairs.select(
        "pair_id", trim_col(F.col("word1")).alias("word1"), trim_col(F.col("word2")).alias("word2")
    )


def _known_pairs(spark: SparkSession, root: str) -> DataFrame:
    words = _concepts(spark, root).select("word").distinct()
    p = _trimmed_pairs(spark, root)
    return (
        p.join(words.withColumnRenamed("word", "word1"), "word1", "left_semi")
        .join(words.withColumnRenamed("word", "word2"), "word2", "left_semi")
        .select("word1", "word2")
        .distinct()
    )


def _sense_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = _table(spark, root)
    return sn.sense_pairs(_known_pairs(spark, root), t, t)


def taxonomy_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of the Chinese names of the main sememes of asked word pairs."""
    sp = _sense_pairs(spark, root)
    names = sp.select(
        F.expr("substring(main1, instr(main1, '|') + 1)").alias("a"),
        F.expr("substring(main2, instr(main2, '|') + 1)").alias("b"),
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return lx.name_similarity(names, _sememes(spark, root))


def sememe_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of sememe items of asked word pairs, field with field."""
    sp = _sense_pairs(spark, root)
    pairs = sp.select(F.col("main1").alias("x"), F.col("main2").alias("y"))
    for f in sn.FIELDS:
        pairs = pairs.unionByName(
            sp.select(F.explode(f"{f}1").alias("x"), f"{f}2").select("x", F.explode(f"{f}2").alias("y"))
        )
    pairs = pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return lx.sememe_similarity(pairs, _sememes(spark, root))


def concept_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of every sense pair of asked word pairs whose words are both known."""
    return sn.concept_similarity(_sense_pairs(spark, root), _sememes(spark, root))


def split_unknown_words(spark: SparkSession, root: str) -> DataFrame:
    """Unknown asked words cut into known parts from the right."""
    looked = lx.lookup_concepts(_asked_words(spark, root), _concepts(spark, root))
    unknown = looked.where(~F.col("known")).select("word")
    return sn.split_unknown_words(unknown, _concepts(spark, root))


def compose_concepts(spark: SparkSession, root: str) -> DataFrame:
    """Composed senses of unknown asked words."""
    return sn.compose_concepts(split_unknown_words(spark, root), _table(spark, root))


def _all_senses(spark: SparkSession, root: str, words: DataFrame) -> DataFrame:
    """Lexicon senses plus composed senses of those `words` that the lexicon lacks, parsed."""
    known = _concepts(spark, root).select("word", "pos", "define", "src")
    unknown = words.join(known, "word", "left_anti")
    composed = sn.compose_concepts(sn.split_unknown_words(unknown, known), _table(spark, root)).withColumn("src", F.lit("composed"))
    return lx.concept_table(known.unionByName(composed.select("word", "pos", "define", "src")))


def word_similarity(spark: SparkSession, root: str) -> DataFrame:
    """`(pair_id, word1, word2, score)`: best sense-pair similarity.

    Senses of unknown words are composed in the light of the word they are compared with.
    """
    pairs, sememes = _trimmed_pairs(spark, root), _sememes(spark, root)
    composed = guided.guided_senses(pairs, _concepts(spark, root), sememes).checkpoint()
    return best_sense_scores(pairs, guided.guided_sense_pairs(pairs, _table(spark, root), composed), sememes)


def guided_concepts(spark: SparkSession, root: str) -> DataFrame:
    """`(pair_id, word, pos, define)`: the senses that each pair's unknown words take from the other word."""
    pairs = _trimmed_pairs(spark, root)
    composed = guided.guided_senses(pairs, _concepts(spark, root), _sememes(spark, root))
    return pairs.join(composed, ["word1", "word2"]).select("pair_id", "word", "pos", "define")


def word_pair_scores(pairs: DataFrame, senses: DataFrame, sememes: DataFrame) -> DataFrame:
    """Score `(pair_id, word1, word2)`: 1 for equal words, else the best sense-pair score, else 0."""
    distinct = pairs.select("word1", "word2").where(F.col("word1").isNotNull() & F.col("word2").isNotNull()).distinct()
    return best_sense_scores(pairs, sn.sense_pairs(distinct, senses, senses), sememes)


def best_sense_scores(pairs: DataFrame, sense_pairs: DataFrame, sememes: DataFrame) -> DataFrame:
    """Add `score` to `(word1, word2)` rows from the sense pairs of their words."""
    sense_scores = sn.concept_similarity(sense_pairs, sememes)
    best = sense_scores.groupBy("word1", "word2").agg(F.max("score").alias("best"))
    return pairs.join(best, ["word1", "word2"], "left").select(
        *[c for c in pairs.columns],
        F.when(F.col("word1") == F.col("word2"), F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def related_words(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """For every word of the lexicon, the ten closest in meaning; the thesaurus is written out."""
    folder = output_dir(spark, "related_words", out_dir)
    return write_and_read(thesaurus.related_words(_table(spark, root), _sememes(spark, root)), folder, "thesaurus")


def sentence_similarity_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Greedy word matching of sentence pairs with word scores from the lexicon."""
    seg = segmenter_for(table(spark, root, "dict_entries"))
    sp = table(spark, root, "sentence_pairs").select(
        "pair_id", seg.segment(F.col("left_text")).alias("left"), seg.segment(F.col("right_text")).alias("right")
    )
    cells = sp.select("pair_id", F.posexplode("left").alias("i", "word1"), "right").select(
        "pair_id", "i", "word1", F.posexplode("right").alias("j", "word2")
    )
    # Each step reads the one before several times; as one plan they would fill the driver's memory.
    ensure_checkpoint_dir(spark)
    words = cells.select("word1", "word2").distinct().checkpoint()
    asked = words.select(F.explode(F.array("word1", "word2")).alias("word")).distinct()
    senses = _all_senses(spark, root, asked).checkpoint()
    scores = word_pair_scores(words, senses, _sememes(spark, root)).checkpoint()
    scored = cells.join(scores, ["word1", "word2"]).where(F.col("score") > 0)
    per_pair = scored.groupBy("pair_id").agg(F.collect_list(F.struct("score", "i", "j")).alias("cells"))
    full = sp.join(per_pair, "pair_id", "left")
    m = F.size("left")
    n = F.size("right")
    total = lx.greedy_set_score(F.coalesce(F.col("cells"), F.array()), m, n) * F.greatest(m, n)
    return full.select(
        "pair_id",
        m.alias("n_left"),
        n.alias("n_right"),
        F.when((m == 0) | (n == 0), F.lit(0.0)).otherwise(2.0 * total / (m + n)).alias("score"),
    )




# Reference SQL (DuckDB dialect, tables registered under their names) stating what some of
# the jobs above return; the test suite compares the jobs with it.
READ_DICTIONARY_SQL = """
SELECT DISTINCT regexp_replace(replace(term, chr(65279), ''), '^\\s+|\\s+$', '', 'g') AS term,
       CASE WHEN list_name IN ('ext_main', 'ext_domain') THEN 'dictionary' ELSE 'stop' END AS role
FROM dict_entries
WHERE list_name IN ('ext_main', 'ext_domain', 'stop_general', 'stop_domain')
  AND regexp_replace(replace(term, chr(65279), ''), '^\\s+|\\s+$', '', 'g') <> ''
"""

READ_CONCEPTS_SQL = """
SELECT word, first(pos ORDER BY (src <> 'base'), pos) AS pos, define,
       first(src ORDER BY (src <> 'base'), pos) AS src
FROM concepts GROUP BY word, define
"""

READ_SEMEMES_SQL = """
SELECT id,
       CASE WHEN strpos(name, '|') > 0 THEN split_part(name, '|', 1) ELSE name END AS english,
       CASE WHEN strpos(name, '|') > 0 THEN substr(name, strpos(name, '|') + 1) END AS chinese,
       CASE WHEN len(string_split(id, '-')) > 1
            THEN array_to_string(string_split(id, '-')[1:len(string_split(id, '-')) - 1], '-') END AS parent,
       CAST(len(string_split(id, '-')) AS INTEGER) AS depth,
       CAST(string_split(id, '-')[1] AS INTEGER) AS root,
       string_split(id, '-') AS path
FROM sememes
"""

LEXICON_TYPES_SQL = f"""
WITH c AS ({READ_CONCEPTS_SQL})
SELECT 'concept' AS kind, word, define AS item,
       CASE WHEN contains(lower(define), '=') THEN 'event'
            WHEN contains(lower(define), 'avalue|属性值') THEN 'attribute_value'
            WHEN contains(lower(define), 'qvalue|数量值') THEN 'quantity_value'
            WHEN contains(lower(define), 'attribute|属性') THEN 'attribute'
            WHEN contains(lower(define), 'quantity|数量') THEN 'quantity'
            WHEN contains(lower(define), 'unit|') THEN 'unit'
            WHEN contains(define, '%') THEN 'part'
            ELSE 'ordinary' END AS type
FROM c
UNION ALL
SELECT 'sememe', NULL, id,
       CASE substr(id, 1, 1) WHEN '1' THEN 'event' WHEN '2' THEN 'entity' WHEN '3' THEN 'attribute'
            WHEN '4' THEN 'quantity' WHEN '5' THEN 'attribute_value' WHEN '6' THEN 'quantity_value'
            WHEN '7' THEN 'secondary_feature' WHEN '8' THEN 'syntax' WHEN '9' THEN 'role' ELSE 'unknown' END
FROM sememes
"""
