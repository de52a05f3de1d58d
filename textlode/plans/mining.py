"""Corpus-mining jobs: hot words, TF-IDF, keywords, fingerprints, duplicates, clustering.

Each takes `(spark, root)` and reads the delivered files and word lists under `root`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlode.operators import candidates, simhash, similarity, terms, topics
from textlode.plans.corpus import current_sections, prepared_ok, segment_corpus_fine, segmenter_for
from textlode.plans.reports import output_dir, report, write_and_read
from textlode.session import ensure_checkpoint_dir, table
from textlode.sources import grant_files as gf

HOT_WORDS_K = 300
KEYWORDS_K = 20
KEYWORDS_MIN_DF = 2
HOT_TFIDF_K = 40
VOCABULARY_BUCKETS = 10000
LONG_WORD = 5
TOP_TERMS_K = 10
NEAR_DISTANCE = 3
NEIGHBOURS_K = 20


def hot_words(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The 300 most frequent words over all ok sections; the ranked list is written out."""
    folder = output_dir(spark, "hot_words", out_dir)
    ranked = terms.hot_words(prepared_ok(spark, root), HOT_WORDS_K)
    return write_and_read(ranked, folder, "hot_words")


def approx_hot_words(spark: SparkSession, root: str) -> DataFrame:
    """Hot words estimated from a frequent-items sketch."""
    return terms.approx_hot_words(prepared_ok(spark, root), HOT_WORDS_K)


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Raw tf times smoothed IDF for every term of every ok document."""
    return terms.tfidf_weights(prepared_ok(spark, root).select("path", "tokens"))


def hashed_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts per document and hash bucket (10,000 buckets)."""
    return terms.hashed_term_counts(prepared_ok(spark, root), VOCABULARY_BUCKETS)


def bucket_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words sharing each hash bucket."""
    return terms.bucket_vocabulary(prepared_ok(spark, root), VOCABULARY_BUCKETS)


def doc_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Each document's top 20 TF-IDF keywords; terms in fewer than 2 documents weigh 0."""
    return terms.doc_keywords(tfidf_weights(spark, root), KEYWORDS_K, KEYWORDS_MIN_DF)


def hot_words_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Top 40 terms by summed keyword weight."""
    return terms.hot_words_tfidf(doc_keywords(spark, root), HOT_TFIDF_K)


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Per document, counts of fine-segmented words of at least five characters."""
    return terms.term_frequencies(segment_corpus_fine(spark, root), LONG_WORD)


def top_terms_per_doc(spark: SparkSession, root: str) -> DataFrame:
    """Each document's ten most frequent long words."""
    return terms.top_terms(term_frequencies(spark, root), TOP_TERMS_K)


def _fingerprints(spark: SparkSession, root: str) -> DataFrame:
    # Read several times by the pair and family jobs, so materialised once.
    return simhash.fingerprints(prepared_ok(spark, root).select("path", "tokens")).checkpoint()


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """128-bit SimHash of each ok document, as 32 hex digits."""
    return simhash.fingerprint_hex(simhash.fingerprints(prepared_ok(spark, root).select("path", "tokens")))


def near_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All document pairs whose fingerprints differ in at most three bits."""
    return simhash.near_duplicate_pairs(_fingerprints(spark, root), NEAR_DISTANCE)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the near-duplicate pairs."""
    return simhash.near_duplicate_groups(simhash.near_duplicate_links(_fingerprints(spark, root), NEAR_DISTANCE))


def org_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per institution: current, readable, duplicated, cross-institution and re-delivered paths."""
    files = table(spark, root, "grant_files")
    current = gf.pick_current(files).select("path", "org_id", "versions").checkpoint()
    prepared = prepared_ok(spark, root)
    ok_paths = prepared.select("path").withColumn("ok", F.lit(1))
    fps = simhash.fingerprints(prepared.select("path", "tokens")).checkpoint()
    groups = simhash.near_duplicate_groups(simhash.near_duplicate_links(fps, NEAR_DISTANCE))
    member = groups.join(current.select("path", "org_id"), "path")
    orgs_per_group = member.groupBy("group_id").agg(F.count_distinct("org_id").alias("n_orgs"))
    flagged = member.join(orgs_per_group, "group_id").select(
        "path", F.lit(1).alias("dup"), (F.col("n_orgs") > 1).cast("int").alias("cross")
    )
    rows = current.join(ok_paths, "path", "left").join(flagged, "path", "left")
    return rows.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count("ok").alias("n_ok"),
        F.count("dup").alias("n_duplicates"),
        F.coalesce(F.sum("cross"), F.lit(0)).cast("long").alias("n_cross_org"),
        F.count_if(F.col("versions") > 1).alias("n_redelivered"),
    )


def document_similarity_topk(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each document's 20 most similar others by TF-IDF cosine; the neighbour table is written out."""
    folder = output_dir(spark, "document_similarity_topk", out_dir)
    weights = terms.tfidf_weights(prepared_ok(spark, root).select("path", "tokens"))
    return write_and_read(similarity.document_similarity_topk(weights, NEIGHBOURS_K), folder, "neighbours")


def dictionary_candidates(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Recurring strings in the gaps between dictionary words, for the next word list; the list is written out."""
    folder = output_dir(spark, "dictionary_candidates", out_dir)
    seg = segmenter_for(table(spark, root, "dict_entries"))
    sections = current_sections(table(spark, root, "grant_files"))
    docs = sections.select("path", seg.cut_all(seg.clean(F.col("section"))).alias("tokens"))
    letters = "".join(sorted({t for t in (*seg.terms, *seg.stop_words) if len(t) == 1}))
    return write_and_read(candidates.dictionary_candidates(docs, letters), folder, "candidates")


def keyword_links(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keywords that occur together in applications, and how strongly they belong together; the links are written out."""
    folder = output_dir(spark, "keyword_links", out_dir)
    keywords = doc_keywords(spark, root).where("weight > 0").checkpoint()
    return write_and_read(topics.keyword_links(keywords), folder, "links")


def reused_text(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How much of each application's background section stood in earlier ones; the reused passages are written out."""
    folder = output_dir(spark, "reused_text", out_dir)
    files = table(spark, root, "grant_files")
    ensure_checkpoint_dir(spark)
    since = files.groupBy("path").agg(F.min("received_at").alias("since"))
    sections = current_sections(files).join(since, "path").checkpoint()
    found = topics.passages(sections).checkpoint()
    reused = write_and_read(topics.reused_passages(found), folder, "passages")
    return topics.reuse_report(sections, found, reused)


def rising_words(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per quarter, the twenty words whose share of applications grew most; the lists are written out."""
    folder = output_dir(spark, "rising_words", out_dir)
    return write_and_read(topics.rising_words(prepared_ok(spark, root)), folder, "rising")


def write_segmented_corpus(spark: SparkSession, root: str, out_dir: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Write `category,tokens` lines (category = third path segment) as text files."""
    folder = output_dir(spark, "write_segmented_corpus", out_dir)
    ok = prepared_ok(spark, root)
    lines = ok.select(
        "path",
        F.concat(F.element_at(F.split("path", "/"), 3), F.lit(","), F.array_join("tokens", " ")).alias("line"),
    )
    lines.select(F.col("line").alias("value")).write.mode(mode).text(os.path.join(folder, "lines"))
    return lines


def cluster_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """k-means (k = 20) over hashed TF-IDF; centres are saved and the total cost reported."""
    from textlode.operators.clustering import cluster_hashed

    folder = output_dir(spark, "cluster_documents", out_dir)
    docs = prepared_ok(spark, root).select("path", "tokens")
    assigned, cost = cluster_hashed(docs, folder, k=20, max_iter=20, num_buckets=VOCABULARY_BUCKETS)
    report(spark, folder, "cost", {"total_cost": cost})
    return assigned
