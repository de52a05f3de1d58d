"""Guided composition on a tiny made-up lexicon whose senses can be worked out by hand."""

import os

import pytest
from textlode.operators.guided import guided_sense_pairs, guided_senses
from textlode.plans.lexicon import sentence_similarity_lexicon

# A made-up sememe forest and word-sense list.
SEMEMES = [("1", "event|事件"), ("1-1", "teach|教"), ("1-2", "study|学"), ("2", "thing|实体"),
           ("2-1", "life|生物"), ("2-1-1", "human|人"), ("2-1-2", "animal|兽"), ("2-2", "place|场所")]
CONCEPTS = [("教师", "N", "human|人,*teach|教", "base"), ("学生", "N", "human|人,*study|学", "base"),
            ("狗", "N", "animal|兽", "base"), ("馆", "N", "place|场所", "base"), ("学习", "V", "study|学", "base"),
            ("学校", "N", "place|场所,*study|学", "base"), ("和", "CONJ", "{and|和}", "base")]


def _pairs(spark, *pairs):
    return spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "pair_id long, word1 string, word2 string")


def test_sentence_scores_need_no_word_pairs(spark, sf001, scratch):
    """Unknown words of sentences get senses of their own, whatever the table of word pairs holds."""
    want = sorted(map(tuple, sentence_similarity_lexicon(spark, sf001).collect()))
    for name in ("sentence_pairs", "dict_entries", "concepts", "sememes"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert sorted(map(tuple, sentence_similarity_lexicon(spark, scratch).collect())) == want
    assert any(score > 0 for *_, score in want)
