"""Cleaning expressions on small hand-made rows, odd ones included."""

from pyspark.sql import functions as F

from textlode.functions import text as tx
from textlode.sources.grant_files import decode_bytes


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first()["o"]


def test_half_width(spark):
    assert _one(spark, tx.to_half_width, "ＡＢ１　，！。") == "AB1 ,!。"
    assert _one(spark, tx.to_half_width, None) is None


def test_normalize(spark):
    assert _one(spark, tx.normalize_text, "Ｈｉ, 大数据 Привет é_1") == "hi大数据ривет_1"
    assert _one(spark, tx.normalize_text, None) == ""


def test_keep_chinese(spark):
    assert _one(spark, tx.keep_chinese, "ab 大数据，x") == "大数据"
    assert _one(spark, tx.keep_chinese, "Ab c") == "abc"
    assert _one(spark, tx.keep_chinese, None) is None


def test_trim(spark):
    assert _one(spark, tx.trim_text, "﻿　 词   ") == "词   ".rstrip("  ")
    assert _one(spark, tx.trim_text, " 词") == " 词"
    assert _one(spark, tx.trim_text, None) is None


def test_collapse_blank_lines(spark):
    assert _one(spark, tx.collapse_blank_lines, "a\n\n \n\nb") == "a\nb"
    assert _one(spark, tx.collapse_blank_lines, "a\r\n\r\n\r\nb\n  c") == "a\r\nb\n  c"


def test_section_status(spark):
    rows = [("x一、立项背景与意义AB二、研究内容与方案",), ("二、研究内容与方案一、立项背景与意义",), ("none",), ("一、立项背景与意义only",)]
    df = spark.createDataFrame(rows, "t string")
    section, status = tx.section_bounds(F.col("t"), "一、立项背景与意义", "二、研究内容与方案")
    out = [(r["s"], r["st"]) for r in df.select(section.alias("s"), status.alias("st")).collect()]
    assert out == [("AB", "ok"), (None, "end_before_start"), (None, "no_start"), (None, "no_end")]


def test_decode_bytes():
    # Made-up file contents for the decoder.
    assert decode_bytes(None)[2] == "empty"
    assert decode_bytes(b"")[2] == "empty"
    assert decode_bytes(b"\xef\xbb\xbf\xe4\xb8\xad")[:4] == ("text", "utf-8", "ok", "中")
    assert decode_bytes("中文".encode("gbk"))[1] == "gbk"
    assert decode_bytes(b"\xff\xff\xff")[2] == "undecodable"
    assert decode_bytes(b"\xd0\xcf\x11\xe0rest")[2] == "unsupported"
    assert decode_bytes(b"PK\x03\x04junk")[2] == "corrupt"
    html = "　<HTML><title>t</title><article>a<br/>b</article></html>".encode()
    assert decode_bytes(html)[:4] == ("html", "utf-8", "ok", "ab")


def test_tokenizers(spark):
    from textlode.operators import tokens

    df = spark.createDataFrame([(1, "Logistic,regression,models,are,neat"), (2, ""), (3, " A  b "), (4, "   ")], "id int, text string")
    ws = {r["id"]: r["tokens"] for r in tokens.tokenize_whitespace(df).collect()}
    assert ws == {1: ["logistic,regression,models,are,neat"], 2: [], 3: ["", "a", "", "b"], 4: []}
    rx = {r["id"]: r["tokens"] for r in tokens.regex_tokenize(df, "text").collect()}
    assert rx[1] == ["logistic", "regression", "models", "are", "neat"] and rx[2] == []
    terms = tokens.english_terms(spark.createDataFrame([("The Day of the Jackal 2 (1973)",)], "text string"), "text")
    assert terms.first()["terms"] == ["day", "jackal"]
    ngrams = tokens.word_ngrams(spark.createDataFrame([(["Hi", "I", "heard"],), (["x"],)], "t array<string>"), "t")
    assert [r["ngrams"] for r in ngrams.collect()] == [["Hi I", "I heard"], []]
    removed = tokens.remove_stop_words(
        spark.createDataFrame([(["I", "saw", "The", "red", "baloon"],)], "t array<string>"), "t", ["the", "i"], "k"
    )
    assert removed.first()["k"] == ["saw", "red", "baloon"]


def test_blank_lines_of_mixed_styles(spark):
    given = {"a\r\n\nb": "a\r\n\nb", "a\r\n\r\nb": "a\r\nb", "a\n \n\n b": "a\n b", "a\n\r\nb": "a\n\r\nb", "a\r\n\n\r\nb": "a\r\nb"}
    rows = spark.createDataFrame([(k,) for k in given], "t string").select("t", tx.collapse_blank_lines(F.col("t")).alias("c")).collect()
    assert {r["t"]: r["c"] for r in rows} == given
