"""File readers: round trips through small files written by the test."""

import gzip
import os

from pyspark.sql import functions as F

from textlode.sources import files as fr
from textlode.sources.news import read_labeled_news


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_lines_and_whole_files(spark, scratch):
    # Made-up documents in several encodings.
    _write(f"{scratch}/docs/a.txt", "第一行\r\n第二行\n\n末行\n".encode())
    _write(f"{scratch}/docs/sub/b.txt", "中文".encode("gbk"))
    _write(f"{scratch}/docs/sub/c.doc", b"\xd0\xcf\x11\xe0xxxx")
    lines = sorted((os.path.basename(r["path"]), r["line_no"], r["line"]) for r in fr.read_lines(spark, f"{scratch}/docs/a.txt").collect())
    assert lines == [("a.txt", 1, "第一行"), ("a.txt", 2, "第二行"), ("a.txt", 3, ""), ("a.txt", 4, "末行")]
    whole = {os.path.basename(r["path"]): (r["encoding"], r["status"], r["text"]) for r in fr.read_whole_files(spark, f"{scratch}/docs").collect()}
    assert whole["b.txt"] == ("gbk", "ok", "中文")
    assert whole["c.doc"][1] == "unsupported"
    assert whole["a.txt"][2].startswith("第一行")


def test_lines_of_split_files_keep_their_numbers(spark, scratch):
    # Made-up lines; splits of 200 bytes cut through them.
    texts = {f"{n}.txt": [f"{n} line {i} " + "x" * (i * 7 % 90) for i in range(n)] for n in (1, 40, 700)}
    for name, lines in texts.items():
        _write(f"{scratch}/docs/{name}", "\r\n".join(lines).encode() + b"\n" * (len(lines) % 3))
    settings = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = fr.read_lines(spark, f"{scratch}/docs")
        assert found.rdd.getNumPartitions() > 50
        got = sorted((os.path.basename(r["path"]), r["line_no"], r["line"]) for r in found.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = [(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines + [""] * max(0, len(lines) % 3 - 1), 1)]
    assert got == sorted(want)


def test_labeled_lines(spark, scratch):
    # Made-up labelled, segmented lines.
    _write(f"{scratch}/news/part.txt", "1,足球 比赛\n２, 选举\nx,词\n没有逗号\n".encode())
    parsed = read_labeled_news(fr.read_labeled_lines(spark, f"{scratch}/news/part.txt"))
    got = sorted((r["status"], r["label"], tuple(r["tokens"] or [])) for r in parsed.collect())
    assert got == [("bad_label", None, ()), ("no_label", None, ()), ("ok", 1, ("足球", "比赛")), ("ok", 2, ("选举",))]


def test_vectors_ratings_items(spark, scratch):
    _write(f"{scratch}/vec.txt", b"1,0.5 2 3\n0,1  4 5\n\n")
    _write(f"{scratch}/tab.txt", b"1\t0.5\t2\n")
    _write(f"{scratch}/ratings.dat", b"1::10::4::978300760\n2::11::x::978300761\n")
    _write(f"{scratch}/movies.dat", "10::Film (1999)::Drama|War\n11::Other (2001)\n".encode())
    v = [(r["label"], r["features"]) for r in fr.read_vectors(spark, f"{scratch}/vec.txt").collect()]
    assert v == [(1.0, [0.5, 2.0, 3.0]), (0.0, [1.0, 4.0, 5.0])]
    t = fr.read_vectors(spark, f"{scratch}/tab.txt", "\t", "\t").first()
    assert (t["label"], t["features"]) == (1.0, [0.5, 2.0])
    r = [tuple(x) for x in fr.read_ratings_file(spark, f"{scratch}/ratings.dat").collect()]
    assert r == [(1, 10, 4.0, 978300760), (2, 11, None, 978300761)]
    m = [tuple(x) for x in fr.read_items_file(spark, f"{scratch}/movies.dat").collect()]
    assert m == [(10, "Film (1999)", "Drama|War"), (11, "Other (2001)", None)]


def test_lexicon_xml(spark, scratch):
    # A made-up two-file lexicon and sememe list.
    _write(f"{scratch}/base.xml.gz", gzip.compress('<r><c w="狗" p="N" d="animal|兽"/><c w="和" p="CONJ" d="{and|和}"/></r>'.encode()))
    _write(f"{scratch}/user.xml", '<r><c w="馆" p="N" d="place|场所"/></r>'.encode())
    _write(f"{scratch}/sememes.xml.gz", gzip.compress('<r><sememe cn="animal|兽" id="2-1-2"/></r>'.encode()))
    c = sorted(tuple(x) for x in fr.read_concepts_xml(spark, [f"{scratch}/base.xml.gz", f"{scratch}/user.xml"]).collect())
    assert c == [("和", "CONJ", "{and|和}", "base"), ("狗", "N", "animal|兽", "base"), ("馆", "N", "place|场所", "user")]
    s = [tuple(x) for x in fr.read_sememes_xml(spark, f"{scratch}/sememes.xml.gz").collect()]
    assert s == [("2-1-2", "animal|兽")]
