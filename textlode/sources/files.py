"""Readers for the file layouts the original jobs consumed: text lines, whole files, folders of
mixed documents, labelled vectors, rating and catalogue records, and lexicon XML.

Each returns a DataFrame in the same shape as the corresponding table, so every job in
`textlode.plans` can run on files as well as on tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlode.session import broadcast_if_small
from textlode.sources.grant_files import decode_rows


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """`(path, line_no, line)`: one row per text line, numbered per file from 1.

    Large files are read in splits, by several tasks at once. A first pass counts the lines of each
    split, so that every split knows how many lines come before it.
    """
    place = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")
    # Within a split, the ids go up by one from line to line.
    lines = spark.read.option("lineSep", "\n").text(path).select(*place, F.monotonically_increasing_id().alias("id"), "value")
    splits = lines.groupBy("path", "start").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("offset"))
    numbered = lines.join(broadcast_if_small(offsets), ["path", "start"])
    return numbered.select("path", (F.col("id") + F.col("offset")).cast("int").alias("line_no"), F.regexp_replace("value", "\r\\z", "").alias("line"))


def read_whole_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """`(path, format, encoding, status, text)`: every file under `path`, decoded like deliveries.

    Empty files and files whose names start with `_` or `.` are skipped by the file source;
    a file that cannot be decoded gets a status instead of failing the job.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select("path", "content")
    )
    return decode_rows(raw).select("path", "format", "encoding", "status", "text")


def read_labeled_lines(spark: SparkSession, path: str) -> DataFrame:
    """`(line_id, path, line_no, line)` of `label,tok tok ...` files, ready for `read_labeled_news`."""
    lines = read_lines(spark, path)
    return lines.select(
        F.xxhash64("path", "line_no").alias("line_id"), "path", "line_no", "line"
    ).where(F.col("line") != "")


def read_vectors(spark: SparkSession, path: str, label_sep: str | None = ",", feature_sep: str = " ") -> DataFrame:
    """`(label, features)` from `label<label_sep>f f f` lines; `label_sep=None` reads unlabelled `f f f`.

    Use `label_sep='\\t'` and `feature_sep='\\t'` for tab-separated rows with the label first.
    """
    text = spark.read.text(path).where(F.trim("value") != "")
    if label_sep is None:
        label = F.lit(None).cast("double")
        body = F.col("value")
    else:
        cut = F.instr("value", label_sep)
        label = F.col("value").substr(F.lit(1), cut - 1).try_cast("double")
        body = F.col("value").substr(cut + len(label_sep), F.lit(1 << 30))
    parts = F.filter(F.split(F.trim(body), _regex_quote(feature_sep) + "+", -1), lambda x: x != "")
    return text.select(label.alias("label"), F.transform(parts, lambda x: x.try_cast("double")).alias("features"))


def read_named_vectors(spark: SparkSession, path: str) -> DataFrame:
    """`(name, features)` from `name,f<TAB>f<TAB>f` lines; the name ends at the last comma, an empty one is null."""
    text = spark.read.option("lineSep", "\n").text(path)
    cut = F.char_length("value") - F.char_length(F.substring_index("value", ",", -1))
    name = F.col("value").substr(F.lit(1), cut - 1)
    numbers = F.filter(F.split(F.substring_index("value", ",", -1), "\t"), lambda x: x != "")
    return text.select(F.when(name != "", name).alias("name"), F.transform(numbers, lambda x: x.cast("double")).alias("features"))


def write_named_vectors(points: DataFrame, path: str) -> None:
    """Write `(name, features)` as `name,f<TAB>f<TAB>f` lines; names must not hold line breaks."""
    numbers = F.array_join(F.transform("features", lambda x: x.cast("string")), "\t")
    points.select(F.concat(F.coalesce("name", F.lit("")), F.lit(","), numbers).alias("value")).write.text(path)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in sep)


RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"


def read_ratings_file(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """`(user_id, item_id, rating, ts)` from `user<sep>item<sep>rating<sep>epoch` records.

    Unparsable fields become null, to be quarantined by rating validation.
    """
    return spark.read.option("sep", sep).option("mode", "PERMISSIVE").schema(RATING_SCHEMA).csv(path)


def read_items_file(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """`(film_id, title, genres)` from `id<sep>title<sep>genres` records; later fields are ignored."""
    text = spark.read.text(path).where(F.col("value") != "")
    parts = F.split("value", _regex_quote(sep), -1)
    return text.select(
        F.element_at(parts, 1).try_cast("bigint").alias("film_id"),
        F.element_at(parts, 2).alias("title"),
        F.try_element_at(parts, F.lit(3)).alias("genres"),
    )


def read_concepts_xml(spark: SparkSession, paths: list[str]) -> DataFrame:
    """`(word, pos, define, src)` from `<c w= p= d=/>` elements; the first file is the base lexicon.

    Plain or gzipped XML; later files add user senses (`src = 'user'`).
    """
    frames = []
    for i, path in enumerate(paths):
        df = (
            spark.read.format("xml")
            .option("rowTag", "c")
            .schema("_w STRING, _p STRING, _d STRING")
            .load(path)
            .select(
                F.col("_w").alias("word"),
                F.col("_p").alias("pos"),
                F.col("_d").alias("define"),
                F.lit("base" if i == 0 else "user").alias("src"),
            )
        )
        frames.append(df)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def read_sememes_xml(spark: SparkSession, path: str) -> DataFrame:
    """`(id, name)` from `<sememe cn= id=/>` elements of plain or gzipped XML."""
    return (
        spark.read.format("xml")
        .option("rowTag", "sememe")
        .schema("_id STRING, _cn STRING")
        .load(path)
        .select(F.col("_id").alias("id"), F.col("_cn").alias("name"))
    )
