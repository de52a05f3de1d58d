"""Section cutting, blank flags and regex extraction over document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.functions.text import is_blank, section_bounds, title_of

# Headings that open and close the research-background section of an application.
BACKGROUND_START = "一、立项背景与意义"
BACKGROUND_END = "二、研究内容与方案"
# Title label, lazily matched up to the discipline-code label.
TITLE_PATTERN = "项目名称[:：](.*?)学科代码"
# A phone-and-mail contact line.
CONTACT_PATTERN = "(?i)联系电话：([0-9-]+)\\s+邮箱：(\\S+)"


def extract_section(docs: DataFrame, start: str = BACKGROUND_START, end: str = BACKGROUND_END) -> DataFrame:
    """`(path, section, status)`: the text strictly between the first start and first end heading."""
    section, status = section_bounds(F.col("text"), start, end)
    return docs.select("path", section.alias("section"), status.alias("status"))


def extract_titled_section(
    docs: DataFrame,
    start: str = BACKGROUND_START,
    end: str = BACKGROUND_END,
    title_pattern: str = TITLE_PATTERN,
) -> DataFrame:
    """`(path, title, section, status)`; a missing section does not blank the title."""
    section, status = section_bounds(F.col("text"), start, end)
    return docs.select(
        "path",
        title_of(F.col("text"), title_pattern).alias("title"),
        section.alias("section"),
        status.alias("status"),
    )


def filter_blank(df: DataFrame, cols: list[str], how: str = "any") -> DataFrame:
    """Flag blank columns (`blank_<col>`) and a `keep` flag.

    With `how='any'` a row is kept only when no column is blank; with `'all'` it is
    dropped only when every column is blank.
    """
    flags = [is_blank(F.col(c)).alias(f"blank_{c}") for c in cols]
    out = df.select("*", *flags)
    blanks = [F.col(f"blank_{c}") for c in cols]
    if how == "any":
        keep = ~F.greatest(*blanks) if len(blanks) > 1 else ~blanks[0]
    elif how == "all":
        keep = ~F.least(*blanks) if len(blanks) > 1 else ~blanks[0]
    else:
        raise ValueError("how must be 'any' or 'all'")
    return out.withColumn("keep", keep)


def filter_blank_documents(titled: DataFrame, how: str = "any") -> DataFrame:
    """`(path, blank_title, blank_section, keep)` for each titled section row."""
    return filter_blank(titled, ["title", "section"], how).select("path", "blank_title", "blank_section", "keep")


def extract_contacts(docs: DataFrame, pattern: str = CONTACT_PATTERN) -> DataFrame:
    """Every non-overlapping contact match per path with its two groups, trimmed."""
    zipped = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(pattern), 0).alias("whole"),
        F.regexp_extract_all("text", F.lit(pattern), 1).alias("phone"),
        F.regexp_extract_all("text", F.lit(pattern), 2).alias("mail"),
    )
    return docs.select("path", F.posexplode(zipped).alias("match_no", "m")).select(
        "path",
        F.col("match_no").cast("int"),
        F.trim(F.col("m.whole")).alias("whole"),
        F.trim(F.col("m.phone")).alias("phone"),
        F.trim(F.col("m.mail")).alias("mail"),
    )


def extract_latin_words(docs: DataFrame) -> DataFrame:
    """Every run of ASCII letters per path, its 0-based position, and whether it is the last."""
    words = docs.select("path", F.regexp_extract_all("text", F.lit("[A-Za-z]+"), 0).alias("w"))
    return words.select("path", F.size("w").alias("n"), F.posexplode("w").alias("match_no", "word")).select(
        "path",
        F.col("match_no").cast("int"),
        "word",
        (F.col("match_no") == F.col("n") - 1).alias("is_last"),
    )


def count_containing(lines: DataFrame, needles: list[str], col: str = "line") -> DataFrame:
    """Per needle, how many rows contain it (case-sensitive), computed in one pass."""
    counts = lines.agg(
        *[F.count_if(F.contains(F.col(col), F.lit(n))).alias(f"c{i}") for i, n in enumerate(needles)]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"c{i}").alias("n_lines")) for i, n in enumerate(needles)])
    )
    return counts.select(stacked.alias("s")).select("s.needle", F.col("s.n_lines").cast("long").alias("n_lines"))
