"""Labelled, already segmented news lines: `label,tok tok ...`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.functions.text import strip_unicode_space

# Class ids of the news corpus and their names.
CLASS_NAMES = {
    0: "transport",
    1: "sports",
    2: "military",
    3: "medicine",
    4: "politics",
    5: "education",
    6: "environment",
    7: "economy",
    8: "arts",
    9: "computing",
}

_FULL_DIGITS = "０１２３４５６７８９"
_ASCII_DIGITS = "0123456789"


def read_labeled_news(news_lines: DataFrame) -> DataFrame:
    """`(line_id, label, tokens, status, text)`: the line cut at its first comma.

    The label (full-width digits mapped to ASCII, white space trimmed) must be one digit
    0-9; `status` is 'ok', 'no_label' (no comma or empty line) or 'bad_label'. `tokens`
    splits the rest at spaces, dropping empty pieces; `text` keeps the raw rest for the
    tokenizers. label, tokens and text are null unless ok.
    """
    line = F.col("line")
    comma = F.instr(line, ",")
    raw_label = F.substring_index(line, ",", 1)
    label = strip_unicode_space(F.translate(raw_label, _FULL_DIGITS, _ASCII_DIGITS))
    rest = F.expr("substring(line, instr(line, ',') + 1)")
    status = (
        F.when((comma == 0) | (line == ""), F.lit("no_label"))
        .when(label.rlike("^[0-9]$"), F.lit("ok"))
        .otherwise(F.lit("bad_label"))
    )
    ok = status == "ok"
    tokens = F.filter(F.split(rest, " ", -1), lambda t: t != "")
    return news_lines.select(
        "line_id",
        F.when(ok, label.cast("int")).alias("label"),
        F.when(ok, tokens).alias("tokens"),
        status.alias("status"),
        F.when(ok, rest).alias("text"),
        "path",
        "line_no",
    )


def write_labeled_news(parsed: DataFrame, out_dir: str) -> None:
    """Valid lines to `out_dir/train`; invalid ones with path, line_no and status to `out_dir/quarantine`."""
    parsed.where("status = 'ok'").select("line_id", "label", "tokens").write.mode("errorifexists").parquet(
        os.path.join(out_dir, "train")
    )
    parsed.where("status <> 'ok'").select("line_id", "path", "line_no", "status").write.mode("errorifexists").parquet(
        os.path.join(out_dir, "quarantine")
    )


def class_name(col) -> F.Column:
    """Class name of a class id column."""
    mapping = F.create_map(*[F.lit(x) for kv in CLASS_NAMES.items() for x in kv])
    return mapping[col]
