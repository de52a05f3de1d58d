"""Column expressions for cleaning Chinese and mixed text; all run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width forms U+FF01..U+FF5E sit 65248 code points above their ASCII twins; U+3000 is
# the ideographic space. Both tables are generated from that rule.
_FULL_WIDTH = "　" + "".join(chr(c) for c in range(0xFF01, 0xFF5F))
_HALF_WIDTH = " " + "".join(chr(c - 65248) for c in range(0xFF01, 0xFF5F))

# The CJK range the cleaner treats as Chinese.
CHINESE = "一-龥"
# Characters the cleaner keeps: ASCII word characters, Chinese, lower-case Russian letters.
_NOT_KEPT = f"[^A-Za-z0-9_{CHINESE}а-яё]"

# Characters trimmed from both ends of a word: Java white space (including U+001C..U+001F and
# the Unicode space separators except the no-break ones), line and paragraph separators,
# the byte-order mark, the no-break space and the ideographic space.
_TRIM_CLASS = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u00A0\\u1680\\u2000-\\u2006\\u2008-\\u200A"
    "\\u205F\\u3000\\u2028\\u2029\\uFEFF]"
)

# ASCII white space as Java's \s sees it.
_ASCII_SPACE = "[ \\t\\n\\u000B\\f\\r]"


def to_half_width(col: Column) -> Column:
    """Map U+3000 to a space and U+FF01..U+FF5E down by 65248; null stays null."""
    return F.translate(col, _FULL_WIDTH, _HALF_WIDTH)


def normalize_text(col: Column) -> Column:
    """Half-width, keep only ASCII word characters, Chinese and lower-case Russian, lower-case.

    Null becomes the empty string.
    """
    return F.lower(F.regexp_replace(to_half_width(F.coalesce(col, F.lit(""))), _NOT_KEPT, ""))


def has_chinese(col: Column) -> Column:
    """True when the text holds a character in U+4E00..U+9FA5; null for null."""
    return col.rlike(f"[{CHINESE}]")


def keep_chinese(col: Column) -> Column:
    """Normalised text, reduced to its Chinese characters when it has any; null stays null."""
    norm = normalize_text(col)
    return F.when(col.isNull(), F.lit(None).cast("string")).when(
        has_chinese(col), F.regexp_replace(norm, f"[^{CHINESE}]", "")
    ).otherwise(norm)


def trim_text(col: Column) -> Column:
    """Trim white space, BOM, no-break and ideographic spaces from both ends."""
    return F.regexp_replace(col, f"^{_TRIM_CLASS}+|{_TRIM_CLASS}+$", "")


def strip_unicode_space(col: Column) -> Column:
    """Trim Unicode white space (U+3000 and no-break spaces included) from both ends."""
    return F.regexp_replace(col, "(?U)^\\s+|\\s+$", "")


def remove_ascii_space(col: Column) -> Column:
    """Delete every ASCII white space character."""
    return F.regexp_replace(col, _ASCII_SPACE, "")


def collapse_blank_lines_once(col: Column) -> Column:
    """Replace a line break, white space, and one or more repeats of that same break by one break."""
    # A line feed behind a carriage return is part of a CRLF, never a break of its own.
    return F.regexp_replace(col, r"(\r\n)\s*(?:\r\n)+|((?<!\r)\n)\s*(?:(?<!\r)\n)+", "$1$2")


def collapse_blank_lines(col: Column) -> Column:
    """Collapse runs of blank lines, keeping LF or CRLF; the rule is applied twice."""
    return collapse_blank_lines_once(collapse_blank_lines_once(col))


def is_blank(col: Column) -> Column:
    """Null, empty, or only Unicode white space (U+3000 included)."""
    return col.isNull() | col.rlike("(?U)^\\s*$")


def section_bounds(text: Column, start: str, end: str):
    """Status and section of the text strictly between the first `start` and the first `end`."""
    s = F.instr(text, start)
    e = F.instr(text, end)
    begin = s + F.lit(len(start))
    status = (
        F.when(text.isNull(), F.lit("no_start"))
        .when(s == 0, F.lit("no_start"))
        .when(e == 0, F.lit("no_end"))
        .when(e < begin, F.lit("end_before_start"))
        .otherwise(F.lit("ok"))
    )
    section = F.when(status == "ok", text.substr(begin, e - begin))
    return section, status


def title_of(text: Column, pattern: str = "项目名称[:：](.*?)学科代码") -> Column:
    """Project title: first shortest group between the title and code labels, ASCII spaces removed."""
    flat = remove_ascii_space(text)
    found = flat.rlike(pattern)
    return F.when(found, strip_unicode_space(F.regexp_extract(flat, pattern, 1)))
