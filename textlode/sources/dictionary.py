"""Word lists: the segmentation dictionary and the stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.functions.text import strip_unicode_space

# Which configured list feeds which role; any other list is present but unused.
LIST_ROLES = {
    "ext_main": "dictionary",
    "ext_domain": "dictionary",
    "stop_general": "stop",
    "stop_domain": "stop",
}


def read_dictionary(dict_entries: DataFrame, list_roles: dict[str, str] | None = None) -> DataFrame:
    """Distinct `(term, role)` rows: BOM and surrounding white space removed, empty lines dropped."""
    roles = list_roles or LIST_ROLES
    mapping = F.create_map(*[F.lit(x) for kv in roles.items() for x in kv])
    cleaned = strip_unicode_space(F.regexp_replace("term", "﻿", ""))
    return (
        dict_entries.where(F.col("list_name").isin(list(roles)))
        .select(cleaned.alias("term"), mapping[F.col("list_name")].alias("role"))
        .where(F.col("term") != "")
        .distinct()
    )
