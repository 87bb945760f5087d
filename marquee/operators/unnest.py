"""Delimited tag lists as arrays and as (key, tag) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_array(column: Column | str, sep: str = ",", max_tags: int | None = 3) -> Column:
    """Distinct non-empty tags among the first ``max_tags`` list positions, untrimmed, case kept.

    A NULL list gives NULL; an all-empty list gives an empty array.
    """
    col = F.col(column) if isinstance(column, str) else column
    parts = F.split(col, _regex_literal(sep))
    if max_tags is not None:
        parts = F.slice(parts, 1, max_tags)
    return F.array_distinct(F.filter(parts, lambda x: x != F.lit("")))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def unnest_tags(df: DataFrame, key: str, column: str, sep: str = ",", max_tags: int | None = 3,
                tag: str = "tag", unique_key: bool = False) -> DataFrame:
    """Distinct ``(key, tag)`` rows from a delimited list column.

    With ``unique_key`` the key is known to be unique, so per-row
    deduplication suffices and no shuffle is needed.
    """
    out = df.select(key, F.explode(tag_array(column, sep, max_tags)).alias(tag))
    return out if unique_key else out.distinct()
