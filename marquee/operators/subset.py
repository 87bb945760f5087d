"""Consistent subsets across related tables: restrict by keys and cascade through bridges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi join: no columns added, no copies)."""
    on_cols = [on] if isinstance(on, str) else list(on)
    return df.join(keys.select(*on_cols), on_cols, "left_semi")


def cascade_subset(seed_keys: DataFrame, links: Sequence[tuple[DataFrame, str, str]]) -> list[DataFrame]:
    """Carry a key selection through a chain of tables.

    ``links`` is a list of ``(table, in_key, out_key)``: each table is restricted
    to rows whose ``in_key`` is among the current keys, and its distinct
    ``out_key`` values become the keys for the next link.  Deduplicating the
    keys before each semi join keeps a hot key from piling rows onto one task.
    Returns the restricted tables in order.
    """
    keys = seed_keys
    out = []
    for table, in_key, out_key in links:
        restricted = table.join(keys.select(in_key).distinct(), in_key, "left_semi")
        out.append(restricted)
        keys = restricted.select(out_key).distinct()
    return out
