"""Attaching dimension attributes to facts and assembling per-entity feature tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def enrich_facts(facts: DataFrame, dimensions: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Join each ``(dimension, key, how)`` onto the facts; an inner join drops unmatched facts.

    Dimension keys must be unique, so a fact never multiplies.
    """
    out = facts
    for dim, key, how in dimensions:
        out = out.join(dim, key, how)
    return out


def assemble_features(entities: DataFrame, blocks: Sequence[DataFrame], key: str,
                      schema: T.StructType, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Inner-join per-key feature blocks onto the entities and project to ``schema``.

    An entity missing from any block drops out.  Columns are renamed by
    ``renames`` (source -> target), then cast to the schema's types in its order.
    """
    out = entities
    for block in blocks:
        out = out.join(block, key, "inner")
    renames = dict(renames or {})
    for src, dst in renames.items():
        out = out.withColumnRenamed(src, dst)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def group_features(facts: DataFrame, key: str, columns: Sequence[Column],
                   having: Column | None = None) -> DataFrame:
    """One row per key with all aggregate ``columns``, computed in a single pass."""
    out = facts.groupBy(key).agg(*columns)
    return out if having is None else out.filter(having)
