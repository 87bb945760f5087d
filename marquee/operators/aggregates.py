"""Aggregate-column builders for one-pass per-entity feature tables.

Each builder returns Spark aggregate columns, so any mix of them runs in a
single ``groupBy(key).agg(...)`` with map-side partial aggregation.  An
optional ``where`` condition restricts a family to a subset of the group's
rows (numerator and denominator alike).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cond(where: Column | None) -> Column:
    return F.lit(True) if where is None else F.coalesce(where, F.lit(False))


def fact_count(name: str = "count", where: Column | None = None) -> Column:
    """Number of rows (facts) in the group, not a distinct count."""
    return F.count_if(_cond(where)).cast("int").alias(name)


def category_shares(column: str, vocabulary: Mapping[str, Sequence[str]],
                    where: Column | None = None) -> list[Column]:
    """Share of rows per category; each output column maps to one or more raw values.

    Values outside the vocabulary, and NULL, count in the denominator only.
    """
    cond = _cond(where)
    total = F.count_if(cond)
    col = F.col(column)
    return [F.try_divide(F.count_if(cond & col.isin(*values)), total).alias(name)
            for name, values in vocabulary.items()]


def mean_features(columns: Mapping[str, str], where: Column | None = None) -> list[Column]:
    """Null-skipping means, output name -> input column."""
    cond = _cond(where)
    return [F.avg(F.when(cond, F.col(src))).alias(name) for name, src in columns.items()]


def range_features(column: str, prefix: str, where: Column | None = None) -> list[Column]:
    """Minimum, maximum and mean of a column, skipping NULL."""
    value = F.when(_cond(where), F.col(column))
    return [F.min(value).alias(f"{prefix}_min"), F.max(value).alias(f"{prefix}_max"),
            F.avg(value).alias(f"{prefix}_avg")]


def tag_pairs(tags: str, where: Column | None = None, name: str = "_pairs") -> Column:
    """Number of (row, tag) pairs in the group."""
    return F.sum(F.when(_cond(where), F.array_size(F.col(tags)))).alias(name)


def tag_shares(tags: str, vocabulary: Mapping[str, Sequence[str]],
               where: Column | None = None) -> list[Column]:
    """Share of (row, tag) pairs per tag; ``tags`` is an array column of distinct tags.

    Tags outside the vocabulary count in the denominator only.
    """
    cond = _cond(where)
    arr = F.col(tags)
    total = F.sum(F.when(cond, F.array_size(arr)))
    out = []
    for name, values in vocabulary.items():
        hit = F.lit(False)
        for v in values:
            hit = hit | F.array_contains(arr, F.lit(v))
        out.append(F.try_divide(F.count_if(cond & F.coalesce(hit, F.lit(False))), total).alias(name))
    return out


def mean_trial_score(trials: DataFrame, params: Sequence[str], metric: str,
                     name: str = "mean_metric", count: str = "trials") -> DataFrame:
    """Unweighted mean of a metric per parameter set, with the number of trials."""
    return trials.groupBy(*params).agg(F.count(F.lit(1)).cast("int").alias(count),
                                       F.avg(metric).alias(name))
