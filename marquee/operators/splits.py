"""Deterministic row splits: a hashed train/test split and positional search blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import global_row_number


def key_bucket(key: Column | str, seed: int, buckets: int) -> Column:
    """Bucket of a key: the first 8 hex digits of md5('<seed>:<key>') as an integer, modulo ``buckets``.

    Depends only on the key, so it ignores row order and partitioning.
    """
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def train_test_split(df: DataFrame, key: str, seed: int = 42, buckets: int = 4,
                     name: str = "is_test") -> DataFrame:
    """Flag a row as test when its key's hash bucket is 0: about 1/``buckets`` of the keys."""
    return df.withColumn(name, key_bucket(key, seed, buckets) == 0)


def holdout_blocks(df: DataFrame, key: str, k: int, name: str = "block",
                   position: str = "_position") -> DataFrame:
    """Cut rows into ``k + 1`` equal blocks by key order; block 0 is the test block.

    With n rows and size = floor(n / (k + 1)), block b holds positions
    b*size+1 to (b+1)*size; the remainder is left out.  Positions are global
    and distributed (see :func:`global_row_number`), so no block passes
    through one task.
    """
    ranked = global_row_number(df, [F.col(key)], position)
    n = ranked.count()
    size = n // (k + 1)
    if size == 0:
        return ranked.limit(0).withColumn(name, F.lit(0)).drop(position)
    block = F.floor((F.col(position) - 1) / F.lit(size)).cast("int")
    return ranked.filter(F.col(position) <= size * (k + 1)).withColumn(name, block).drop(position)
