"""Positions, top-k, slices and keyset pages over a total order.

Positions are computed without funnelling rows through one task: the frame
is range-partitioned and sorted, materialized once in the checkpoint folder,
and each row's position is its partition's offset (a running sum over the
per-partition counts, one number per partition) plus its index inside the
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import reliable_checkpoint

OrderSpec = Sequence[Column | str]


def _cols(order_by: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def global_row_number(df: DataFrame, order_by: OrderSpec, name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order_by`` (which must break all ties)."""
    sorted_df = (df.orderBy(*_cols(order_by))
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = reliable_checkpoint(sorted_df)
    # One small row per partition: its row count and first id.
    parts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first")).collect()
    n_parts = sorted_df.rdd.getNumPartitions()
    counts = [0] * n_parts
    firsts = [0] * n_parts
    for row in parts:
        counts[row["_pid"]], firsts[row["_pid"]] = row["n"], row["first"]
    offsets = [sum(counts[:i]) - firsts[i] for i in range(n_parts)]
    shift = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"), F.col("_pid") + 1)
    out = sorted_df.withColumn(name, shift + F.col("_mid") + 1).drop("_pid", "_mid")
    return out.select(name, *[c for c in out.columns if c != name])


def top_k(df: DataFrame, order_by: OrderSpec, k: int, rank_name: str | None = None) -> DataFrame:
    """The first ``k`` rows in a total order, optionally numbered.

    Without a rank column this plans as a partial top-k per partition plus one
    merge of at most ``k`` rows per partition; with one it uses the
    distributed positions above, so large ``k`` never meets in one task.
    """
    if rank_name is None:
        return df.orderBy(*_cols(order_by)).limit(k)
    ranked = global_row_number(df, order_by, rank_name)
    return ranked.filter(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))


def slice_rows(df: DataFrame, order_by: OrderSpec, limit: int, offset: int,
               position: str | None = "position") -> DataFrame:
    """Rows numbered ``offset+1`` to ``offset+limit`` in a total order."""
    ranked = global_row_number(df, order_by, position or "_position")
    pos = F.col(position or "_position")
    out = ranked.filter((pos > offset) & (pos <= offset + limit))
    out = out.withColumn(position or "_position", pos.cast("int"))
    return out if position else out.drop("_position")


def keyset_page(df: DataFrame, key: str, after: str | None, limit: int,
                position: str = "page_position", cursor: str = "next_cursor") -> DataFrame:
    """The next ``limit`` rows with ``key`` strictly above ``after``, in key order.

    Every row carries the page's largest key as the next cursor; an empty page
    has no rows, so the caller keeps its cursor.  ``key`` must be unique.
    """
    rows = df if after is None else df.filter(F.col(key) > F.lit(after))
    page = rows.orderBy(F.col(key)).limit(limit)
    w = Window.orderBy(F.col(key))
    return page.select(F.row_number().over(w).cast("int").alias(position),
                       F.max(key).over(Window.partitionBy()).alias(cursor), *page.columns)
