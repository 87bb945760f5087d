"""Connected components of a graph of links, as Spark joins and inside one batch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored


def smallest_reachable(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0 to ``size`` - 1, the smallest node reachable over the links ``left[i]`` - ``right[i]``."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        for ends in (label[left], label[right], left, right):
            np.minimum.at(label, ends, low)
        while not np.array_equal(label, hop := label[label]):
            label = hop
        if np.array_equal(label, before):
            break
    return label


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink each node's neighbours (``to``) to the smallest node among them and the node itself."""
    lowest = links.groupBy("node").agg(F.min("to").alias("low")).withColumn(
        "low", F.least("low", "node") if larger_only else F.col("low"))
    joined = links.join(lowest, "node")
    if larger_only:
        return joined.where(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("low").alias("to"))
    own = lowest.select("node", F.col("low").alias("to"))
    return joined.select(F.col("to").alias("node"), F.col("low").alias("to")).where("node > to").unionByName(own)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every id that has a link.

    ``links`` holds ids in its first two columns, in any direction; nulls and
    links to oneself are ignored.  Neighbours are relinked to the smallest
    node around them, alternately among larger and smaller neighbours, until
    every component is a star around its smallest id.  The number of steps
    grows with the logarithm of the longest path.  Minima are aggregated
    before the shuffle and no neighbour list is ever collected, so a hub with
    any number of links is safe.
    """
    a, b = links.columns[:2]
    current = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                     .where(f"`{a}` <> `{b}`").distinct())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = current.unionByName(current.select(F.col("to").alias("node"), F.col("node").alias("to")))
        stars = _toward_smallest(both, larger_only=True).distinct()
        current = stored(_toward_smallest(stars, larger_only=False).distinct())
    centres = current.select(F.col("to").alias("id")).distinct().withColumn("component", F.col("id"))
    return current.select(F.col("node").alias("id"), F.col("to").alias("component")).unionByName(centres)
