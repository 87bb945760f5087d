"""Links between embedding vectors of high cosine, by tiles in principal-component order.

Vectors are rotated to their principal components.  The first of them orders
the vectors into blocks, and blocks too far apart to hold a link never meet.
Within a pair of blocks the leading components are multiplied first; the rest
can add at most the product of the two remaining norms, so most pairs stop
there, and the others go on component by component until only pairs that can
reach the threshold are left for the full product.

A tile returns counts and one link per vector toward the smallest vector it
reaches, never its pairs, so dense groups of copies cost no more output than
sparse ones.  Equal vectors are merged before any comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components, smallest_reachable
from marquee.llm.storage import stored

_SAMPLE = 8_000
#: Vectors to a block, and how many numbers they may hold: every vector moves once for each block it meets.
_BLOCK, _BLOCK_NUMBERS = 16_384, 1 << 23
_INTERVALS = 512
_ROWS_AT_ONCE = 256
_STEP = 24
_SLACK = 1e-4


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Usable vectors as double-precision bytes, null for the others."""
    for batch in batches:
        out = []
        for vector in batch["vector"]:
            values = np.asarray([] if vector is None else vector, np.float64)
            usable = len(values) and np.isfinite(values).all() and np.isfinite(np.linalg.norm(values)) and values.any()
            out.append(values.tobytes() if usable else None)
        yield pd.DataFrame({"vec_id": batch["vec_id"], "packed": out})


def unit_rows(packed: pd.Series, dims: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), np.float64).reshape(-1, dims)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, by falling variance of ``sample``."""
    _, axes = np.linalg.eigh(np.cov(sample.T).reshape(sample.shape[1], -1))
    return axes[:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows whose dot product reaches ``threshold``; rows are unit vectors in principal order."""
    dims = left.shape[1]

    def lead(rows: np.ndarray) -> np.ndarray:
        rest = np.linalg.norm(rows[:, _STEP:], axis=1, keepdims=True)
        return np.hstack([rows[:, :_STEP], rest]).astype(np.float32)

    # The remaining norm is one more component, so the product is the upper bound itself.
    bound = lead(left) @ lead(right).T
    i, j = np.nonzero(bound >= threshold - _SLACK)
    if len(i) > bound.size // 16:
        return np.nonzero(left @ right.T >= threshold)
    total = np.einsum("ij,ij->i", left[i, :_STEP], right[j, :_STEP])
    for start in range(_STEP, dims, _STEP):
        end = min(start + _STEP, dims)
        total += np.einsum("ij,ij->i", left[i, start:end], right[j, start:end])
        rest = np.linalg.norm(left[:, end:], axis=1)[i] * np.linalg.norm(right[:, end:], axis=1)[j]
        going = total + rest >= threshold - (_SLACK if end < dims else 0)
        i, j, total = i[going], j[going], total[going]
    return i, j


def _compare(axes: dict[int, np.ndarray], threshold: float):
    def run(pair: pd.DataFrame) -> pd.DataFrame:
        dims = int(pair["dims"].iloc[0])
        pair = pair.sort_values(["block", "vec_id"])
        ids, weight = pair["vec_id"].to_numpy(), pair["weight"].to_numpy(np.float64)
        rows = unit_rows(pair["packed"], dims) @ axes[dims]
        blocks = pair["block"].to_numpy()
        middle = int(np.searchsorted(blocks, blocks[0], "right"))
        within = middle == len(ids)
        offset = 0 if within else middle
        counts, links = np.zeros(len(ids)), []
        for start in range(0, middle, _ROWS_AT_ONCE):
            i, j = linked_pairs(rows[start:min(start + _ROWS_AT_ONCE, middle)], rows[offset:], threshold)
            i, j = i + start, j + offset
            if within:
                i, j = i[i != j], j[i != j]
            counts += np.bincount(i, weight[j], len(ids))
            if not within:
                counts += np.bincount(j, weight[i], len(ids))
            ends, place = np.unique(np.concatenate([i, j]), return_inverse=True)
            reach = smallest_reachable(place[:len(i)], place[len(i):], len(ends))
            links.append((ends, ends[reach]))
        ends, low = (np.concatenate(x) for x in zip(*links))
        reach = smallest_reachable(ends, low, len(ids))
        # Positions are not in id order across two blocks; the link itself is what counts.
        some = counts > 0
        return pd.DataFrame({"vec_id": ids[some], "n_links": counts[some].astype(np.int64),
                             "toward": ids[reach][some]})
    return run


def similar_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                          threshold: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine in double precision is at least ``threshold`` and group them.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable over links,
    itself included) and ``kept`` (the vector is its group's smallest id).
    Null, empty and zero vectors and those with null or non-finite components
    link with nothing, nor do rows without an id; vectors of different
    lengths never link.  A row repeated whole is one vector.  Other columns
    of ``vectors`` are ignored.

    The axes and block borders come from a sample of about 8,000 vectors;
    they only decide the order of work, not the result.
    """
    spark = vectors.sparkSession
    packed = stored(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
                    .mapInPandas(_packed, "vec_id long, packed binary")
                    .withColumn("digest", F.md5("packed")))
    usable = packed.where("packed is not null and vec_id is not null")
    same = stored(usable.dropDuplicates(["vec_id", "digest"]).groupBy("digest").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight"), F.first("packed").alias("packed"))
        .withColumn("dims", F.octet_length("packed") / F.lit(8).cast("int")).withColumn("dims", F.col("dims").cast("int")))
    sizes = {r["dims"]: r["count"] for r in same.groupBy("dims").count().collect()}

    links = spark.createDataFrame([], "vec_id long, n_links long, toward long")
    for dims, count in sizes.items():
        if count > 1:
            links = links.unionByName(_links_of_length(same.where(F.col("dims") == dims), dims, count, threshold))
    links = stored(links)
    groups = components(links.select("vec_id", "toward"))

    result = (same.select("digest", "first_id", "weight")
              .join(links.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n_links").alias("n")), "first_id", "left")
              .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
              .select("digest", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"),
                      F.coalesce("component", "first_id").alias("component")))
    usable_digest = F.when(F.col("vec_id").isNotNull(), F.col("digest"))
    return (packed.select("vec_id", usable_digest.alias("digest")).join(result, "digest", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _links_of_length(same: DataFrame, dims: int, count: int, threshold: float) -> DataFrame:
    """Counts and links of distinct vectors that all have ``dims`` components."""
    spark = same.sparkSession
    share = max(1, count // _SAMPLE)
    sample = unit_rows(same.where(F.pmod(F.xxhash64("digest"), F.lit(share)) == 0).select("packed")
                       .limit(2 * _SAMPLE).toPandas()["packed"], dims) if count > 2 else np.eye(dims)
    axes = principal_axes(sample) if len(sample) > 1 else np.eye(dims)
    leading = np.sort(sample @ axes[:, 0])
    block = max(1, min(_BLOCK, _BLOCK_NUMBERS // dims))
    intervals = min(_INTERVALS, math.ceil(count / block))
    borders = np.unique(np.quantile(leading, np.arange(1, intervals) / intervals)) if intervals > 1 else np.empty(0)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = unit_rows(batch["packed"], dims) @ axes[:, 0] if len(batch) else np.empty(0)
            yield pd.DataFrame({"vec_id": batch["first_id"], "weight": batch["weight"], "packed": batch["packed"],
                                "leading": first, "interval": np.searchsorted(borders, first, "right")})

    placed = stored(same.select("first_id", "weight", "packed").mapInPandas(
        place, "vec_id long, weight long, packed binary, leading double, interval int"))
    spans = sorted(placed.groupBy("interval").agg(F.count("*").alias("n"), F.min("leading").alias("low"),
                                                  F.max("leading").alias("high")).collect())
    # Unit vectors with this cosine are at most so far apart along any axis.
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    parts = [math.ceil(s["n"] / block) for s in spans]
    offset = np.concatenate([[0], np.cumsum(parts)])
    layout = []
    for k, span in enumerate(spans):
        near = [m for m, other in enumerate(spans) if other["low"] - span["high"] <= reach
                and span["low"] - other["high"] <= reach]
        layout.append((span["interval"], int(offset[k]), parts[k], int(offset[near[0]]), int(offset[near[-1] + 1]) - 1))
    blocks = spark.createDataFrame(layout, "interval int, first_block int, parts int, from_block int, to_block int")

    met = (placed.join(F.broadcast(blocks), "interval")  # at most _INTERVALS rows
           .withColumn("block", (F.col("first_block") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int"))
           .withColumn("other", F.explode(F.sequence("from_block", "to_block")))
           .select("vec_id", "weight", "packed", "block", F.lit(dims).alias("dims"),
                   F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
    return met.groupBy("a", "b").applyInPandas(_compare({dims: axes}, threshold),
                                               "vec_id long, n_links long, toward long")
