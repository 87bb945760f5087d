"""Boosted regression trees fitted on all rows of a table, however large.

Features are cut into bins once.  The top of a tree then grows level by level:
every task sums the gradients of its own rows by node, feature and bin, Spark
adds the sums up, and the tasks that hold a node's sums find its best split.
Once a node's rows fit into a task, they are brought together there and all that
grows below the node is found at once, which saves a job for every further level.  The tasks that send the rows
also send their sums, so that the one task need not go through all of them.  The driver gets one split per node.

Gradients are rounded to a fixed grid on which sums are exact, so a model does
not depend on how the rows are spread or in which order they are added.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marquee.functions.binned_trees import (Block, Nodes, Splits, as_tree, best_splits, binned, block_of, first_cells,
                                            fit_block, gradients, grow, grow_in_block, joined, leaves, level_sums,
                                            listed_rows, rounded_mean, sum_grid, usual_bins, with_subtrees)
from marquee.functions.boosting import Tree, model_to_dict
from marquee.operators.boosted import BoostedModel
from marquee.session import checkpoint_dir

BINS = 64
#: Rows to a partition at least and at most.
_PART_ROWS, _MOST_PART_ROWS = 4096, 1_000_000
#: Nodes whose sums are added up together.
_NODES_TOGETHER = 16
#: Rows of a node up to which one task grows all that is below it; binned, they take about 250 bytes each there.
_NODE_ROWS = 1_000_000
#: Tasks to a core that finish the nodes of a tree.
_TASKS_PER_CORE = 3
#: After so many trees the predictions are stored.
_TREES_BETWEEN = 10
PACKED = "bins binary, label binary"


def bin_borders(df: DataFrame, features: Sequence[str], bins: int = BINS) -> list[np.ndarray]:
    """Values per feature that cut its rows into up to ``bins`` parts of about the same size, besides one for zero.

    Most rows have no share in most categories, so that zeros would else take up all parts.
    """
    shares = [k / bins for k in range(1, bins)]
    others = df.select(*(F.nullif(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features))
    least = others.agg(*(F.min(F.when(F.col(c) > 0, F.col(c))) for c in features)).first()
    found = others.approxQuantile(list(features), shares, 1 / (4 * bins))
    return [np.unique([0.0, *values, *([] if low is None or np.isnan(low) else [low])]) for values, low in zip(found, least)]


def packed_rows(rows: pd.DataFrame, borders: Sequence[np.ndarray]) -> tuple[bytes, bytes]:
    """Bin numbers and labels, the last column, as byte strings."""
    values = rows.to_numpy(float, na_value=np.nan)
    return binned(values, borders).tobytes(), values[:, -1].tobytes()


def unpacked_rows(bins: bytes, label: bytes, features: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(bins, np.uint8).reshape(-1, features), np.frombuffer(label)


def _packed(borders: list[np.ndarray]):
    """All rows of a partition as one pair of byte strings."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := [packed_rows(batch, borders) for batch in batches if len(batch)]:
            yield pd.DataFrame({"bins": [b"".join(p[0] for p in parts)], "label": [b"".join(p[1] for p in parts)]})
    return run


def _block(base: float, features: int, row: Row) -> Block:
    return block_of(*unpacked_rows(row["bins"], row["label"], features), base)


def _with_tree(tree: Nodes, block: Block) -> Block:
    return block._replace(prediction=block.prediction + tree["value"][leaves(tree, block.bins)])


def _sums_of_nodes(tree: Nodes, first: int, count: int, starts: np.ndarray, grid: float,
                   block: Block) -> Iterator[tuple[int, np.ndarray]]:
    # Listing the rows again takes less time than moving the lists between Spark and Python for every level.
    sums = level_sums(block, listed_rows(block, starts), gradients(block, grid), leaves(tree, block.bins) - first, count, starts)
    for k in range(0, count, _NODES_TOGETHER):
        yield k // _NODES_TOGETHER, sums[:, k:k + _NODES_TOGETHER]


def level_splits(blocks: RDD, starts: np.ndarray, grid: float, params: dict, tree: Nodes, first: int, count: int) -> Splits:
    """Best splits of ``count`` nodes of ``tree``, found where their sums are added up."""
    tasks = min(-(-count // _NODES_TOGETHER), blocks.context.defaultParallelism)
    sums = blocks.flatMap(partial(_sums_of_nodes, tree, first, count, starts, grid)).reduceByKey(add, tasks)
    found = sums.mapValues(partial(best_splits, starts=starts, grid=grid, gamma=params["gamma"],
                                   reg_lambda=params["reg_lambda"]))
    return joined([splits for _, splits in sorted(found.collect(), key=lambda x: x[0])])


def _rows_of_nodes(tree: Nodes, task_of: dict[int, int], starts: np.ndarray, grid: float,
                   block: Block) -> Iterator[tuple[int, tuple]]:
    """By task, the rows of each open node with the error that is left to explain, and their sums."""
    node, rest = leaves(tree, block.bins), block.label - block.prediction
    place = np.full(len(tree["left"]), -1)
    place[list(task_of)] = np.arange(len(task_of))
    place = place[node]
    for low in range(0, len(task_of), _NODES_TOGETHER):
        some = list(task_of.items())[low:low + _NODES_TOGETHER]
        sums = level_sums(block, None, gradients(block, grid), place - low, len(some), starts)
        for i, (k, task) in enumerate(some):
            rows = np.flatnonzero(place == low + i)
            if len(rows):
                yield task, (k, block.bins.T[:, rows], rest[rows], sums[:, i:i + 1].copy())


def _grown(room: dict[int, int], starts: np.ndarray, grid: float, params: dict,
           parts: Iterator[tuple[int, tuple]]) -> Iterator[tuple[int, Nodes]]:
    found = defaultdict(list)
    for _, (node, *part) in parts:
        found[node].append(part)
    for node in list(found):
        bins, rest, sums = zip(*found.pop(node))
        sums, rest = np.sum(sums, axis=0), np.concatenate(rest)
        block = Block(np.concatenate(bins, axis=1).T, usual_bins(sums, starts), rest, np.zeros(len(rest)))
        yield node, grow_in_block(block, None, starts, grid, params | {"max_depth": room[node]}, sums)[0]


def finished(tree: Nodes, blocks: RDD, starts: np.ndarray, grid: float, params: dict) -> Nodes:
    """``tree`` with all that grows below its open nodes, each of them in one task."""
    nodes = np.flatnonzero(tree["room"])
    if not len(nodes):
        return tree
    # The largest nodes go to different tasks.
    nodes = nodes[np.argsort(-tree["rows"][nodes], kind="stable")].tolist()
    tasks = min(len(nodes), _TASKS_PER_CORE * blocks.context.defaultParallelism)
    task_of, room = {k: i % tasks for i, k in enumerate(nodes)}, {k: int(tree["room"][k]) for k in nodes}
    found = (blocks.flatMap(partial(_rows_of_nodes, tree, task_of, starts, grid)).partitionBy(tasks, int)
             .mapPartitions(partial(_grown, room, starts, grid, params)))
    return with_subtrees(tree, dict(found.collect()))


def _fit(rows: DataFrame, base: float, count: int, spread: float, params: dict,
         borders: list[np.ndarray]) -> list[Tree]:
    context = rows.sparkSession.sparkContext
    checkpoint_dir(rows.sparkSession)
    cores = context.defaultParallelism
    parts = min(max(1, count // _PART_ROWS), cores * -(-count // (cores * _MOST_PART_ROWS)))
    starts, grid = first_cells(borders), sum_grid(count, spread, len(borders))
    packed = rows.repartition(parts).mapInPandas(_packed(borders), PACKED)
    blocks = packed.rdd.map(partial(_block, base, len(borders))).persist(StorageLevel.MEMORY_AND_DISK)
    trees, before = [], None
    for _ in range(params["rounds"]):
        tree = grow(partial(level_splits, blocks, starts, grid, params), params, _NODE_ROWS)
        tree = finished(tree, blocks, starts, grid, params)
        trees.append(as_tree(tree, borders))
        if before is not None:
            before.unpersist()
        before, blocks = blocks, blocks.map(partial(_with_tree, tree)).persist(StorageLevel.MEMORY_AND_DISK)
        if len(trees) % _TREES_BETWEEN == 0:
            blocks.checkpoint()
    for done in (before, blocks):
        if done is not None:
            done.unpersist()
    return trees


def _fit_in_task(rows: DataFrame, params: dict, borders: list[np.ndarray]) -> list[Tree]:
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for packed in _packed(borders)(batches):
            bins, label = unpacked_rows(packed["bins"][0], packed["label"][0], len(borders))
            yield pd.DataFrame({"model": [json.dumps(model_to_dict(fit_block(bins, label, borders, params)))]})

    return json.loads(rows.repartition(1).mapInPandas(fit, "model string").first()[0])["trees"]


def fit_histogram(df: DataFrame, label: str, features: Sequence[str], eta: float, gamma: float, max_depth: int,
                  rounds: int = 100, reg_lambda: float = 1.0, bins: int = BINS, task_rows: int = 0) -> BoostedModel:
    """Fit squared-error boosted trees on every row of ``df``, whose features and label hold no nulls.

    ``gamma`` is the least loss reduction of a split, ``eta`` the share of
    each tree that is added.  Boosting starts from the label's mean, which is
    also the model where ``eta`` is 0; without rows it is 0.  Up to
    ``task_rows`` rows are fitted in one task, which saves a job per tree level
    and gives the same trees.
    """
    features = list(features)
    count, mean, low, high = df.agg(F.count("*"), F.avg(label), F.min(label), F.max(label)).first()
    params = {"eta": float(eta), "gamma": float(gamma), "max_depth": int(max_depth), "rounds": int(rounds),
              "reg_lambda": float(reg_lambda)}
    base, trees = rounded_mean(mean), []
    if count and eta and features:
        numbers, borders = df.select(*features, label), bin_borders(df, features, bins)
        if count <= task_rows:
            found = _fit_in_task(numbers, params, borders)
            return BoostedModel(features, label, params, {"base": base, "trees": found})
        trees = _fit(numbers, base, count, float(high - low), params, borders)
    return BoostedModel(features, label, params, model_to_dict((base, trees)))
