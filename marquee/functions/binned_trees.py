"""Regression trees grown on rows whose features are cut into bins.

Every function works on one block of rows, so blocks may lie in many tasks:
their sums add up to those of the whole table.  Gradients are whole multiples
of a grid on which sums are exact, so neither the order of the rows nor their
blocks change a tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from marquee.functions.boosting import Tree

#: Nodes whose splits are compared at once, which bounds the memory.
_NODES_AT_ONCE = 64
#: Rows whose cells are listed at once.
_ROWS_AT_ONCE = 50_000

Nodes = dict[str, np.ndarray]


class Block(NamedTuple):
    """Binned rows with the bin of each feature that most of them are in."""

    bins: np.ndarray
    usual: np.ndarray
    label: np.ndarray
    prediction: np.ndarray


class Listed(NamedTuple):
    """Of each row only the cells outside their feature's usual bin, since most shares are zero, and where they start."""

    first: np.ndarray
    cells: np.ndarray


class Splits(NamedTuple):
    """Per node its best split's feature (-1 for none) and first bin on the right, and (gradient, rows) of whole and left."""

    feature: np.ndarray
    place: np.ndarray
    whole: np.ndarray
    left: np.ndarray


def first_cells(borders: Sequence[np.ndarray]) -> np.ndarray:
    """Where each feature's bins start when all bins of all features are numbered through, and their number."""
    return np.cumsum([0, *(len(cuts) + 1 for cuts in borders)])


def binned(values: np.ndarray, borders: Sequence[np.ndarray]) -> np.ndarray:
    """The bin of each value, for up to 256 bins to a feature."""
    return np.column_stack([np.searchsorted(cuts, values[:, k], "right").astype(np.uint8) for k, cuts in enumerate(borders)])


def block_of(bins: np.ndarray, label: np.ndarray, base: float) -> Block:
    # A feature's bins lie together, since they are read by feature.
    bins = np.asfortranarray(bins)
    usual = [np.bincount(column, minlength=1).argmax() for column in bins.T]
    return Block(bins, np.array(usual, np.uint8), label, np.full(len(label), base))


def usual_bins(sums: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The bin of each feature that most rows of a single node are in, from its sums."""
    return np.array([sums[1, 0, a:b].argmax() for a, b in pairwise(starts)], np.uint8)


def listed_rows(block: Block, starts: np.ndarray) -> Listed:
    parts, counts = [], [np.zeros(1, np.int64)]
    for k in range(0, len(block.bins), _ROWS_AT_ONCE):
        bins = np.ascontiguousarray(block.bins[k:k + _ROWS_AT_ONCE])
        found = bins != block.usual
        parts.append((bins + starts[:-1].astype(np.int32))[found])
        counts.append(found.sum(axis=1))
    return Listed(np.cumsum(np.concatenate(counts)), np.concatenate(parts or [np.empty(0, np.int32)]))


def sum_grid(rows: int, spread: float, features: int) -> float:
    """Steps to one unit of gradient with which all sums stay exact."""
    return 2.0 ** min(30, math.floor(51 - math.log2(rows * features * max(spread, 1e-9))))


def gradients(block: Block, grid: float) -> np.ndarray:
    return np.rint((block.prediction - block.label) * grid)


def step_down(tree: Nodes, bins: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The child that each row falls to, or its node where that has none."""
    moving = np.flatnonzero(tree["left"][node] >= 0)
    above, below = node[moving], node.copy()
    below[moving] = tree["left"][above] + (bins[moving, tree["feature"][above]] >= tree["bin"][above])
    return below


def leaves(tree: Nodes, bins: np.ndarray) -> np.ndarray:
    """The node of ``tree`` that each row has come to."""
    node = np.zeros(len(bins), np.int64)
    while True:
        below = step_down(tree, bins, node)
        if np.array_equal(below, node):
            return node
        node = below


def level_sums(block: Block, listed: Listed | None, gradient: np.ndarray, node: np.ndarray, count: int,
               starts: np.ndarray) -> np.ndarray:
    """Gradient sums and row counts by node and bin, for nodes 0 to ``count`` - 1; rows elsewhere are left out."""
    rows = np.flatnonzero((node >= 0) & (node < count))
    return sums_of_rows(block, listed, gradient, rows, node[rows], count, starts)


def sums_of_rows(block: Block, listed: Listed | None, gradient: np.ndarray, rows: np.ndarray, node: np.ndarray, count: int,
                 starts: np.ndarray) -> np.ndarray:
    """Sums as of :func:`level_sums` over ``rows``, which lie in the nodes ``node``; without ``listed`` only they are listed."""
    width, gradient = int(starts[-1]), gradient[rows]
    if listed is None:
        listed, rows = listed_rows(block._replace(bins=block.bins.T[:, rows].T), starts), np.arange(len(rows))
    first = listed.first[rows]
    length = listed.first[rows + 1] - first
    at = listed.cells
    if len(rows) < len(listed.first) - 1:
        at = at[np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())]
    at = at + np.repeat(node * width, length)
    size = count * width
    sums = np.array([np.bincount(at, np.repeat(gradient, length), size), np.bincount(at, minlength=size)], float)
    sums = sums.reshape(2, count, width)
    whole = np.array([np.bincount(node, gradient, count), np.bincount(node, minlength=count)], float)
    sums[:, :, starts[:-1] + block.usual] += whole[:, :, None] - np.add.reduceat(sums, starts[:-1], axis=2)
    return sums


def best_splits(sums: np.ndarray, starts: np.ndarray, grid: float, gamma: float, reg_lambda: float) -> Splits:
    parts = [_best_splits(sums[:, k:k + _NODES_AT_ONCE], starts, grid, gamma, reg_lambda)
             for k in range(0, sums.shape[1], _NODES_AT_ONCE)]
    return joined(parts)


def joined(parts: Sequence[Splits]) -> Splits:
    return Splits(*(np.concatenate(x, axis=-1) for x in zip(*parts)))


def _best_splits(sums: np.ndarray, starts: np.ndarray, grid: float, gamma: float, reg_lambda: float) -> Splits:
    feature_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    whole = sums[:, :, :starts[1]].sum(axis=2)
    # Every feature's bins add up to the whole node.
    left = np.cumsum(sums, axis=2) - whole[:, :, None] * feature_of
    whole[0] /= grid
    left[0] /= grid
    right = whole[:, :, None] - left
    score = lambda part: part[0] ** 2 / np.maximum(part[1] + reg_lambda, 1e-300)
    gain = 0.5 * (score(left) + score(right) - score(whole)[:, None])
    gain[(left[1] == 0) | (right[1] == 0)] = 0.0
    best, nodes = gain.argmax(axis=1), np.arange(len(gain))
    feature = feature_of[best]
    return Splits(np.where(gain[nodes, best] > max(gamma, 0.0), feature, -1), best - starts[feature] + 1, whole,
                  left[:, nodes, best])


def grow(splits_of: Callable[[Nodes, int, int], Splits], params: dict, small: int = 0) -> Nodes:
    """One tree; ``splits_of`` finds the splits of the given number of nodes from the given one on.

    The right child of a node comes after its left one.  Below the root, nodes
    of up to ``small`` rows stay open: ``room`` is the number of levels that
    :func:`with_subtrees` may add to them.
    """
    value = lambda part: -part[0] / np.maximum(part[1] + params["reg_lambda"], 1e-300) * params["eta"]
    tree = {"feature": np.array([-1]), "bin": np.array([0]), "left": np.array([-1]), "value": np.array([0.0]),
            "room": np.array([0]), "rows": np.array([0])}
    first = 0
    for room in reversed(range(params["max_depth"])):
        last = len(tree["feature"])
        found = splits_of(tree, first, last - first)
        if first == 0:
            tree["value"][0] = value(found.whole)[0]
        split = np.flatnonzero((found.feature >= 0) & (tree["room"][first:] == 0))
        if not len(split):
            break
        sides = np.stack([found.left, found.whole - found.left], axis=2)[:, split].reshape(2, -1)
        closed, rows = np.full(sides.shape[1], -1), sides[1].astype(int)
        new = {"feature": closed, "bin": closed, "left": closed, "value": value(sides), "rows": rows,
               "room": np.where(rows <= small, room, 0)}
        tree = {name: np.append(values, new[name]) for name, values in tree.items()}
        for name, new in (("feature", found.feature[split]), ("bin", found.place[split]),
                          ("left", last + 2 * np.arange(len(split)))):
            tree[name][first + split] = new
        first = last
        if (rows <= small).all():
            break
    return tree


def divided(tree: Nodes, bins: np.ndarray, rows_of: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The rows of both children of each node in ``rows_of``."""
    below = {}
    for k, rows in rows_of.items():
        right = bins[:, tree["feature"][k]][rows] >= tree["bin"][k]
        left = int(tree["left"][k])
        below[left], below[left + 1] = rows[~right], rows[right]
    return below


def grow_in_block(block: Block, listed: Listed | None, starts: np.ndarray, grid: float, params: dict,
                  sums: np.ndarray | None = None) -> tuple[Nodes, np.ndarray]:
    """One tree on a single block of rows, whose ``sums`` may be known, and the node that each row has come to."""
    gradient, node, above = gradients(block, grid), np.zeros(len(block.label), np.int64), 0
    rows_of = {0: np.arange(len(node))}

    def next_level(tree: Nodes) -> None:
        nonlocal rows_of
        for k in [k for k in rows_of if tree["left"][k] < 0]:
            node[rows_of.pop(k)] = k
        rows_of = divided(tree, block.bins, rows_of)

    def splits_of(tree: Nodes, first: int, count: int) -> Splits:
        nonlocal above, sums
        if first == 0:
            sums = level_sums(block, listed, gradient, node, 1, starts) if sums is None else sums
        else:
            next_level(tree)
            # Only the smaller child of each node is summed up; the other one has the rest.
            pairs = np.arange(count // 2)
            smaller = 2 * pairs + (tree["rows"][first + 1::2] < tree["rows"][first::2])
            found = [rows_of[k] for k in (first + smaller).tolist()]
            part = sums_of_rows(block, listed, gradient, np.concatenate(found), np.repeat(pairs, [len(rows) for rows in found]),
                                len(pairs), starts)
            rest = sums[:, tree["left"][above:first] >= 0] - part
            sums = np.empty((2, count, part.shape[2]))
            sums[:, smaller], sums[:, smaller ^ 1] = part, rest
        above = first
        return best_splits(sums, starts, grid, params["gamma"], params["reg_lambda"])

    tree = grow(splits_of, params)
    next_level(tree)
    for k, rows in rows_of.items():
        node[rows] = k
    return tree, node


def with_subtrees(tree: Nodes, subtrees: dict[int, Nodes]) -> Nodes:
    """``tree`` with ``subtrees`` in place of its nodes of these numbers, numbered level by level as :func:`grow` does."""
    parts = [tree, *subtrees.values()]
    starts = np.cumsum([0, *(len(part["left"]) for part in parts)])
    nodes = {name: np.concatenate([part[name] for part in parts]) for name in ("feature", "bin", "left", "value")}
    nodes["left"] += np.where(nodes["left"] >= 0, np.repeat(starts[:-1], np.diff(starts)), 0)
    for name in ("feature", "bin", "left"):
        nodes[name][list(subtrees)] = nodes[name][starts[1:-1]]
    order = level = np.array([0])
    while len(level):
        left = nodes["left"][level]
        level = np.stack([left, left + 1], axis=1)[left >= 0].ravel()
        order = np.append(order, level)
    nodes = {name: values[order] for name, values in nodes.items()}
    inner = nodes["left"] >= 0
    nodes["left"][inner] = 1 + 2 * np.arange(inner.sum())
    return nodes


def as_tree(tree: Nodes, borders: Sequence[np.ndarray]) -> Tree:
    """The tree with values in place of bin numbers."""
    inner = tree["feature"] >= 0
    threshold = [float(borders[f][b - 1]) if f >= 0 else 0.0 for f, b in zip(tree["feature"], tree["bin"])]
    return Tree(tree["feature"].tolist(), threshold, tree["left"].tolist(),
                np.where(inner, tree["left"] + 1, -1).tolist(), tree["value"].tolist())


def fit_block(bins: np.ndarray, label: np.ndarray, borders: Sequence[np.ndarray], params: dict) -> tuple[float, list[Tree]]:
    """Boosted trees on a single block of rows: the starting prediction and the trees."""
    base = rounded_mean(math.fsum(label) / len(label)) if len(label) else 0.0
    if not len(label) or not params["eta"] or not len(borders):
        return base, []
    starts = first_cells(borders)
    block = block_of(bins, label, base)
    listed = listed_rows(block, starts)
    grid = sum_grid(len(label), float(np.ptp(label)), len(borders))
    trees = []
    for _ in range(params["rounds"]):
        tree, node = grow_in_block(block, listed, starts, grid, params)
        block.prediction[:] += tree["value"][node]
        trees.append(as_tree(tree, borders))
    return base, trees


def rounded_mean(mean: float | None) -> float:
    """The last digits of a mean depend on the order of its rows."""
    return float(f"{mean or 0.0:.12g}")
