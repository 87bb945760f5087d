"""A compact boosted-tree regressor for training inside one task, on pandas or NumPy data.

Used where a model must be fitted within a grouped ``applyInPandas`` call
(one parameter set per group), where MLlib cannot run.  Squared-error
boosting with exact greedy splits, grown level by level: a split must reduce
the regularized loss by more than ``gamma``; leaves are shrunk by ``eta``; the
L2 penalty on leaf weights is ``reg_lambda``.  Boosting starts from the mean
of the label, so ``eta = 0`` predicts that mean.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Tree:
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add(self, value: float) -> int:
        self.feature.append(-1)
        self.threshold.append(0.0)
        self.left.append(-1)
        self.right.append(-1)
        self.value.append(value)
        return len(self.value) - 1

    def predict(self, x: np.ndarray) -> np.ndarray:
        feature, threshold = np.array(self.feature), np.array(self.threshold)
        left, right, value = np.array(self.left), np.array(self.right), np.array(self.value)
        node = np.zeros(len(x), dtype=np.int64)
        while True:
            inner = feature[node] >= 0
            if not inner.any():
                return value[node]
            rows = np.nonzero(inner)[0]
            f = feature[node[rows]]
            go_left = x[rows, f] < threshold[node[rows]]
            node[rows] = np.where(go_left, left[node[rows]], right[node[rows]])


def _small_keys(keys: np.ndarray, top: int) -> np.ndarray:
    """Keys in the narrowest unsigned type, so stable sorts run as radix sorts."""
    return keys.astype(np.uint16 if top < 2 ** 16 else np.int64)


def _level_splits(x, seq, g, nd, counts, reg_lambda):
    """Best split of every open node of one level: (gain, feature, threshold) arrays by node.

    ``seq`` holds, per feature column, the open rows grouped by node and in
    value order within a node; ``nd`` is the node of each position (the same
    in every column, since a node holds the same rows in every feature).
    Prefix sums give every candidate split's left and right gradient sums.
    """
    n_nodes = len(counts)
    m, n_feat = seq.shape
    G = np.bincount(nd, weights=g[seq[:, 0]], minlength=n_nodes)
    H = counts.astype(float)
    parent = G * G / (H + reg_lambda)
    best_gain = np.zeros(n_nodes)
    best_feature = np.full(n_nodes, -1)
    best_threshold = np.zeros(n_nodes)
    if m < 2:
        return best_gain, best_feature, best_threshold, G, H
    v = x[seq, np.arange(n_feat)]
    # Candidate splits: between neighbours of one node with different values.
    r, c = np.nonzero((nd[1:] == nd[:-1])[:, None] & (v[1:] > v[:-1]))
    if len(r) == 0:
        return best_gain, best_feature, best_threshold, G, H
    cs = np.cumsum(g[seq], axis=0)
    k = nd[r]
    starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    start = starts[k]
    gl = cs[r, c] - np.where(start > 0, cs[np.maximum(start - 1, 0), c], 0.0)
    hl = (r - start + 1).astype(float)
    gr, hr = G[k] - gl, H[k] - hl
    gain = 0.5 * (gl * gl / (hl + reg_lambda) + gr * gr / (hr + reg_lambda) - parent[k])
    # Candidates come in (position, feature) order, so each node's are one contiguous run.
    # Per node: the largest gain, then the lowest position, then the lower feature.
    seg_start = np.flatnonzero(np.concatenate(([True], k[1:] != k[:-1])))
    seg_max = np.maximum.reduceat(gain, seg_start)
    seg_of = np.repeat(np.arange(len(seg_start)), np.diff(np.append(seg_start, len(k))))
    hit = np.flatnonzero(gain == seg_max[seg_of])
    first = hit[np.concatenate(([True], seg_of[hit[1:]] != seg_of[hit[:-1]]))]
    first = first[gain[first] > 0]
    nodes = k[first]
    best_gain[nodes] = gain[first]
    best_feature[nodes] = c[first]
    best_threshold[nodes] = (v[r[first], c[first]] + v[r[first] + 1, c[first]]) / 2
    return best_gain, best_feature, best_threshold, G, H


def fit_boosted(x: np.ndarray, y: np.ndarray, eta: float, gamma: float, max_depth: int,
                rounds: int = 100, reg_lambda: float = 1.0) -> tuple[float, list[Tree]]:
    """Fit ``rounds`` trees; returns the starting prediction and the trees."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(y)
    base = float(y.mean()) if n else 0.0
    if eta == 0 or n == 0:
        return base, []
    order = np.argsort(x, axis=0, kind="stable")
    pred = np.full(n, base)
    trees = []
    for _ in range(rounds):
        g = pred - y
        tree = Tree()
        tree.add(0.0)
        seq = order
        nd = np.zeros(n, dtype=np.int64)
        counts = np.array([n])
        level_ids = [0]
        for depth in range(max_depth + 1):
            n_nodes = len(level_ids)
            if depth < max_depth:
                gain, feat, thr, G, H = _level_splits(x, seq, g, nd, counts, reg_lambda)
            else:
                G = np.bincount(nd, weights=g[seq[:, 0]], minlength=n_nodes)
                H = counts.astype(float)
                gain, feat, thr = np.zeros(n_nodes), np.full(n_nodes, -1), np.zeros(n_nodes)
            split = (feat >= 0) & (gain > gamma)
            child = np.full((n_nodes, 2), -1)
            next_ids = []
            for j in np.nonzero(split)[0]:
                tree_id = level_ids[j]
                tree.feature[tree_id], tree.threshold[tree_id] = int(feat[j]), float(thr[j])
                tree.left[tree_id], tree.right[tree_id] = tree.add(0.0), tree.add(0.0)
                child[j] = (len(next_ids), len(next_ids) + 1)
                next_ids += [tree.left[tree_id], tree.right[tree_id]]
            leaves = np.nonzero(~split)[0]
            for j in leaves:
                tree.value[level_ids[j]] = float(-G[j] / (H[j] + reg_lambda) * eta)
            if not next_ids:
                break
            # Each open row's child in the next level, or the end marker once in a leaf.
            rows = seq[:, 0]
            j = nd
            go_left = x[rows, np.maximum(feat[j], 0)] < thr[j]
            row_child = np.where(split[j], np.where(go_left, child[j, 0], child[j, 1]), len(next_ids))
            new_node = np.empty(n, dtype=np.int64)
            new_node[rows] = row_child
            keys = _small_keys(new_node[seq], len(next_ids) + 1)
            perm = np.argsort(keys, axis=0, kind="stable")
            m_next = int((row_child < len(next_ids)).sum())
            seq = np.take_along_axis(seq, perm[:m_next], axis=0)
            nd = new_node[seq[:, 0]]
            counts = np.bincount(nd, minlength=len(next_ids))
            level_ids = next_ids
        trees.append(tree)
        pred = pred + tree.predict(x)
    return base, trees


def predict_boosted(model: tuple[float, list[Tree]], x: np.ndarray) -> np.ndarray:
    base, trees = model
    x = np.asarray(x, dtype=float)
    out = np.full(len(x), base)
    for tree in trees:
        out += tree.predict(x)
    return out


def model_to_dict(model: tuple[float, list[Tree]]) -> dict:
    base, trees = model
    return {"base": base, "trees": [{"feature": t.feature, "threshold": t.threshold, "left": t.left,
                                     "right": t.right, "value": t.value} for t in trees]}


def model_from_dict(data: dict) -> tuple[float, list[Tree]]:
    trees = [Tree([int(v) for v in t["feature"]], [float(v) for v in t["threshold"]],
                  [int(v) for v in t["left"]], [int(v) for v in t["right"]], [float(v) for v in t["value"]])
             for t in data["trees"]]
    return float(data["base"]), trees
