"""Toxicity as an ordered grade, by cumulative-link regression on sparse text features.

One weight per feature is shared by all grades; each grade has its own
threshold on the common score.  The probability of a grade or worse is the
logistic function of score minus threshold, and their sum over the grades is
the expected severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.benchmark_leaks import plain_words
from marquee.llm.labelled import labelled_rows

_FEATURES = 1 << 18
_PREFIXES = (5, 6)
_PER_WORD = 1 + len(_PREFIXES)
_CACHED_WORDS = 100_000


class _WordFeatures(dict):
    """Feature numbers of a word and its beginnings; emptied when full so memory stays bounded."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        parts = [f"={word}", *(word[:n] for n in _PREFIXES)]
        value = self[word] = tuple(xxhash.xxh3_64_intdigest(p) % _FEATURES for p in parts)
        return value


_word_features = _WordFeatures()


def sparse_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and the logarithm of one plus their counts."""
    words = plain_words(text)
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    flat = np.fromiter((f for w in words for f in _word_features[w]), np.int64, len(words) * _PER_WORD)
    places, counts = np.unique(flat, return_counts=True)
    return places, np.log1p(counts)


@dataclass
class GradeModel:
    """Feature weights and one rising threshold per grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, features: tuple[np.ndarray, np.ndarray]) -> float:
        return float(self.weights[features[0]] @ features[1])

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade above the lowest, or a worse one."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -30, 30)))


def _documents_with(places: list[np.ndarray]) -> np.ndarray:
    """In how many documents each feature occurs."""
    found = np.zeros(_FEATURES, np.int64)
    for features in places:
        found[features] += 1
    return found


def fit_grades(places: list[np.ndarray], values: list[np.ndarray], grade: np.ndarray, penalty: float = 5e-3,
               least_docs: int = 3, most_share: float = 0.25, steps: int = 300) -> GradeModel:
    """Accelerated proximal gradient on the cumulative-link likelihood with an absolute-value penalty.

    Features in fewer than ``least_docs`` training documents or in more than
    ``most_share`` of them tell nothing about toxicity and have weight 0.
    """
    n, found = len(places), _documents_with(places)
    known = (found >= least_docs) & (found <= most_share * n)
    use = [known[p] for p in places]
    doc = np.repeat(np.arange(n), [np.count_nonzero(u) for u in use])
    kept, column = np.unique(np.concatenate([p[u] for p, u in zip(places, use)]), return_inverse=True)
    column = column.astype(np.int32)
    value = np.concatenate([v[u] for v, u in zip(values, use)]).astype(float)
    largest = np.sqrt(np.bincount(column, value ** 2, len(kept)) / n) + 1e-9
    value = value / largest[column]
    grades = np.arange(1, grade.max() + 1)
    above = (grade[:, None] >= grades).astype(float)
    threshold = -np.log((above.mean(axis=0) + 1e-3) / (1 - above.mean(axis=0) + 1e-3))

    if not len(kept):
        return GradeModel(np.zeros(_FEATURES), threshold)

    # The largest eigenvalue of the features' second moments bounds the curvature.
    probe = np.ones(len(kept))
    for _ in range(15):
        probe /= np.linalg.norm(probe) + 1e-12
        probe = np.bincount(column, value * np.bincount(doc, value * probe[column], n)[doc], len(kept))
    rate = 1 / (len(grades) * (np.linalg.norm(probe) / n + 1) / 4)
    weights = ahead = np.zeros(len(kept))
    border, border_ahead, pace = threshold, threshold, 1.0
    for _ in range(steps):
        score = np.bincount(doc, value * ahead[column], n)
        error = 1 / (1 + np.exp(-np.clip(score[:, None] - border_ahead, -30, 30))) - above
        moved = ahead - rate * np.bincount(column, value * error.sum(axis=1)[doc], len(kept)) / n
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        shifted = np.maximum.accumulate(border_ahead + rate * error.mean(axis=0))
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, border_ahead = (new + (pace - 1) / faster * (new - old) for new, old in
                               ((moved, weights), (shifted, border)))
        weights, border, pace = moved, shifted, faster
    full = np.zeros(_FEATURES)
    full[kept] = weights / largest
    return GradeModel(full, border)


def severity_grades(places: list[np.ndarray], values: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from labels that only say toxic or not.

    Toxic documents are split at the median amount of typical features, those
    ten times as frequent among toxic documents as among the others.
    """
    found = [_documents_with([p for p, t in zip(places, toxic) if t == k]) for k in (0, 1)]
    rate = [(f + 0.5) / (np.count_nonzero(toxic == k) + 1) for k, f in enumerate(found)]
    typical = (rate[1] > 10 * rate[0]) & (found[1] > 2)
    amount = np.array([v[typical[p]].sum() for p, v in zip(places, values)])
    return toxic + ((toxic == 1) & (amount > np.median(amount[toxic == 1])))


def grade_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic",
                   text_col: str = "text", most_labelled: int = 4000, threshold: float = 0.25) -> DataFrame:
    """Grade every document: ``doc_id``, ``severity`` (expected grade), ``grade`` and ``toxic``.

    ``labels`` holds grades from 0 (harmless) upwards for some ids; where
    they are only 0 and 1, toxic documents are split in two grades first (see
    :func:`severity_grades`).  At most ``most_labelled`` documents are used
    to fit.  ``grade`` is the worst grade whose probability reaches
    ``threshold``, and ``toxic`` is whether there is one above 0.  Null and empty texts
    are graded by the thresholds alone.  Without labels of two grades,
    severity is null and nothing is toxic.
    """
    @F.pandas_udf("places array<int>, amounts array<float>")
    def features(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sparse_features(t) for t in text], columns=["places", "amounts"])

    rows = labelled_rows(docs.select(id_col, text_col), labels, label_col, id_col, most_labelled).select(
        id_col, "label", features(text_col).alias("f")).select(id_col, "label", "f.*").toPandas()
    out = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if rows["label"].nunique() < 2:
        return out.select("doc_id", F.lit(None).cast("double").alias("severity"), F.lit(0).alias("grade"),
                          F.lit(False).alias("toxic"))
    rows = rows.sort_values([id_col, "label"], ignore_index=True)
    places, amounts = ([np.asarray(x, kind) for x in rows[c]] for c, kind in (("places", np.int32), ("amounts", np.float32)))
    grade = rows["label"].to_numpy(np.int64)
    del rows
    if grade.max() == 1:
        grade = severity_grades(places, amounts, grade)
    model = fit_grades(places, amounts, grade)
    used = np.flatnonzero(model.weights)

    @F.pandas_udf("severity double, grade int")
    def severity(text: pd.Series) -> pd.DataFrame:
        weights = np.zeros(_FEATURES)
        weights[used] = kept_weights
        local = GradeModel(weights, thresholds)
        reached = local.at_least(np.array([local.score(sparse_features(t)) for t in text]).reshape(-1))
        return pd.DataFrame({"severity": reached.sum(axis=1), "grade": (reached >= threshold).sum(axis=1)})

    kept_weights, thresholds = model.weights[used], model.thresholds
    return out.select("doc_id", severity("text").alias("s")).select(
        "doc_id", "s.severity", "s.grade", (F.col("s.grade") > 0).alias("toxic"))
