"""Document quality from two classifiers that teach each other.

One classifier sees the text, the other only what is known about the page
(language, source, length).  In each round both label all unlabelled
documents, and the labels one is sure of become training rows of the other.
Spark adds up what those rows contribute to the next fit, so their number has
no limit.  In the end both are calibrated on labelled rows neither has seen,
which also decides how much each counts, and together they score all
documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.labelled import labelled_rows
from marquee.llm.storage import stored

_PLACES = 48
_BYTE_CLASS = np.zeros(256, np.int64)
for _k, _characters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  b" \t", b"\r\n", b".,;:'\"-()?", b"#$%&*+/<=>@[\\]^_`{|}~!"), 1):
    _BYTE_CLASS[list(_characters)] = _k


def text_view(text: str | None) -> np.ndarray:
    """What kinds of characters, words and lines a text is made of, as shares of the whole."""
    raw = (text or "").encode()
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    n, w = max(1, len(raw)), max(1, len(words))
    kinds = np.bincount(_BYTE_CLASS[np.frombuffer(raw, np.uint8)], minlength=8) / n
    again = sum(map(bytes.__eq__, words[1:], words[:-1])) / w
    pairs = len(set(zip(words, words[1:]))) / w
    closing = sum(1 for x in words if x[-1] in b"#$%&*!|") / w
    bare = sum(1 for x in words if len(x) == 1 and not x.isalnum()) / w
    return np.concatenate([kinds, np.sqrt(kinds[[2, 3, 7]]), [
        again, pairs, len(set(words)) / w, closing, bare, len(set(lines)) / max(1, len(lines)),
        min(30.0, n / w) / 10, np.log1p(w) / 5, len(lines) / w, float(w < 5)]])


def page_view(lang: str | None, source: str | None, n_chars: float | None) -> np.ndarray:
    """Language and source as hashed indicators, and the page's length."""
    out = np.zeros(_PLACES + 2)
    for name, value in (("lang", lang), ("source", source)):
        out[zlib.crc32(f"{name}={value}".encode()) % _PLACES] += 1
    size = 0.0 if n_chars is None or not np.isfinite(n_chars) else np.log1p(max(0.0, n_chars)) / 5
    out[-2:] = size, size * size
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    """Logistic regression on standardised features, fitted by Newton steps with a quadratic penalty."""

    middle: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Logistic:
        model = cls(x.mean(axis=0), x.std(axis=0) + 1e-6, np.zeros(x.shape[1] + 1))
        for _ in range(30):
            model, moved = model.improved(*model.slope_and_curve(x, y))
            if moved < 1e-6:
                break
        return model

    def rows(self, x: np.ndarray) -> np.ndarray:
        # Values far outside the training range count as its edge.
        return np.hstack([np.clip((x - self.middle) / self.scale, -8, 8), np.ones((len(x), 1))])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self.rows(x) @ self.weights

    def slope_and_curve(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the rows add to the first and second derivative of the loss; sums over parts of the rows add up."""
        rows = self.rows(x)
        p = _sigmoid(rows @ self.weights)
        return rows.T @ (p - y), (rows * (p * (1 - p))[:, None]).T @ rows

    def improved(self, slope: np.ndarray, curve: np.ndarray, penalty: float = 1.0) -> tuple[Logistic, float]:
        """The model after one Newton step, and the step's largest part."""
        ridge = np.append(np.full(len(slope) - 1, penalty), 1e-3)
        step = np.linalg.solve(curve + np.diag(ridge), slope + ridge * self.weights)
        moved = float(np.abs(step).max())
        return Logistic(self.middle, self.scale, self.weights - step * min(1.0, 5 / (moved + 1e-9))), moved


@dataclass
class QualityModel:
    text: Logistic
    page: Logistic
    both: Logistic

    def score(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = self.text.logit(text), self.page.logit(page)
        return _sigmoid(a), _sigmoid(b), _sigmoid(self.both.logit(np.column_stack([a, b])))


def sure_above(p: np.ndarray, right: np.ndarray, sure: float) -> float:
    """The lowest ``p`` from which on a share ``sure`` of labelled rows is right, with one more error assumed."""
    order = np.argsort(-p, kind="stable")
    share = np.cumsum(right[order]) / (np.arange(len(p)) + 2)
    enough = np.flatnonzero(share >= sure)
    return float(p[order][enough[-1]]) if len(enough) else np.inf


def _lessons(teachers: list[Logistic], borders: list[tuple[float, float]], pupils: list[Logistic]):
    """Sums over the documents that the other view's teacher is sure of, per view and label: number, slope and curve."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((2, 1 + len(m.weights) * (1 + len(m.weights)))) for m in pupils]
        for batch in batches:
            if not len(batch):
                continue
            views = [np.stack(batch[name]) for name in ("text", "page")]
            for k, pupil in enumerate(pupils):
                p = _sigmoid(teachers[1 - k].logit(views[1 - k]))
                bad, good = borders[1 - k]
                for label, certain in enumerate((p <= bad, p >= good)):
                    slope, curve = pupil.slope_and_curve(views[k][certain], np.full(certain.sum(), float(label)))
                    sums[k][label] += np.concatenate([[certain.sum()], slope, curve.ravel()])
        joined = np.concatenate([part.ravel() for part in sums])
        yield pd.DataFrame({"place": np.arange(len(joined)), "amount": joined})
    return run


def cotrain(text: np.ndarray, page: np.ndarray, label: np.ndarray, free: DataFrame, rounds: int = 3, steps: int = 2,
            sure: float = 0.95) -> QualityModel:
    """Fit on labelled rows of both views and on the unlabelled documents ``free`` (``text`` and ``page`` features).

    Each round takes ``steps`` passes over ``free``.  A classifier labels only
    documents that it scores as high, or as low, as labelled rows it has not
    seen and of which it gets a share ``sure`` right, and it has to be so sure of
    some good and some bad ones; one that never is only learns.  However many
    documents the classifiers label for each other, those of either label count
    at most as much as the labelled rows with it.  The round that does best on
    labelled rows not trained on is kept.
    """
    held = np.arange(len(label)) % 4 == 0
    views, label = (text, page), label.astype(float)
    models = [Logistic.fit(view[~held], label[~held]) for view in views]
    taught = np.array([(label[~held] == k).sum() for k in (0, 1)])

    def calibrated(models: list[Logistic]) -> tuple[float, QualityModel]:
        logits = np.column_stack([m.logit(v[held]) for m, v in zip(models, views)])
        both = Logistic.fit(logits, label[held])
        p = np.clip(_sigmoid(both.logit(logits)), 1e-9, 1 - 1e-9)
        return -float(np.log(np.where(label[held] == 1, p, 1 - p)).mean()), QualityModel(*models, both)

    tried = [calibrated(models)]
    for _ in range(rounds):
        teachers, borders = models, []
        for view, model in zip(views, models):
            p = _sigmoid(model.logit(view[held]))
            borders.append((1 - sure_above(1 - p, label[held] == 0, sure), sure_above(p, label[held] == 1, sure)))
        if not np.isfinite(borders).all(axis=1).any():
            break
        for _ in range(steps):
            sums = free.mapInPandas(_lessons(teachers, borders, models), "place int, amount double").groupBy("place").agg(
                F.sum("amount").alias("amount")).toPandas().sort_values("place")["amount"].to_numpy()
            improved = []
            for view, model in zip(views, models):
                size = len(model.weights)
                own, sums = np.split(sums, [2 * (1 + size * (1 + size))]) if len(sums) else (np.zeros(0), sums)
                slope, curve = model.slope_and_curve(view[~held], label[~held])
                own = own.reshape(2, -1)
                if own.size and own[:, 0].all():
                    share = np.minimum(1.0, taught / own[:, 0])
                    slope, curve = slope + share @ own[:, 1:1 + size], curve + (share @ own[:, 1 + size:]).reshape(size, size)
                improved.append(model.improved(slope, curve)[0])
            models = improved
        tried.append(calibrated(models))
    return min(tried, key=lambda t: t[0])[1]


def _views(lang_col: str, source_col: str, size_col: str, text_col: str):
    @F.pandas_udf("text array<float>, page array<float>")
    def views(text: pd.Series, lang: pd.Series, source: pd.Series, size: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"text": [text_view(t) for t in text],
                             "page": [page_view(*x) for x in zip(lang, source, size)]})
    return views(F.col(text_col), F.col(lang_col).cast("string"), F.col(source_col).cast("string"),
                 F.col(size_col).cast("double"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                size_col: str = "n_chars", most_labelled: int = 8000) -> QualityModel | None:
    """Fit on at most ``most_labelled`` labelled documents and on all others; None without both labels."""
    docs = docs.select(*{id_col, text_col, lang_col, source_col, size_col})
    views = _views(lang_col, source_col, size_col, text_col).alias("v")
    rows = labelled_rows(docs, labels, label_col, id_col, most_labelled).select("label", views).select(
        "label", "v.text", "v.page").toPandas()
    if not {0, 1} <= set(rows["label"]):
        return None
    rows = rows.iloc[np.argsort([zlib.crc32(np.asarray(t).tobytes()) for t in rows["text"]], kind="stable")]
    free = docs.select(id_col, views).join(labels.where(F.col(label_col).isNotNull()).select(id_col), id_col, "left_anti")
    return cotrain(np.stack(rows["text"]), np.stack(rows["page"]), rows["label"].to_numpy(),
                   stored(free.select("v.text", "v.page")))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source", size_col: str = "n_chars",
                  threshold: float = 0.5, **options) -> DataFrame:
    """``docs`` with ``text_score``, ``page_score``, ``quality_score`` and ``accepted``.

    ``labels`` holds quality 1 (good) or 0 for some ids.  A document is
    accepted when its combined score reaches ``threshold``.  Null and empty
    texts and unknown languages or sources are scored like any others.
    Without labels of both kinds there is nothing to learn: scores are null
    and every document is accepted.
    """
    own = ("text_score", "page_score", "quality_score", "accepted")
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in own))
    model = fit_quality(docs, labels, id_col, text_col=text_col, lang_col=lang_col, source_col=source_col,
                        size_col=size_col, **options)
    if model is None:
        return docs.select("*", *(F.lit(None).cast("double").alias(c) for c in own[:3]), F.lit(True).alias("accepted"))

    @F.pandas_udf("text double, page double, both double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series, size: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("text", "page", "both"), model.score(
            np.stack([text_view(t) for t in text]), np.stack([page_view(*x) for x in zip(lang, source, size)])))))

    scored = docs.withColumn("_score", score(F.col(text_col), F.col(lang_col).cast("string"),
                                             F.col(source_col).cast("string"), F.col(size_col).cast("double")))
    return scored.select(*(F.col(f"`{c}`") for c in docs.columns), F.col("_score.text").alias("text_score"),
                         F.col("_score.page").alias("page_score"), F.col("_score.both").alias("quality_score"),
                         (F.col("_score.both") >= threshold).alias("accepted"))
