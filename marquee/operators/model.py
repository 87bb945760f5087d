"""Boosted-tree regression: feature selection, fitting, prediction and error.

Parameters use the boosting vocabulary of the search: ``eta`` is the step
size, ``gamma`` the least loss reduction needed to split, ``max_depth`` the
tree depth and ``rounds`` the number of trees.  Two learners are offered:

``exact`` (default)
    Exact greedy splits with an L2 penalty of 1 on leaf weights, starting from
    the label mean (:mod:`marquee.operators.boosted`).  Tables too large for
    exact splits are fitted on all their rows with features cut into bins,
    the largest ones distributed; scoring is distributed.
``mllib``
    MLlib's ``GBTRegressor``, every fit a distributed job, for training tables
    too large for one task.  ``minInfoGain`` is a variance reduction per row of
    a node while ``gamma`` is a total loss reduction, so ``gamma`` is passed as
    ``gamma / n_train`` (exact at the root, more permissive below it).  MLlib
    cannot express a step size of 0, which adds nothing to the starting
    prediction; such a model is the constant training mean.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.boosted import BoostedModel, fit_exact

FEATURES = "features"
PREDICTION = "prediction"
DEFAULT_ROUNDS = 100
DEFAULT_MAX_BINS = 32


def feature_label_split(df: DataFrame, label: str, ids: Sequence[str] = ()) -> list[str]:
    """Numeric columns other than the label and ids, in table order."""
    skip = {label, *ids}
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def align_features(df: DataFrame, feature_names: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Project scoring input onto the training features, in training order."""
    return df.select(*ids, *feature_names)


def model_features(model) -> list[str]:
    """Feature names and order a fitted model was trained on."""
    if isinstance(model, BoostedModel):
        return list(model.features)
    for stage in model.stages:
        if isinstance(stage, VectorAssembler) or hasattr(stage, "getInputCols"):
            return list(stage.getInputCols())
    raise ValueError("model has no feature assembler")


def booster(label: str, eta: float, gamma: float, max_depth: int, n_train: int,
            rounds: int = DEFAULT_ROUNDS, seed: int = 42, max_bins: int = DEFAULT_MAX_BINS) -> GBTRegressor:
    """A squared-error boosted-tree estimator for ``eta > 0``."""
    if not 0 < eta <= 1:
        raise ValueError(f"eta must be in (0, 1] for a boosted model, got {eta}")
    return GBTRegressor(featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION,
                        lossType="squared", maxIter=int(rounds), stepSize=float(eta),
                        maxDepth=int(max_depth), minInfoGain=float(gamma) / max(int(n_train), 1),
                        maxBins=max_bins, seed=seed, cacheNodeIds=True)


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error")


def fit_regressor(df: DataFrame, label: str, features: Sequence[str], eta: float = 0.3,
                  gamma: float = 0.0, max_depth: int = 6, rounds: int = DEFAULT_ROUNDS,
                  seed: int = 42, n_train: int | None = None, learner: str = "exact"):
    """Fit boosted trees on complete rows; with ``eta == 0`` the model predicts the label mean."""
    if learner == "exact":
        return fit_exact(df, label, features, eta, gamma, max_depth, rounds, n_rows=n_train)
    if learner != "mllib":
        raise ValueError(f"unknown learner {learner!r}")
    assembler = _assembler(features)
    if eta == 0:
        mean = df.agg(F.avg(label)).first()[0]
        const = SQLTransformer(statement=f"SELECT *, CAST({float(mean)!r} AS DOUBLE) AS {PREDICTION} "
                                         "FROM __THIS__")
        return Pipeline(stages=[assembler, const]).fit(df)
    if n_train is None:
        n_train = df.count()
    est = booster(label, eta, gamma, max_depth, n_train, rounds, seed)
    return Pipeline(stages=[assembler, est]).fit(df)


def predict(model, df: DataFrame, ids: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """One prediction per row, next to its ids and any kept columns."""
    others = [*ids, *(c for c in keep if c not in ids)]
    scored = model.transform(align_features(df, [c for c in model_features(model) if c not in others], others))
    return scored.select(*others, F.col(PREDICTION).cast("double"))


def save_model(model, path: str, spark: SparkSession) -> None:
    """Save a fitted model, replacing what is at ``path``."""
    if isinstance(model, BoostedModel):
        model.save(spark, path)
    else:
        model.write().overwrite().save(path)


def _holds_text(spark: SparkSession, folder: str) -> bool:
    try:
        return not spark.read.text(folder).isEmpty()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise


def load_model(spark: SparkSession, path: str):
    """Load a model saved by :func:`save_model`, whichever learner fitted it.

    Raises ``FileNotFoundError`` when there is no model at ``path``; other
    failures, such as denied access, keep their own error.
    """
    if _holds_text(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    if _holds_text(spark, path):
        return BoostedModel.load(spark, path)
    raise FileNotFoundError(f"no model at {path}")


def model_version(model) -> str:
    """A name for one fitted model, the same before saving and after loading."""
    if isinstance(model, BoostedModel):
        return hashlib.sha1(model.to_json().encode()).hexdigest()[:12]
    return model.uid


def mean_absolute_error(df: DataFrame, label: str, prediction: str = PREDICTION,
                        by: Sequence[str] = (), name: str = "mae") -> DataFrame:
    """Mean of |prediction - label|, overall or per group."""
    err = F.avg(F.abs(F.col(prediction) - F.col(label))).alias(name)
    return df.groupBy(*by).agg(err) if by else df.agg(err)
