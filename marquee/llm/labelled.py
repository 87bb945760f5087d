"""Bounded samples of labelled documents for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_ids(rows: DataFrame, id_col: str, size: int, seed: int) -> DataFrame:
    """``size`` rows at most, chosen by a hash of the id, so that the same rows come out every time."""
    return rows.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), id_col).limit(size)


def labelled_rows(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, size: int) -> DataFrame:
    """Documents with their ``label``, ``size`` at most.

    Labels of unknown documents and null labels are left out; of
    contradicting labels the largest counts.  The sample is small by its
    limit, so it is sent to the documents and not the other way round.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).cast("int").alias("label"))
    return docs.join(F.broadcast(sampled_ids(known, id_col, size, 1)), id_col)
