"""Stored tables with all-or-nothing commits, in replace or append mode.

A table folder holds immutable data folders and a commit log::

    <table>/data/<commit>/part-*.parquet
    <table>/log/<commit>/part-*.json      one record: commit id and mode

Data is written first and becomes visible only when its log record is
written, so a failed or stopped run leaves the earlier contents whole.  The
current contents are the data of the last ``replace`` commit and of every
``append`` commit after it.  Superseded data folders stay in place for the
operator's own retention policy; nothing here deletes files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("commit", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("label", T.StringType()),
])


def _log(spark: SparkSession, path: str) -> list:
    try:
        log = (spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true")
               .json(f"{path}/log"))
        rows = log.collect()  # one small record per commit
    except Exception as exc:  # no log folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted((r for r in rows if r["commit"]), key=lambda r: r["commit"])


def _commits(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    return [(r["commit"], r["mode"]) for r in _log(spark, path)]


def committed_labels(spark: SparkSession, path: str) -> set[str]:
    """Labels of the table's commits, for writers that must not repeat a unit of work."""
    return {r["label"] for r in _log(spark, path) if r["label"]}


def write_table(df: DataFrame, path: str, mode: str = "replace", label: str | None = None) -> str:
    """Write ``df`` as a new commit of the table at ``path``; returns the commit id.

    ``label`` names the unit of work the commit holds (see :func:`committed_labels`).
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    spark = df.sparkSession
    commit = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(commit_folder(path, commit))
    (spark.createDataFrame([(commit, mode, label)], _LOG_SCHEMA).coalesce(1)
     .write.mode("errorifexists").json(f"{path}/log/{commit}"))
    return commit


def current_folders(spark: SparkSession, path: str) -> list[str]:
    commits = _commits(spark, path)
    start = 0
    for i, (_, mode) in enumerate(commits):
        if mode == "replace":
            start = i
    return [f"{path}/data/{c}" for c, _ in commits[start:]]


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(_commits(spark, path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current contents of a stored table."""
    folders = current_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(*folders)


def commit_folder(path: str, commit: str) -> str:
    return f"{path}/data/{commit}"


def materialize(df: DataFrame, path: str, mode: str = "replace") -> DataFrame:
    """Store ``df`` and return the stored table read back.

    After a replace, the table's contents are exactly the folder just
    committed, so it is read directly.
    """
    commit = write_table(df, path, mode)
    if mode == "replace":
        return df.sparkSession.read.parquet(commit_folder(path, commit))
    return read_table(df.sparkSession, path)
