"""Stored tables that hold one current row per key and take in changes batch by batch.

Rows are dealt into parts by their key, and a batch rewrites only the parts it
touches::

    <table>/data/<commit>/part=<part>/*.parquet
    <table>/log/<commit>/*.json      one record per part that the commit rewrote

A part's contents are those of the latest commit that rewrote it.  Data becomes
visible with its log records, so a stopped run changes nothing, and a batch
that was taken in once is recognised by its label when it comes again.
Superseded folders stay for the operator's own retention policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"
_LOG_SCHEMA = "commit string, part string, label string"


def hash_part(parts: int, *keys: str) -> Column:
    """One of ``parts`` parts, chosen by the key's hash."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string")


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true").json(f"{path}/log")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def _folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Folder that holds each part's current rows."""
    log = _log(spark, path)
    if log is None:
        return {}
    latest = log.where("part is not null").groupBy("part").agg(F.max("commit").alias("commit")).collect()  # a row per part
    return {r["part"]: f"{path}/data/{r['commit']}/{PART}={r['part']}" for r in latest}


def _rows(spark: SparkSession, schema: T.StructType | str, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All current rows; none when nothing was taken in yet."""
    return _rows(spark, schema, list(_folders(spark, path).values()))


def merge_rows(changes: DataFrame, path: str, part: Column, settle: Callable[[DataFrame], DataFrame],
               label: str | None = None) -> None:
    """Take ``changes`` into the table at ``path``.

    ``part`` deals rows into parts by their key, without characters that
    folder names can't hold.  ``settle`` reduces old and new rows of the same
    keys to those that stay.  Changes with a ``label`` that the table has seen
    are skipped.
    """
    spark = changes.sparkSession
    log = _log(spark, path)
    if label is not None and log is not None and not log.where(F.col("label") == label).isEmpty():
        return
    dealt = changes.withColumn(PART, part).persist()
    try:
        touched = [r[0] for r in dealt.select(PART).distinct().collect()]  # at most as many as there are parts
        current = _folders(spark, path)
        old = _rows(spark, changes.schema, [current[p] for p in touched if p in current])
        merged = settle(old.unionByName(dealt.drop(PART))).withColumn(PART, part).hint("rebalance", PART)
        commit = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        merged.write.partitionBy(PART).parquet(f"{path}/data/{commit}")
        records = [(commit, p, label) for p in touched] or [(commit, None, label)]
        spark.createDataFrame(records, _LOG_SCHEMA).coalesce(1).write.json(f"{path}/log/{commit}")
    finally:
        dealt.unpersist()


def newest(keys: list[str], order: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Keeps the row with the largest ``order`` columns per key; nulls count as smallest."""
    def settle(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in {*keys, *order}]
        best = rows.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("best"))
        return best.select(*(F.col(c) if c in keys else F.col(f"best.{c}").alias(c) for c in rows.columns))
    return settle
