"""From raw documents to a training mix: filter, deduplicate, decontaminate, pseudonymise, mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps.  :func:`run` stores every stage's result, so a failed stage starts
again from the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import benchmark_leaks, near_copies, pseudonyms, quality_cotraining, source_mix
from marquee.llm.jobs import MIX_TARGETS, pseudonym_key, table
from marquee.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifiers accept."""
    return quality_cotraining.score_quality(docs, table(spark, data_dir, "labels")).where("accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.drop_leaks(docs, table(spark, data_dir, "benchmark"))


def without_personal_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal values."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents sampled for the target mix, with their topic, tokens and chance."""
    return source_mix.calibrated_sample(source_mix.with_topic(docs), MIX_TARGETS).where("sampled").drop("sampled")


STAGES = [
    ("quality", good_quality),
    ("near copies", one_of_each_group),
    ("benchmark leaks", without_benchmark_items),
    ("personal values", without_personal_values),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
