"""Ready-made jobs: each applies one operator to its whole table in a data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as Parquet under their own names, and returns a DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import (benchmark_leaks, main_text, near_copies, phrases, pseudonyms, quality_cotraining,
                         repeated_bytes, similar_vectors, source_mix, toxicity_grades)

KEY_CONF = "spark.marquee.pseudonymKey"

#: Token shares to mix to: languages by name (others keep their share), sources and topics evened out by an
#: exponent on their size.
MIX_TARGETS = {"source": 0.5, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}, "topic": 0.7}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The key set for the session; without one, a random key that lasts as long as the session."""
    if not spark.conf.get(KEY_CONF, None):
        spark.conf.set(KEY_CONF, secrets.token_hex(32))
    return spark.conf.get(KEY_CONF)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links of cosine 0.95 or more and its group."""
    return similar_vectors.similar_vector_groups(table(spark, data_dir, "embeddings"), threshold=0.95)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal values replaced by pseudonyms, and their number."""
    return pseudonyms.pseudonymise(table(spark, data_dir, "documents"), pseudonym_key(spark), count_col="n_replaced")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its chance to be sampled and the draw, mixed by source, language and kind of content."""
    docs = source_mix.with_topic(table(spark, data_dir, "documents"))
    return source_mix.calibrated_sample(docs, MIX_TARGETS).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality scores and whether it is accepted."""
    return quality_cotraining.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).select(
        "doc_id", "text_score", "page_score", "quality_score", "accepted")


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies (five-word shingles, 85 per cent shared)."""
    return near_copies.near_copy_groups(table(spark, data_dir, "documents"), percent=85)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected toxicity grade."""
    return toxicity_grades.grade_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur more than once."""
    return repeated_bytes.remove_repeated_strings(table(spark, data_dir, "documents"), length=400, with_text=True)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and how much of it."""
    return benchmark_leaks.leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select(
        "doc_id", "item_id", "score")


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return phrases.collocations(table(spark, data_dir, "documents"))
