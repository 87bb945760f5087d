"""The actor_items topic: frames, decoding, publishing and the streaming jobs over it.

A message value is a frame (zero byte, 4-byte big-endian schema id) around
one Avro binary record of the 58 feature-table fields.  Jobs read the topic
from a folder of Parquet files with Kafka's columns, or from Kafka when the
session names its servers in ``spark.marquee.kafka.servers``; published rows
then go to the topic too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import film
from marquee.functions.avro import avro_schema_json
from marquee.operators.cleaning import distinct_rows, fill_defaults
from marquee.operators.model import model_version
from marquee.operators.splits import key_bucket
from marquee.plans.dataset import load_feature_dataset, read_dataset
from marquee.plans.training import best_model, search_results
from marquee.session import job_dir
from marquee.sources.database import named_function, upsert_rows
from marquee.sources.messages import read_messages, write_messages
from marquee.sources.store import read_table, table_exists
from marquee.streaming.decode import STATUS, decode_records, encode_records, strip_frame
from marquee.streaming.jobs import (dedup_query, deduplicated, hourly_counts_query, hourly_totals, quarantine_query,
                                    read_batches, scoring_query)
from marquee.streaming.publish import publish_pages, publish_table

TOPIC_TABLE = "actor_messages"
AVRO_SCHEMA = avro_schema_json(film.FEATURE_SCHEMA, "ActorItem")
PAGE_SIZE = 100
KAFKA_CONF = "spark.marquee.kafka.servers"
#: A database table for predictions, and ``module:function`` that returns a DB-API connection to it.
DATABASE_TABLE_CONF, DATABASE_CONNECT_CONF = "spark.marquee.predictions.table", "spark.marquee.predictions.connect"


def topic_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{TOPIC_TABLE}.parquet"


def kafka_options(spark: SparkSession) -> dict[str, str]:
    """Connection options of the session's Kafka servers; empty when it names none."""
    servers = spark.conf.get(KAFKA_CONF, None)
    return {"kafka.bootstrap.servers": servers} if servers else {}


def messages(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    if kafka := kafka_options(spark):
        return read_messages(spark, film.TOPIC, kafka, stream, "kafka")
    return read_messages(spark, topic_path(data_dir), stream=stream)


def strip_message_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's frame status, schema id and payload."""
    framed = strip_frame(messages(spark, data_dir), "value", film.SCHEMA_ID)
    return framed.select("partition", "offset", "status", "schema_id", "payload")


def decode_actor_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's status and, when it is well formed, its 58 decoded fields."""
    decoded = decode_records(messages(spark, data_dir), AVRO_SCHEMA, "value", film.SCHEMA_ID)
    return decoded.select("partition", "offset", F.decode("key", "UTF-8").alias("key"), STATUS,
                          *[F.col(f"record.{c}").alias(c) for c in film.FEATURE_COLUMNS])


def decoded_records(spark: SparkSession, data_dir: str, *message_columns: str) -> DataFrame:
    """The 58 fields of every well-formed message, after the given columns of the message itself."""
    decoded = decode_records(messages(spark, data_dir), AVRO_SCHEMA, "value", film.SCHEMA_ID)
    return decoded.where(F.col(STATUS) == "ok").select(*message_columns, "record.*")


def held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feature rows of test keys with missing numbers sent as 0, as the producer sends them."""
    rows = distinct_rows(read_dataset(spark, data_dir))
    test = rows.filter(key_bucket(film.KEY, film.SPLIT_SEED, film.TEST_BUCKETS) == 0)
    return fill_defaults(test)


def to_messages(rows: DataFrame) -> DataFrame:
    return encode_records(rows, film.KEY, AVRO_SCHEMA, film.SCHEMA_ID, film.TOPIC, [film.SOURCE_HEADER])


def publish_actor_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every held-out feature row as one keyed, framed message; returns the stored messages."""
    sink = job_dir(spark, "publish_actor_items", data_dir)
    stored = publish_table(to_messages(held_out_rows(spark, data_dir)), sink)
    if kafka := kafka_options(spark):
        write_messages(stored, film.TOPIC, "kafka", kafka)
    return stored


def resume_publish_from_cursor(spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE,
                               stop_after: int | None = 1) -> DataFrame:
    """Incremental publish in key order from a stored cursor, stopped after ``stop_after`` pages and resumed.

    Returns every message the two runs wrote, none when there is nothing to publish.
    """
    base = job_dir(spark, "resume_publish_from_cursor", data_dir)
    rows = held_out_rows(spark, data_dir)
    publish_pages(rows, film.KEY, to_messages, f"{base}/messages", f"{base}/cursor", page_size, stop_after)
    publish_pages(rows, film.KEY, to_messages, f"{base}/messages", f"{base}/cursor", page_size)
    if not table_exists(spark, f"{base}/messages"):
        return to_messages(rows.limit(0))
    return read_table(spark, f"{base}/messages")


def _paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    base = job_dir(spark, job, data_dir)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_frame_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: malformed messages routed to a quarantine sink with their status."""
    sink, checkpoint = _paths(spark, "stream_frame_quarantine", data_dir)
    quarantine_query(messages(spark, data_dir, stream=True), AVRO_SCHEMA, sink, checkpoint,
                     film.SCHEMA_ID).awaitTermination()
    schema = "partition int, offset bigint, key binary, value binary, status string"
    return read_batches(spark, sink, schema).select("partition", "offset", "key", "value", STATUS)


def dedup_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: the first copy of each message (same key, value and timestamp), late copies dropped."""
    sink, checkpoint = _paths(spark, "dedup_redelivered_messages", data_dir)
    dedup_query(messages(spark, data_dir, stream=True), sink, checkpoint).awaitTermination()
    return deduplicated(spark, sink)


def hourly_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: per UTC hour of creation, messages, well-formed messages and distinct keys."""
    sink, checkpoint = _paths(spark, "hourly_message_counts", data_dir)
    hourly_counts_query(messages(spark, data_dir, stream=True), AVRO_SCHEMA, sink, checkpoint,
                        film.SCHEMA_ID).awaitTermination()
    schema = "window_start timestamp, key binary, messages bigint, ok_messages bigint"
    return hourly_totals(read_batches(spark, sink, schema))


PREDICTION_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()),
                                  T.StructField("offset", T.LongType()),
                                  T.StructField("nconst", T.StringType()),
                                  T.StructField("prediction", T.DoubleType())])


def scoring_dir(spark: SparkSession, data_dir: str, model, job: str) -> str:
    """Folder of one model's scoring stream: a new model scores the topic anew instead of adding to old scores."""
    return f"{job_dir(spark, job, data_dir)}/model-{model_version(model)}"


def prediction_database(spark: SparkSession) -> Callable[[DataFrame], None] | None:
    """Writes predictions to the database table that the session names, if it names one."""
    table = spark.conf.get(DATABASE_TABLE_CONF, None)
    if not table:
        return None
    connect = named_function(spark.conf.get(DATABASE_CONNECT_CONF))
    return lambda scored: upsert_rows(scored, connect, table, ["partition", "offset"])


def score_stream(spark: SparkSession, data_dir: str, model, job: str) -> DataFrame:
    """Score the topic with ``model``, resuming where its own stream stopped; returns all its predictions."""
    base = scoring_dir(spark, data_dir, model, job)
    scoring_query(messages(spark, data_dir, stream=True), AVRO_SCHEMA, model, film.KEY, f"{base}/predictions",
                  f"{base}/quarantine", f"{base}/checkpoint", film.SCHEMA_ID,
                  also=prediction_database(spark)).awaitTermination()
    return read_batches(spark, f"{base}/predictions", PREDICTION_SCHEMA).select(
        "partition", "offset", "nconst", "prediction")


QUARANTINE_SCHEMA = ("partition int, offset bigint, key binary, value binary, status string, "
                     "timestamp timestamp")


def score_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the scoring stream quarantined, per status and UTC day of creation.

    Runs (or resumes) the scoring stream, then reads its quarantine sink.
    """
    model = best_model(spark, data_dir)
    score_stream(spark, data_dir, model, "score_actor_stream")
    quarantined = read_batches(spark, scoring_dir(spark, data_dir, model, "score_actor_stream") + "/quarantine",
                               QUARANTINE_SCHEMA)
    day = F.window("timestamp", "1 day")["start"].alias("day_start")
    return quarantined.groupBy(day, STATUS).agg(F.count(F.lit(1)).alias("messages"))


def score_actor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: one predicted rating per well-formed message, written durably with a checkpoint."""
    return score_stream(spark, data_dir, best_model(spark, data_dir), "score_actor_stream")


def rating_predictor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run: store the feature table, search, refit and save the model, score the stream.

    Each step runs only when its stored result is missing, whichever job
    stored it, and scoring resumes from the model's checkpoint.
    """
    if not table_exists(spark, job_dir(spark, "load_feature_dataset", data_dir)):
        load_feature_dataset(spark, data_dir)
    search_results(spark, data_dir)
    return score_stream(spark, data_dir, best_model(spark, data_dir), "rating_predictor_run")
