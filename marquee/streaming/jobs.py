"""Streaming queries over message topics.

Every query checkpoints its progress, so a stop and restart neither loses nor
repeats rows.  Sinks written from ``foreachBatch`` store each micro-batch in
its own ``batch_id=N`` folder with overwrite, so a replayed batch replaces
its earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.sources.keyed import merge_rows, read_keyed
from marquee.streaming.decode import STATUS, decode_records


def start(df: DataFrame, checkpoint: str, trigger: dict | None = None, sink: str | None = None,
          batch_writer: Callable[[DataFrame, int], None] | None = None, name: str | None = None,
          output_mode: str = "append") -> StreamingQuery:
    """Start a query writing to a Parquet sink or through ``batch_writer``, with a checkpoint."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    if batch_writer is not None:
        return writer.foreachBatch(batch_writer).start()
    return writer.format("parquet").start(sink)


def replaceable_batch_writer(sink: str, prepare: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function storing ``prepare(batch)`` under ``sink/batch_id=N``, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, sink: str, schema) -> DataFrame:
    """All stored micro-batches of a ``foreachBatch`` sink (empty when none was written)."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def quarantine_query(stream: DataFrame, avro_schema: str, sink: str, checkpoint: str,
                     schema_id: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Route every malformed message (with its status) to a Parquet quarantine sink."""
    decoded = decode_records(stream, avro_schema, "value", schema_id)
    bad = decoded.filter(F.col(STATUS) != "ok").select("partition", "offset", "key", "value", STATUS)
    return start(bad, checkpoint, trigger, sink=sink)


COPY_ID = "copy_id"


def copy_id() -> Column:
    """16-byte fingerprint of a message's key, value and creation time; a null equals only a null."""
    parts = [F.md5("key"), F.md5("value"), F.unix_micros("timestamp").cast("string")]
    return F.unhex(F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit("-")) for p in parts])))


def first_copies(messages: DataFrame) -> DataFrame:
    """Of each group of rows with one ``copy_id``, the one with the smallest offset, then partition.

    Groups are found on the fingerprints alone; only messages that do have
    copies are regrouped with their contents.
    """
    columns = messages.columns
    repeated = messages.groupBy(COPY_ID).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(COPY_ID)
    ordered = F.struct("offset", "partition", *[c for c in columns if c not in ("offset", "partition")])
    firsts = (messages.join(repeated, COPY_ID, "left_semi")
              .groupBy(COPY_ID).agg(F.min(ordered).alias("first")).select("first.*").select(*columns))
    return messages.join(repeated, COPY_ID, "left_anti").select(*columns).unionByName(firsts)


MESSAGE_SCHEMA = f"partition int, offset bigint, key binary, value binary, timestamp timestamp, {COPY_ID} binary"


def _day() -> Column:
    """UTC day of creation; copies share it, so a batch touches only the days of its messages."""
    return F.coalesce(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("string"), F.lit("none"))


def dedup_query(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a stored table with one row per distinct message, the copy with the smallest offset.

    Each micro-batch is merged into the days it has messages of.  The stream
    keeps no state, so it can run for any time, and a copy with a smaller
    offset replaces the stored one whenever it arrives.
    """
    messages = stream.select("partition", "offset", "key", "value", "timestamp", copy_id().alias(COPY_ID))
    return start(messages, checkpoint, trigger,
                 batch_writer=lambda batch, _: merge_rows(batch, sink, _day(), first_copies))


def deduplicated(spark: SparkSession, sink: str) -> DataFrame:
    """The messages that :func:`dedup_query` has stored in ``sink``."""
    return read_keyed(spark, sink, MESSAGE_SCHEMA).drop(COPY_ID)


def hourly_deltas(batch: DataFrame, avro_schema: str, schema_id: int = 1) -> DataFrame:
    """Per UTC hour and key: messages and well-formed messages of one micro-batch."""
    decoded = decode_records(batch, avro_schema, "value", schema_id)
    return decoded.groupBy(F.window("timestamp", "1 hour")["start"].alias("window_start"), "key").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col(STATUS) == "ok").alias("ok_messages"))


def hourly_counts_query(stream: DataFrame, avro_schema: str, sink: str, checkpoint: str,
                        schema_id: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Write per-(hour, key) counts of each micro-batch; late messages update their own hour."""
    writer = replaceable_batch_writer(sink, lambda b: hourly_deltas(b, avro_schema, schema_id))
    return start(stream, checkpoint, trigger, batch_writer=writer)


def hourly_totals(deltas: DataFrame) -> DataFrame:
    """Fold stored per-batch deltas into one row per hour with exact distinct keys."""
    per_key = deltas.groupBy("window_start", "key").agg(F.sum("messages").alias("messages"),
                                                        F.sum("ok_messages").alias("ok_messages"))
    return per_key.groupBy("window_start").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("ok_messages").cast("bigint").alias("ok_messages"),
        F.count("key").cast("bigint").alias("distinct_keys"))


def scoring_query(stream: DataFrame, avro_schema: str, model, key_field: str, sink: str, quarantine: str,
                  checkpoint: str, schema_id: int = 1, trigger: dict | None = None,
                  also: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Score each well-formed record with ``model``; malformed messages go to ``quarantine``.

    Scoring is stateless; each micro-batch's predictions replace any earlier
    output of the same batch id.  ``also`` gets the stored predictions of each
    batch, once more when the batch is replayed.
    """
    from marquee.operators.model import predict

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch, avro_schema, "value", schema_id).persist()
        try:
            ok = decoded.filter(F.col(STATUS) == "ok").select("partition", "offset", "record.*")
            scored = predict(model, ok, ["partition", "offset", key_field])
            scored.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
            if also is not None:
                also(batch.sparkSession.read.schema(scored.schema).parquet(f"{sink}/batch_id={batch_id}"))
            (decoded.filter(F.col(STATUS) != "ok")
             .select("partition", "offset", "key", "value", STATUS, "timestamp")
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
        finally:
            decoded.unpersist()

    return start(stream, checkpoint, trigger, batch_writer=write)
