"""Frames, the record codec, publishing and the streaming jobs, against plain-Python brute force."""

from __future__ import annotations

import os
import time
from collections import defaultdict
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from marquee.plans import messaging
from marquee.sources.database import upsert_rows, upsert_statement


def topic_rows(folder):
    return pq.read_table(os.path.join(data_dir(folder), "actor_messages.parquet")).to_pylist()


def test_nothing_to_publish_gives_no_messages(spark, tmp_path):
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "person_dataset.parquet")).limit(0) \
        .write.parquet(str(tmp_path / "person_dataset.parquet"))
    assert messaging.resume_publish_from_cursor(spark, str(tmp_path)).collect() == []


def test_stream_scores_equal_batch_scores(spark):
    d = data_dir("sf0.001")
    from marquee.operators.model import predict
    from marquee.plans.training import best_model, results_dir
    model = best_model(spark, d)
    streamed = {(r["partition"], r["offset"]): r for r in messaging.score_actor_stream(spark, d).collect()}
    decoded = messaging.decode_actor_items(spark, d).filter("status = 'ok'")
    batch = {(r["partition"], r["offset"]): r["prediction"]
             for r in predict(model, decoded, ["partition", "offset"]).collect()}
    assert set(streamed) == set(batch)
    for k, r in streamed.items():
        assert r["prediction"] == pytest.approx(batch[k])


def test_the_whole_run_stores_every_step_once(spark):
    from marquee.plans.training import best_model, results_dir
    from marquee.session import job_dir
    from marquee.sources.store import current_folders
    d = data_dir("sf0.001")
    best_model(spark, d)  # a model saved by another job must not stand in for the stored tables
    first = {(r["partition"], r["offset"]): r["prediction"] for r in messaging.rating_predictor_run(spark, d).collect()}
    steps = [job_dir(spark, "load_feature_dataset", d), results_dir(spark, d, "parameter_search") + "/sets"]
    stored = [current_folders(spark, s) for s in steps]
    assert all(stored) and first
    again = {(r["partition"], r["offset"]): r["prediction"] for r in messaging.rating_predictor_run(spark, d).collect()}
    assert again == first
    assert [current_folders(spark, s) for s in steps] == stored


def test_jobs_read_and_publish_to_named_kafka_servers(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(messaging, "read_messages", lambda *a: calls.append(a[1:]))
    monkeypatch.setattr(messaging, "write_messages", lambda df, *a: calls.append(a))
    spark.conf.set(messaging.KAFKA_CONF, "broker:9092")
    try:
        messaging.messages(spark, "unused", stream=True)
        messaging.publish_actor_items(spark, data_dir("sf0.001"))
    finally:
        spark.conf.unset(messaging.KAFKA_CONF)
    servers = {"kafka.bootstrap.servers": "broker:9092"}
    assert calls == [("actor_items", servers, True, "kafka"), ("actor_items", "kafka", servers)]


def test_database_writes_can_be_repeated(spark, tmp_path):
    assert upsert_statement("scores", ["nconst", "prediction"], ["nconst"], "?") == (
        'INSERT INTO scores ("nconst", "prediction") VALUES (?, ?) '
        'ON CONFLICT ("nconst") DO UPDATE SET "prediction" = excluded."prediction"')
    assert upsert_statement("s", ["a"], ["a"]) == 'INSERT INTO s ("a") VALUES (%s) ON CONFLICT ("a") DO NOTHING'
    log = str(tmp_path / "log")

    class Connection:
        """Stands in for a database connection and notes what it is told."""

        def cursor(self):
            return self

        def executemany(self, statement, rows):
            self.rows = rows

        def commit(self):
            with open(f"{log}-{os.getpid()}", "a") as out:
                out.write("".join(f"{row[0]}\n" for row in getattr(self, "rows", [])))

        def close(self):
            pass

    upsert_rows(spark.range(50).repartition(3), Connection, "t", ["id"])
    written = [int(line) for path in tmp_path.iterdir() for line in path.read_text().split()]
    assert sorted(written) == list(range(50))
