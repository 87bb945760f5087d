"""Jobs that keep tables and models current, against batch jobs and brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from marquee import film
from marquee.operators.cleaning import type_columns
from marquee.operators.model import model_version
from marquee.plans import live, messaging, training
from marquee.plans.features import build_person_features
from marquee.sources.dumps import FilmDumps
from marquee.sources.keyed import hash_part, merge_rows, newest, read_keyed

SMALL = "sf0.001"


def test_keyed_tables_keep_one_row_per_key(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "k string, at int, v string"
    assert read_keyed(spark, path, schema).isEmpty()

    def take_in(*rows, label=None):
        merge_rows(spark.createDataFrame(rows, schema), path, hash_part(3, "k"), newest(["k"], ["at"]), label)
        return sorted(tuple(r) for r in read_keyed(spark, path, schema).collect())

    assert take_in(("a", 2, "x"), ("b", 1, None), ("a", 1, "old")) == [("a", 2, "x"), ("b", 1, None)]
    assert take_in(("a", 1, "late"), ("c", 0, "z")) == [("a", 2, "x"), ("b", 1, None), ("c", 0, "z")]
    assert take_in(("b", 5, "y"), label="one")[1] == ("b", 5, "y")
    assert take_in(("b", 9, "again"), label="one")[1] == ("b", 5, "y")
    merge_rows(spark.createDataFrame([], schema), path, hash_part(3, "k"), newest(["k"], ["at"]), "none")
    assert read_keyed(spark, path, schema).count() == 3


def test_current_predictions_follow_each_persons_newest_message(spark):
    d = data_dir(SMALL)
    newest_of: dict[str, tuple] = {}
    for r in messaging.decoded_records(spark, d, "timestamp", "offset", "partition").collect():
        newest_of[r["nconst"]] = max(newest_of.get(r["nconst"], ()), (r["timestamp"], r["offset"], r["partition"]))
    scores = {(r["partition"], r["offset"]): r["prediction"] for r in messaging.score_actor_stream(spark, d).collect()}
    found = {r["nconst"]: r for r in live.current_person_predictions(spark, d).collect()}
    assert {n: (r["timestamp"], r["offset"], r["partition"]) for n, r in found.items()} == newest_of
    assert all(r["prediction"] == scores[r["partition"], r["offset"]] for r in found.values())


def test_replayed_persons_get_the_backfilled_predictions(spark):
    d = data_dir(SMALL)
    backfill = {r["nconst"]: r["prediction"] for r in training.backfill_predictions(spark, d).collect()}
    for _ in range(2):
        rows = live.replay_holdout_persons(spark, d).collect()
        assert len(rows) == messaging.held_out_rows(spark, d).count() == len({r["nconst"] for r in rows})
        assert all(r["prediction"] == backfill[r["nconst"]] for r in rows)


def test_messages_are_scored_by_the_version_live_at_their_time(spark):
    d = data_dir(SMALL)
    tuned = {(r["partition"], r["offset"]): r["prediction"] for r in messaging.score_actor_stream(spark, d).collect()}
    times = {(r["partition"], r["offset"]): r["late"] for r in messaging.messages(spark, d).select(
        "partition", "offset", (F.col("timestamp") >= F.lit(live.MODEL_CHANGE)).alias("late")).collect()}
    rows = live.score_through_model_change(spark, d).collect()
    assert {(r["partition"], r["offset"]) for r in rows} == set(tuned) and len(rows) == len(tuned)
    assert {r["model_version"] for r in rows} == {1, 2}
    for r in rows:
        assert r["model_version"] == 1 + times[r["partition"], r["offset"]]
        assert r["model_version"] == 1 or r["prediction"] == tuned[r["partition"], r["offset"]]


def test_refreshed_model_goes_live_only_if_better(spark):
    d = data_dir(SMALL)
    row = live.refresh_rating_model(spark, d).first()
    assert row["old_mae"] == pytest.approx(training.refit_best_model(spark, d).first()["test_mae"])
    assert row["replaced"] == (row["new_mae"] < row["old_mae"]) and row["stream_rows"] > 0
    assert (model_version(live.live_model(spark, d)) == model_version(training.best_model(spark, d))) != row["replaced"]


def test_features_stay_current_whatever_the_batches(spark, tmp_path):
    """Credits come in three batches, one of them twice and some rows again in a later one."""
    dumps = FilmDumps(spark, data_dir(SMALL))
    raw = dumps.raw("title_principals")
    batch = F.pmod(F.xxhash64("tconst", "ordering"), F.lit(3))
    base = str(tmp_path)
    for n in (0, 1, 1, 2):
        live.take_in_credits(raw.where((batch == n) | (batch == n - 1) & F.col("tconst").endswith("1")), n, dumps, base)
        if n == 0:
            first = type_columns(raw.where(batch == 0), film.DUMPS["title_principals"]).typed
            so_far = live.FilmTables(dumps.titles, dumps.ratings, first, dumps.persons)
            assert live.stored_features(spark, base).count() == build_person_features(so_far).count()
    expected = build_person_features(dumps).toPandas()
    assert_same_rows(live.stored_features(spark, base).toPandas(), expected)
    assert_same_rows(live.live_person_features(spark, data_dir(SMALL)).toPandas(), expected)


def test_feature_changes(spark):
    old = spark.createDataFrame([("a", 1, 0.1), ("b", 1, None), ("c", 2, 1.0), ("d", None, 1.0)], "nconst string, n int, x double")
    new = spark.createDataFrame([("a", 1, 0.1 + 1e-12), ("b", 1, 0.0), ("d", None, 1.0), ("e", 0, 0.0)], old.schema)
    changes = lambda *sides: {tuple(r) for r in live.feature_changes(*sides).collect()}
    assert changes(old, new) == {("b", "changed"), ("c", "removed"), ("e", "added")}
    assert changes(new, old) == {("b", "changed"), ("c", "added"), ("e", "removed")}
    assert changes(new, new) == set()


def test_forecasts_use_the_past_to_predict_later_ratings(spark):
    dumps = FilmDumps(spark, data_dir(SMALL))
    years = {r["tconst"]: r["startYear"] for r in dumps.titles.collect()}
    ratings = {r["tconst"]: r["averageRating"] for r in dumps.ratings.collect() if r["averageRating"] is not None}
    later: dict[str, list[float]] = {}
    for r in dumps.distinct_credits.collect():
        if (years.get(r["tconst"]) or 0) > 2015 and r["tconst"] in ratings:
            later.setdefault(r["nconst"], []).append(float(ratings[r["tconst"]]))
    rows = live.career_forecasts(dumps).collect()
    assert len(rows) > 20 and all(r["release_year_max"] <= 2015 for r in rows)
    assert all(r["next_rating"] == pytest.approx(sum(later[r["nconst"]]) / len(later[r["nconst"]])) for r in rows)
    assert live.forecast_next_ratings(spark, data_dir(SMALL)).where("prediction is null").isEmpty()
