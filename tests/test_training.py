"""The learner, the search and the model laws: oracles on tiny data, error below the mean on real data."""

from __future__ import annotations

import math
import os
import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD

from conftest import data_dir
from marquee.functions import binned_trees
from marquee.functions.binned_trees import block_of, gradients, grow_in_block, level_sums, listed_rows
from marquee.functions.boosting import fit_boosted, model_from_dict, predict_boosted
from marquee.operators import histogram_trees
from marquee.operators.histogram_trees import fit_histogram
from marquee.operators.model import fit_regressor, load_model, model_version, predict, save_model
from marquee.plans import training


def test_depth_one_split_is_the_group_means():
    x = np.array([[0.0], [0.0], [1.0], [1.0]])
    y = np.array([2.0, 4.0, 6.0, 8.0])
    model = fit_boosted(x, y, 1.0, 0, 1, rounds=1, reg_lambda=0.0)
    assert np.allclose(predict_boosted(model, x), [3, 3, 7, 7])
    # The split reduces the loss by 0.5 * (4 * 4 + ...) = 8; a larger gamma blocks it.
    blocked = fit_boosted(x, y, 1.0, 8.5, 1, rounds=1, reg_lambda=0.0)
    assert np.allclose(predict_boosted(blocked, x), [5, 5, 5, 5])


def test_zero_step_predicts_the_mean():
    x = np.arange(10, dtype=float).reshape(-1, 1)
    model = fit_boosted(x, x[:, 0] * 2, 0.0, 0, 6)
    assert np.allclose(predict_boosted(model, x), 9.0)


def test_mllib_learner_depth_one(spark, tmp_path):
    df = spark.createDataFrame([(0.0, 2.0), (0.0, 4.0), (1.0, 6.0), (1.0, 8.0)], "x double, y double")
    model = fit_regressor(df, "y", ["x"], eta=1.0, gamma=0, max_depth=1, rounds=1, learner="mllib")
    preds = sorted(r["prediction"] for r in predict(model, df).collect())
    assert np.allclose(preds, [3, 3, 7, 7])
    path = str(tmp_path / "m")
    save_model(model, path, spark)
    again = load_model(spark, path)
    assert model_version(again) == model_version(model)
    assert sorted(r["prediction"] for r in predict(again, df).collect()) == preds


def test_distributed_fit_finds_the_exact_splits(spark):
    """With fewer values than bins, both learners choose among the same splits."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, 12, size=(9000, 3)).astype(float)
    y = x[:, 0] * 0.7 - (x[:, 1] > 5) * 3 + rng.normal(size=9000) * 0.1
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y}))
    model = fit_histogram(df, "y", ["a", "b", "c"], 0.5, 1.0, 3, rounds=12)
    near = predict_boosted(fit_boosted(x, y, 0.5, 1.0, 3, 12), x)
    assert np.allclose(predict_boosted(model_from_dict(model.tree_data), x), near, atol=1e-6)
    again = fit_histogram(df.repartition(7, "c"), "y", ["a", "b", "c"], 0.5, 1.0, 3, rounds=12)
    assert again.tree_data == model.tree_data


def test_binned_fit_in_one_task_gives_the_distributed_trees(spark):
    rng = np.random.default_rng(5)
    x = np.where(rng.random((9000, 3)) < 0.99, 0.0, rng.random((9000, 3)))
    y = 5 + 3 * (x[:, 0] > 0) - 2 * (x[:, 1] > 0.5) + rng.normal(size=9000) * 0.1
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y})).repartition(3)
    far, near = (fit_histogram(df, "y", ["a", "b", "c"], 0.5, 0.5, 6, rounds=12, task_rows=n) for n in (0, 9000))
    assert far.tree_data == near.tree_data
    # Values that one row in a hundred has still get bins of their own.
    assert abs(predict_boosted(model_from_dict(near.tree_data), x) - y).mean() < 0.09


def test_deep_trees_take_no_job_for_every_level(spark, monkeypatch):
    """Nodes whose rows fit into a task are finished there, with the splits that level by level would give."""
    rng = np.random.default_rng(9)
    x = np.where(rng.random((9000, 3)) < 0.7, 0.0, rng.random((9000, 3)))
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": rng.normal(size=9000)}))

    def fitted(most_rows: int) -> tuple[dict, int]:
        monkeypatch.setattr(histogram_trees, "_NODE_ROWS", most_rows)
        spark.sparkContext.setJobGroup(f"fit-{most_rows}", "fit")
        try:
            trees = fit_histogram(df, "y", ["a", "b", "c"], 0.5, 0, 9, rounds=3).tree_data
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return trees, len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit-{most_rows}"))

    (near, few), (mixed, _), (far, many) = fitted(1_000_000), fitted(2000), fitted(0)
    assert near == mixed == far
    assert max(len(t["value"]) for t in near["trees"]) > 100
    assert many - few == 3 * 7


def test_known_sums_save_listing_a_whole_node(monkeypatch):
    """Where a node's sums are known, at most half of its rows are listed for a level, and the tree is the same."""
    rng = np.random.default_rng(4)
    block = block_of(rng.integers(0, 8, size=(2000, 3)).astype(np.uint8), rng.normal(size=2000), 0.0)
    starts, grid, params = np.array([0, 8, 16, 24]), 2.0 ** 20, {"eta": 0.5, "gamma": 0, "max_depth": 6, "reg_lambda": 1.0}
    tree, node = grow_in_block(block, listed_rows(block, starts), starts, grid, params)
    sums = level_sums(block, None, gradients(block, grid), np.zeros(2000, int), 1, starts)
    listed = []
    monkeypatch.setattr(binned_trees, "listed_rows", lambda part, at: (listed.append(len(part.bins)), listed_rows(part, at))[1])
    same_tree, same_node = grow_in_block(block, None, starts, grid, params, sums)
    assert len(tree["left"]) > 50 and np.array_equal(node, same_node)
    assert all(np.array_equal(tree[name], same_tree[name]) for name in tree)
    assert listed and max(listed) <= 1000


def test_driver_gets_splits_and_no_sums(spark, monkeypatch):
    """What a level sends to the driver does not grow with features and bins."""
    rng = np.random.default_rng(6)
    features = [f"f{k}" for k in range(40)]
    df = spark.createDataFrame(pd.DataFrame(rng.random((9000, 41)), columns=[*features, "y"]))
    received = []
    for name in ("collect", "reduce", "treeReduce"):
        usual = getattr(RDD, name)
        monkeypatch.setattr(RDD, name, lambda self, *a, f=usual: (received.append(out := f(self, *a)), out)[1])
    fit_histogram(df, "y", features, 0.5, 0, 3, rounds=2)
    assert received and max(len(pickle.dumps(x)) for x in received) < 5000


def test_stored_rows_take_a_byte_a_feature():
    """Blocks move between Spark and Python for every tree level."""
    bins = np.random.default_rng(8).integers(0, 60, size=(1000, 50)).astype(np.uint8)
    assert len(pickle.dumps(block_of(bins, np.zeros(1000), 0.0))) < 1000 * (50 + 2 * 8) + 2000


def test_distributed_fit_of_few_or_equal_rows(spark):
    rows = lambda values: spark.createDataFrame(values, "x double, y double")
    fitted = lambda df, eta=0.3: fit_histogram(df, "y", ["x"], eta, 0, 2, rounds=2).tree_data
    assert fitted(rows([])) == {"base": 0.0, "trees": []}
    assert fitted(rows([(1.0, 2.0), (2.0, 4.0)]), 0) == {"base": 3.0, "trees": []}
    assert [t["value"] for t in fitted(rows([(1.0, 2.0)] * 3))["trees"]] == [[0.0]] * 2


def test_changed_input_starts_new_results(spark, tmp_path):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), "person_dataset.parquet"))
    target = str(tmp_path / "person_dataset.parquet")
    rows.write.parquet(target)
    before = training.model_path(spark, str(tmp_path), "best")
    assert training.model_path(spark, str(tmp_path), "best") == before
    rows.limit(50).write.mode("append").parquet(target)
    assert training.model_path(spark, str(tmp_path), "best") != before


def test_default_model_beats_the_mean(spark):
    d = data_dir("sf0.01")
    row = training.holdout_mae(spark, d).collect()[0]
    base = training.constant_mean_baseline(spark, d).collect()[0]
    assert row["test_rows"] == base["test_rows"]
    assert math.isclose(row["baseline_mae"], base["baseline_mae"])
    assert row["mae"] < row["baseline_mae"]
    fit = training.fit_rating_regressor(spark, d).collect()[0]
    assert fit["train_rows"] == base["train_rows"]
    preds = training.predict_person_ratings(spark, d).collect()
    assert len(preds) == base["test_rows"] and all(r["prediction"] is not None for r in preds)


def test_search_and_refit(spark):
    d = data_dir("sf0.001")
    sets = training.parameter_search(spark, d).collect()
    assert len(sets) == 27 and all(r["trials"] == 3 for r in sets)
    assert all(r["mean_mae"] >= 0 for r in sets)
    best = training.best_parameter_set(spark, d).collect()[0]
    assert best["mean_mae"] == min(r["mean_mae"] for r in sets)
    assert best["param_id"] == min(r["param_id"] for r in sets if r["mean_mae"] == best["mean_mae"])
    refit = training.refit_best_model(spark, d).collect()[0]
    assert refit["param_id"] == best["param_id"] and refit["test_mae"] >= 0
    backfill = training.backfill_predictions(spark, d).collect()
    assert len({r["nconst"] for r in backfill}) == len(backfill)
