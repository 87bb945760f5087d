"""The rating predictor: split, parameter search, fit, evaluation, refit and batch scoring.

Training rows are the complete distinct rows of the delivered feature table;
a quarter of them, chosen by a seeded hash of the key, is held out.  The
remaining rows are cut by key order into four blocks for the search: block 0
scores every trial, blocks 1 to 3 train one model each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import film
from marquee.operators.cleaning import distinct_rows
from marquee.operators.model import feature_label_split, fit_regressor, load_model, predict, save_model
from marquee.operators.aggregates import mean_trial_score
from marquee.operators.splits import holdout_blocks
from marquee.operators.tuning import best_params, grid_rows, grid_search, refit_best
from marquee.plans.dataset import (COMPLETE_DATASET_ROWS_SQL, TEST_KEY_SQL, dataset_path, read_dataset, split_rows)
from marquee.session import input_version, job_dir, reliable_checkpoint
from marquee.sources.store import materialize, read_table, table_exists

ROUNDS = 100
DEFAULT_PARAMS = {"eta": 0.3, "gamma": 0, "max_depth": 6}
PARALLELISM_CONF = "spark.marquee.search.parallelism"
LEARNER_CONF = "spark.marquee.learner"


def results_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder of what was learned from the present feature table; a changed table starts a new one."""
    return f"{job_dir(spark, job, data_dir)}/input-{input_version(spark, dataset_path(data_dir))}"


def features_of(df: DataFrame) -> list[str]:
    return feature_label_split(df, film.LABEL, [film.KEY])


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).filter(~F.col("is_test")).drop("is_test")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).filter(F.col("is_test")).drop("is_test")


def search_blocks_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their search block (0 = test block), by key order."""
    return holdout_blocks(training_rows(spark, data_dir), film.KEY, film.SEARCH_BLOCKS)


def search_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each used training row's search block: four equal blocks by key order."""
    return search_blocks_of(spark, data_dir).select(film.KEY, F.col("block").cast("int"))


_TRAINING_ROWS_SQL = f"SELECT * FROM ({COMPLETE_DATASET_ROWS_SQL}) WHERE NOT {TEST_KEY_SQL}"

SEARCH_BLOCKS_SQL = f"""
WITH t AS ({_TRAINING_ROWS_SQL}),
n AS (SELECT count(*) // 4 AS size FROM t),
r AS (SELECT nconst, row_number() OVER (ORDER BY nconst) AS pos FROM t)
SELECT r.nconst, CAST((r.pos - 1) // n.size AS INTEGER) AS block FROM r, n
WHERE n.size > 0 AND r.pos <= 4 * n.size
"""


def param_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 parameter sets, each with the row range of training blocks 1 to 3."""
    n = training_rows(spark, data_dir).count()
    size = n // (film.SEARCH_BLOCKS + 1)
    rows = [(*r, b, size, b * size) for r in grid_rows(film.GRID) for b in range(1, film.SEARCH_BLOCKS + 1)]
    return spark.createDataFrame(rows, "param_id int, eta double, gamma int, max_depth int, block int, "
                                       "row_limit bigint, row_offset bigint")


PARAM_GRID_SQL = f"""
WITH n AS (SELECT CAST(count(*) // 4 AS BIGINT) AS size FROM ({_TRAINING_ROWS_SQL})),
g AS (SELECT e.eta, ga.gamma, d.max_depth FROM (VALUES (0.0), (0.5), (1.0)) e(eta),
      (VALUES (0), (5), (10)) ga(gamma), (VALUES (1), (6), (11)) d(max_depth)),
p AS (SELECT CAST(row_number() OVER (ORDER BY eta, gamma, max_depth) - 1 AS INTEGER) AS param_id,
             CAST(eta AS DOUBLE) AS eta, CAST(gamma AS INTEGER) AS gamma, CAST(max_depth AS INTEGER) AS max_depth
      FROM g)
SELECT p.*, CAST(b.block AS INTEGER) AS block, n.size AS row_limit, b.block * n.size AS row_offset
FROM p, (VALUES (1), (2), (3)) b(block), n
"""


def _grid() -> list[dict]:
    return [dict(zip(("param_id", "eta", "gamma", "max_depth"), r)) for r in grid_rows(film.GRID)]


def _parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get(PARALLELISM_CONF, str(max(2, spark.sparkContext.defaultParallelism))))


def learner(spark: SparkSession) -> str:
    """The learner the jobs use: ``exact`` (default) or ``mllib``."""
    return spark.conf.get(LEARNER_CONF, "exact")


def run_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grid search, store per-trial and per-set results, return the per-set table."""
    out = results_dir(spark, data_dir, "parameter_search")
    # Search rows are read once and materialized; every trial reuses them.
    blocks = reliable_checkpoint(search_blocks_of(spark, data_dir))
    features = features_of(blocks.drop("block"))
    trials = grid_search(blocks, film.LABEL, features, _grid(), range(1, film.SEARCH_BLOCKS + 1),
                         parallelism=_parallelism(spark), rounds=ROUNDS, learner=learner(spark))
    trials = materialize(trials, f"{out}/trials")
    grid = spark.createDataFrame([tuple(r.values()) for r in _grid()],
                                 "param_id int, eta double, gamma int, max_depth int")
    per_set = mean_trial_score(trials, ["param_id"], "mae", name="mean_mae")
    per_set = grid.join(per_set, "param_id").select("param_id", "eta", "gamma", "max_depth", "trials",
                                                     "mean_mae")
    return materialize(per_set, f"{out}/sets")


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-set search results for this input, running the search when there are none."""
    path = results_dir(spark, data_dir, "parameter_search") + "/sets"
    if table_exists(spark, path):
        return read_table(spark, path)
    return run_search(spark, data_dir)


def parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search: per parameter set, the mean test-block error of its three block fits."""
    return run_search(spark, data_dir)


def best_parameter_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parameter set with the lowest mean search error, ties to the lower id."""
    best = best_params(search_results(spark, data_dir), "mean_mae")
    return best.select("param_id", "eta", "gamma", "max_depth", "mean_mae")


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return results_dir(spark, data_dir, "models") + f"/{name}"


def fit_default_model(spark: SparkSession, data_dir: str):
    train = reliable_checkpoint(training_rows(spark, data_dir))
    p = DEFAULT_PARAMS
    model = fit_regressor(train, film.LABEL, features_of(train), p["eta"], p["gamma"], p["max_depth"], ROUNDS,
                          learner=learner(spark))
    save_model(model, model_path(spark, data_dir, "default"), spark)
    return model, train


def default_model(spark: SparkSession, data_dir: str):
    """The default-settings model saved for this input, fitting it when there is none."""
    try:
        return load_model(spark, model_path(spark, data_dir, "default"))
    except FileNotFoundError:
        return fit_default_model(spark, data_dir)[0]


def fit_rating_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regressor with default settings on all training rows, save it, report training error."""
    model, train = fit_default_model(spark, data_dir)
    scored = predict(model, train, keep=[film.LABEL])
    return scored.agg(F.count(F.lit(1)).alias("train_rows"),
                      F.avg(F.abs(F.col("prediction") - F.col(film.LABEL))).alias("train_mae"))


def predict_person_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating of every held-out person, next to the delivered label."""
    return predict(default_model(spark, data_dir), test_rows(spark, data_dir), [film.KEY], [film.LABEL])


def holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the default model next to the constant training-mean baseline."""
    train_mean = training_rows(spark, data_dir).agg(F.avg(film.LABEL)).first()[0]
    scored = predict(default_model(spark, data_dir), test_rows(spark, data_dir), [film.KEY], [film.LABEL])
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("prediction") - F.col(film.LABEL))).alias("mae"),
        F.avg(F.abs(F.lit(train_mean) - F.col(film.LABEL))).alias("baseline_mae"))


def constant_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mean as a predictor, scored on the held-out rows."""
    rows = split_rows(spark, data_dir)
    stats = rows.agg(F.count_if(~F.col("is_test")).alias("train_rows"),
                     F.count_if(F.col("is_test")).alias("test_rows"),
                     F.avg(F.when(~F.col("is_test"), F.col(film.LABEL))).alias("train_mean"))
    s = stats.first()
    mean = s["train_mean"]
    err = rows.filter(F.col("is_test")).agg(F.avg(F.abs(F.lit(mean) - F.col(film.LABEL))).alias("baseline_mae"))
    return err.select(F.lit(s["train_rows"]).cast("bigint").alias("train_rows"),
                      F.lit(s["test_rows"]).cast("bigint").alias("test_rows"),
                      F.lit(mean).cast("double").alias("train_mean"), "baseline_mae")


CONSTANT_MEAN_BASELINE_SQL = f"""
WITH s AS (SELECT *, {TEST_KEY_SQL} AS is_test FROM ({COMPLETE_DATASET_ROWS_SQL})),
m AS (SELECT count(*) FILTER (WHERE NOT is_test) AS train_rows, count(*) FILTER (WHERE is_test) AS test_rows,
             avg(rating_avg) FILTER (WHERE NOT is_test) AS train_mean FROM s)
SELECT m.train_rows, m.test_rows, m.train_mean,
       (SELECT avg(abs(m.train_mean - rating_avg)) FROM s WHERE is_test) AS baseline_mae FROM m
"""


def refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the winning parameter set on all training rows, save it, report held-out error."""
    train = reliable_checkpoint(training_rows(spark, data_dir))
    test = test_rows(spark, data_dir)
    params, model, test_mae = refit_best(train, test, film.LABEL, features_of(train), search_results(spark, data_dir),
                                         rounds=ROUNDS, learner=learner(spark), ids=[film.KEY])
    save_model(model, model_path(spark, data_dir, "best"), spark)
    row = (int(params["param_id"]), float(params["eta"]), int(params["gamma"]), int(params["max_depth"]),
           train.count(), test.count(), None if test_mae is None else float(test_mae))
    return spark.createDataFrame([row], "param_id int, eta double, gamma int, max_depth int, train_rows bigint, "
                                        "test_rows bigint, test_mae double")


def refit_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best parameter set, save the model for scoring, and report its held-out error."""
    return materialize(refit(spark, data_dir), job_dir(spark, "refit_best_model", data_dir))


def best_model(spark: SparkSession, data_dir: str):
    """The model the refit saved for this input, refitting when there is none."""
    path = model_path(spark, data_dir, "best")
    try:
        return load_model(spark, path)
    except FileNotFoundError:
        refit_best_model(spark, data_dir).collect()
        return load_model(spark, path)


def scoring_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with missing features sent as 0, the way messages carry them; the label stays."""
    rows = distinct_rows(df)
    return rows.select(*[F.col(c) if c in (film.KEY, film.LABEL) else
                         F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in rows.dtypes])


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct person of the feature table with the saved model and store the result."""
    model = best_model(spark, data_dir)
    out = predict(model, scoring_rows(read_dataset(spark, data_dir)), [film.KEY], [film.LABEL])
    return materialize(out, job_dir(spark, "backfill_predictions", data_dir))

