"""Tables and models that stay current while credits, messages and deliveries arrive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import film
from marquee.functions.fingerprint import text_fingerprint
from marquee.operators.cleaning import complete_cases, type_columns
from marquee.operators.model import (PREDICTION, fit_regressor, load_model, mean_absolute_error, model_version, predict,
                                     save_model)
from marquee.operators.splits import key_bucket
from marquee.operators.tuning import best_params
from marquee.plans.curation import load_dumps
from marquee.plans.dataset import dataset_path
from marquee.plans.features import build_person_features
from marquee.plans.messaging import (AVRO_SCHEMA, decoded_records, held_out_rows, messages, prediction_database,
                                     to_messages)
from marquee.plans.training import (DEFAULT_PARAMS, ROUNDS, best_model, default_model, features_of, refit_best_model,
                                    results_dir, search_results, test_rows, training_rows)
from marquee.session import job_dir, reliable_checkpoint
from marquee.sources.dumps import FilmDumps, dump_path
from marquee.sources.keyed import hash_part, merge_rows, newest, read_keyed
from marquee.sources.messages import file_source, read_messages
from marquee.sources.store import materialize, read_table, table_exists, write_table
from marquee.streaming.decode import STATUS, decode_records
from marquee.streaming.jobs import read_batches, start
from marquee.streaming.publish import publish_table

PARTS = 16


@dataclass
class FilmTables:
    """Typed film tables from any source, in place of a folder of dumps."""

    titles: DataFrame
    ratings: DataFrame
    credits: DataFrame
    persons: DataFrame


def _scored_persons(batch: DataFrame, model) -> DataFrame:
    """The newest well-formed record of each person in ``batch``, with its prediction."""
    decoded = decode_records(batch, AVRO_SCHEMA, "value", film.SCHEMA_ID).where(F.col(STATUS) == "ok")
    records = decoded.select("partition", "offset", "timestamp", "record.*")
    latest = newest([film.KEY], ["timestamp", "offset", "partition"])(records)
    return predict(model, latest, [film.KEY, "partition", "offset", "timestamp"])


CURRENT_SCHEMA = "nconst string, partition int, offset bigint, timestamp timestamp, prediction double"


def current_person_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: a stored table with each person's predicted rating, from the newest record on the topic."""
    model = best_model(spark, data_dir)
    base = f"{job_dir(spark, 'current_person_predictions', data_dir)}/model-{model_version(model)}"
    settle = newest([film.KEY], ["timestamp", "offset", "partition"])

    def take_in(batch: DataFrame, _: int) -> None:
        merge_rows(_scored_persons(batch, model), f"{base}/table", hash_part(PARTS, film.KEY), settle)

    start(messages(spark, data_dir, stream=True), f"{base}/checkpoint", batch_writer=take_in).awaitTermination()
    return read_keyed(spark, f"{base}/table", CURRENT_SCHEMA)


def replay_holdout_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the held-out persons, reads them back as a stream and stores one prediction per person."""
    model = best_model(spark, data_dir)
    base = f"{results_dir(spark, data_dir, 'replay_holdout_persons')}/model-{model_version(model)}"
    if not table_exists(spark, f"{base}/topic"):
        # The topic's own columns, as a broker would add them on arrival.
        arrived = to_messages(held_out_rows(spark, data_dir)).select(
            "*", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
        publish_table(arrived, f"{base}/topic")

    def take_in(batch: DataFrame, _: int) -> None:
        decoded = decode_records(batch, AVRO_SCHEMA, "value", film.SCHEMA_ID).where(F.col(STATUS) == "ok")
        scored = predict(model, decoded.select("offset", "record.*"), [film.KEY], [film.LABEL, "offset"])
        merge_rows(scored, f"{base}/table", hash_part(PARTS, film.KEY), newest([film.KEY], ["offset"]))

    stream = read_messages(spark, f"{base}/topic/data/*", stream=True)
    start(stream, f"{base}/checkpoint", batch_writer=take_in).awaitTermination()
    return read_keyed(spark, f"{base}/table", f"nconst string, rating_avg double, offset bigint, {PREDICTION} double").drop(
        "offset")


#: Until when the default model scores messages, by their time of creation; the tuned one scores later ones.
MODEL_CHANGE = datetime(2026, 11, 16, tzinfo=timezone.utc)
VERSION_SCHEMA = "partition int, offset bigint, nconst string, model_version int, prediction double"


def scored_by_version(records: DataFrame, versions: list[tuple[int, datetime | None, object]]) -> DataFrame:
    """Each record scored by the latest of ``versions`` (number, live from, model) at its ``timestamp``."""
    live = F.greatest(F.lit(0), *(F.when(F.lit(True) if since is None else F.col("timestamp") >= F.lit(since), number)
                                  for number, since, _ in versions))
    chosen = records.withColumn("model_version", live)
    parts = [predict(model, chosen.where(F.col("model_version") == number), ["partition", "offset", film.KEY, "model_version"])
             for number, _, model in versions]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def score_through_model_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: scores with the default model at once, and with the tuned one from the moment it is needed.

    Each micro-batch looks up which versions are live.  The tuned model is
    taken up before the first batch with messages from its time on, without
    stopping the stream.
    """
    base = results_dir(spark, data_dir, "score_through_model_change")
    versions: list[tuple[int, datetime | None, object]] = [(1, None, default_model(spark, data_dir))]
    also = prediction_database(spark)

    def score(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch, AVRO_SCHEMA, "value", film.SCHEMA_ID).persist()
        try:
            if len(versions) == 1 and not batch.where(F.col("timestamp") >= F.lit(MODEL_CHANGE)).isEmpty():
                versions.append((2, MODEL_CHANGE, best_model(spark, data_dir)))
            ok = decoded.where(F.col(STATUS) == "ok").select("partition", "offset", "timestamp", "record.*")
            target = f"{base}/predictions/batch_id={batch_id}"
            scored_by_version(ok, versions).write.mode("overwrite").parquet(target)
            (decoded.where(F.col(STATUS) != "ok").select("partition", "offset", "key", "value", STATUS, "timestamp")
             .write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}"))
            if also is not None:
                also(batch.sparkSession.read.schema(VERSION_SCHEMA).parquet(target))
        finally:
            decoded.unpersist()

    start(messages(spark, data_dir, stream=True), f"{base}/checkpoint", batch_writer=score).awaitTermination()
    return read_batches(spark, f"{base}/predictions", VERSION_SCHEMA).select(
        "partition", "offset", film.KEY, "model_version", PREDICTION)


def usable_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's newest complete record on the topic, without persons held out for tests."""
    # Decoded once: the conditions below would otherwise each be planned on top of the decoding.
    records = reliable_checkpoint(decoded_records(spark, data_dir, "timestamp", "partition", "offset"))
    # Times zero, every number is zero but for nulls, NaN and infinities.
    finite = " + ".join(f"{c} * 0D" for c in film.FEATURE_COLUMNS if c != film.KEY) + " = 0"
    known = " and ".join(f"{c} <> 0" for c in ("birthyear", "release_year_min", "release_year_max", "release_year_avg"))
    usable = records.where(finite).where(f"{known} and {film.LABEL} between 1 and 10").where(
        key_bucket(film.KEY, film.SPLIT_SEED, film.TEST_BUCKETS) != 0)
    return newest([film.KEY], ["timestamp", "offset", "partition"])(usable).select(*film.FEATURE_COLUMNS)


def refresh_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrains the model with records from the topic and makes it the live one if its held-out error is lower."""
    old = best_model(spark, data_dir)
    base = results_dir(spark, data_dir, "refresh_rating_model")
    fresh = reliable_checkpoint(usable_labelled_records(spark, data_dir))
    kept = reliable_checkpoint(training_rows(spark, data_dir).join(fresh.select(film.KEY), film.KEY, "left_anti"))
    rows = kept.select(*film.FEATURE_COLUMNS).unionByName(fresh)
    params = best_params(search_results(spark, data_dir), "mean_mae").first()
    new = fit_regressor(rows, film.LABEL, features_of(rows), params["eta"], params["gamma"], params["max_depth"], ROUNDS)
    test = reliable_checkpoint(test_rows(spark, data_dir))
    error = lambda model: mean_absolute_error(predict(model, test, keep=[film.LABEL]), film.LABEL).first()[0]
    old_mae, new_mae = error(old), error(new)
    replaced = old_mae is not None and new_mae < old_mae
    for model in (old, new):
        save_model(model, f"{base}/versions/{model_version(model)}", spark)
    if replaced or not table_exists(spark, f"{base}/live"):
        live = model_version(new if replaced else old)
        write_table(spark.createDataFrame([(live,)], "version string"), f"{base}/live")
    row = (kept.count(), fresh.count(), test.count(), old_mae, new_mae, replaced)
    return spark.createDataFrame([row], "table_rows bigint, stream_rows bigint, test_rows bigint, old_mae double, "
                                        "new_mae double, replaced boolean")


def live_model(spark: SparkSession, data_dir: str):
    """The model that the last refresh left in place."""
    base = results_dir(spark, data_dir, "refresh_rating_model")
    return load_model(spark, f"{base}/versions/{read_table(spark, f'{base}/live').first()['version']}")


def take_in_credits(batch: DataFrame, batch_id: int, dumps: FilmDumps | FilmTables, base: str) -> None:
    """Adds a batch of raw credits to the stored ones and renews the features of the persons in it."""
    spark = batch.sparkSession
    # Free texts matter only for telling repeated rows from different ones.
    typed = type_columns(batch, film.DUMPS["title_principals"], film.DUMP_RENAMES.get("title_principals")).typed
    credits = typed.select("tconst", "ordering", "nconst", "category", text_fingerprint("job", "characters").alias("texts"))
    merge_rows(credits.distinct(), f"{base}/credits", hash_part(PARTS, film.KEY), DataFrame.distinct)
    theirs = read_keyed(spark, f"{base}/credits", credits.schema).join(credits.select(film.KEY).distinct(), film.KEY, "left_semi")
    known = theirs.select("tconst", "ordering", film.KEY, "category", F.hex("texts").alias("job"),
                          F.lit(None).cast("string").alias("characters"))
    features = build_person_features(FilmTables(dumps.titles, dumps.ratings, known, dumps.persons))
    merge_rows(features.withColumn("batch", F.lit(batch_id).cast("long")), f"{base}/features",
               hash_part(PARTS, film.KEY), newest([film.KEY], ["batch"]))


def live_person_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: the per-person feature table, kept up to date as credits arrive."""
    base = job_dir(spark, "live_person_features", data_dir)
    dumps = FilmDumps(spark, data_dir)
    stream = stream_of_credits(spark, data_dir)
    start(stream, f"{base}/checkpoint",
          batch_writer=lambda batch, n: take_in_credits(batch, n, dumps, base)).awaitTermination()
    return stored_features(spark, base)


def stored_features(spark: SparkSession, base: str) -> DataFrame:
    schema = film.FEATURE_SCHEMA.jsonValue()
    schema["fields"].append({"name": "batch", "type": "long", "nullable": True, "metadata": {}})
    return read_keyed(spark, f"{base}/features", type(film.FEATURE_SCHEMA).fromJson(schema)).drop("batch")


def stream_of_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw credit dump as a stream of files."""
    base, pattern = file_source(dump_path(data_dir, "title_principals"))
    schema = ", ".join(f"{c} string" for c, _ in film.DUMPS["title_principals"])
    return spark.readStream.schema(schema).option("basePath", base).parquet(pattern)


def feature_changes(old: DataFrame, new: DataFrame, key: str = film.KEY) -> DataFrame:
    """Keys whose rows differ, as ``added``, ``removed`` or ``changed``; doubles may differ by rounding."""
    def same(column: str, kind: str):
        a, b = F.col(f"a.{column}"), F.col(f"b.{column}")
        close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)) if kind == "double" else F.lit(False)
        return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))

    alike = F.lit(True)
    for column, kind in old.dtypes:
        if column != key:
            alike &= same(column, kind)
    change = F.when(F.col(f"a.{key}").isNull(), "added").when(F.col(f"b.{key}").isNull(), "removed").when(~alike, "changed")
    joined = old.alias("a").join(new.alias("b"), F.col(f"a.{key}") == F.col(f"b.{key}"), "full")
    return joined.select(F.coalesce(f"a.{key}", f"b.{key}").alias(key), change.alias("change")).where("change is not null")


def take_in_delivery(spark: SparkSession, delivery: FilmDumps | FilmTables, base: str) -> DataFrame:
    """Brings the feature table stored under ``base`` up to date with a delivery; returns and stores what changed."""
    new = reliable_checkpoint(build_person_features(delivery))
    old = read_table(spark, f"{base}/features") if table_exists(spark, f"{base}/features") else new.limit(0)
    changes = materialize(feature_changes(old, new), f"{base}/changes")
    write_table(new, f"{base}/features")
    return changes


LAST_PAST_YEAR = 2015


def career_forecasts(dumps: FilmDumps | FilmTables, last_year: int = LAST_PAST_YEAR) -> DataFrame:
    """Persons' features over titles up to ``last_year`` with the mean rating of their later titles, ``next_rating``."""
    past = reliable_checkpoint(dumps.titles.where(F.col("startYear") <= last_year).select("tconst"))
    before = lambda rows: rows.join(past, "tconst", "left_semi")
    features = build_person_features(FilmTables(before(dumps.titles), before(dumps.ratings), before(dumps.credits),
                                                dumps.persons))
    later = dumps.titles.where(F.col("startYear") > last_year).select("tconst").join(
        dumps.ratings.select("tconst", "averageRating"), "tconst")
    credits = dumps.credits.select("tconst", "ordering", film.KEY, "category",
                                   text_fingerprint("job", "characters").alias("texts")).distinct()
    following = credits.join(later, "tconst").groupBy(film.KEY).agg(F.avg("averageRating").alias("next_rating"))
    return complete_cases(features.join(following, film.KEY))


def forecast_next_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts how held-out persons' titles after 2015 are rated, from their career until then."""
    base = job_dir(spark, "forecast_next_ratings", data_dir)
    rows = reliable_checkpoint(career_forecasts(FilmDumps(spark, data_dir)))
    is_test = key_bucket(film.KEY, film.SPLIT_SEED, film.TEST_BUCKETS) == 0
    features = [c for c in film.FEATURE_COLUMNS if c != film.KEY]
    model = fit_regressor(rows.where(~is_test), "next_rating", features, rounds=ROUNDS, **DEFAULT_PARAMS)
    save_model(model, f"{base}/model", spark)
    scored = predict(model, rows.where(is_test), [film.KEY], [film.LABEL, "next_rating"])
    write_table(mean_absolute_error(scored, "next_rating"), f"{base}/error")
    return scored.select(film.KEY, F.col(film.LABEL).alias("past_rating"), "next_rating", PREDICTION)


def predictions_from_dumps(spark: SparkSession, dumps_dir: str, fmt: str = "parquet") -> DataFrame:
    """The whole run on newly delivered dumps: typed tables, features, search, refit and held-out predictions.

    The feature table takes the place of a delivered one in a folder of its
    own, so results for other tables stay as they are.
    """
    base = job_dir(spark, "predictions_from_dumps", dumps_dir)
    dumps = FilmDumps(spark, dumps_dir, fmt)
    load_dumps(dumps, f"{base}/dumps")
    build_person_features(dumps).write.mode("overwrite").parquet(dataset_path(base))
    refit_best_model(spark, base)
    scored = predict(best_model(spark, base), test_rows(spark, base), [film.KEY], [film.LABEL])
    return materialize(scored, f"{base}/predictions")
