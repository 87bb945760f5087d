"""Typing the raw dumps and curating the most-voted subset of titles, credits and persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import film
from marquee.operators.ordering import top_k
from marquee.operators.subset import cascade_subset, restrict_to_keys
from marquee.plans.sqltext import (TYPED_CREDITS, TYPED_PERSONS, TYPED_RATINGS, TYPED_TITLES, row_ok,
                                   with_typed)
from marquee.session import job_dir
from marquee.sources.dumps import FilmDumps
from marquee.sources.store import materialize

# Order of the vote ranking: most votes first, missing votes last, then smaller key.
def vote_order():
    return (F.col("numVotes").desc_nulls_last(), F.col("tconst").asc())


def typed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title dump typed: markers to NULL, numbers parsed, rows with invalid numbers left out."""
    return FilmDumps(spark, data_dir).titles


def typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating dump typed: averageRating as double, numVotes as int."""
    return FilmDumps(spark, data_dir).ratings


def typed_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit dump typed; repeated rows stay repeated."""
    return FilmDumps(spark, data_dir).credits


def typed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person dump typed, primaryName renamed name."""
    return FilmDumps(spark, data_dir).persons


TYPED_TITLES_SQL = TYPED_TITLES
TYPED_RATINGS_SQL = TYPED_RATINGS
TYPED_CREDITS_SQL = TYPED_CREDITS
TYPED_PERSONS_SQL = TYPED_PERSONS


def ranked_top_voted(ratings: DataFrame, k: int = film.TOP_VOTED) -> DataFrame:
    """The ``k`` ratings with most votes, numbered by ``vote_rank``."""
    return top_k(ratings, vote_order(), k, rank_name="vote_rank")


def kept_ratings(ratings: DataFrame, k: int = film.TOP_VOTED) -> DataFrame:
    """The ``k`` most-voted ratings, unranked."""
    return ranked_top_voted(ratings, k).drop("vote_rank")


def top_voted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 150,000 most-voted ratings, ranked by votes (missing last), ties by smaller key."""
    ranked = ranked_top_voted(FilmDumps(spark, data_dir).ratings)
    return ranked.select("vote_rank", "tconst", "averageRating", "numVotes")


TOP_VOTED_TITLES_SQL = with_typed("""
SELECT CAST(row_number() OVER (ORDER BY numVotes DESC NULLS LAST, tconst) AS INTEGER) AS vote_rank,
       tconst, averageRating, numVotes
FROM kept_ratings
""")


def _kept_keys(dumps: FilmDumps, k: int = film.TOP_VOTED) -> DataFrame:
    return kept_ratings(dumps.ratings, k).select("tconst")


def restrict_titles_to_top_voted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed titles whose key is among the most-voted ratings."""
    dumps = FilmDumps(spark, data_dir)
    return restrict_to_keys(dumps.titles, _kept_keys(dumps), "tconst")


RESTRICT_TITLES_TO_TOP_VOTED_SQL = with_typed("""
SELECT * FROM typed_titles WHERE tconst IN (SELECT tconst FROM kept_ratings)
""")


def cascade_person_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed persons credited on at least one most-voted title."""
    dumps = FilmDumps(spark, data_dir)
    _, persons = cascade_subset(_kept_keys(dumps), [
        (dumps.credits, "tconst", "nconst"),
        (dumps.persons, "nconst", "nconst"),
    ])
    return persons


CASCADE_PERSON_SUBSET_SQL = with_typed("""
SELECT * FROM typed_persons WHERE nconst IN (
  SELECT nconst FROM typed_credits WHERE tconst IN (SELECT tconst FROM kept_ratings))
""")


def curate(dumps: FilmDumps, out_dir: str, k: int = film.TOP_VOTED) -> dict[str, DataFrame]:
    """Store the four curated tables under ``out_dir``, each replacing its earlier version.

    Ratings: the k most-voted.  Titles: typed titles among them.  Credits:
    distinct typed credits on a kept title.  Persons: typed persons with a
    curated credit.  Returns the stored tables read back.
    """
    ratings = materialize(kept_ratings(dumps.ratings, k), f"{out_dir}/ratings")
    keys = ratings.select("tconst")
    titles = materialize(restrict_to_keys(dumps.titles, keys, "tconst"), f"{out_dir}/titles")
    credits = materialize(restrict_to_keys(dumps.credits, keys, "tconst").distinct(), f"{out_dir}/credits")
    persons = materialize(restrict_to_keys(dumps.persons, credits.select("nconst").distinct(), "nconst"),
                          f"{out_dir}/persons")
    return {"ratings": ratings, "titles": titles, "credits": credits, "persons": persons}


def curate_rated_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curation job: store the curated ratings, titles, credits and persons; report row counts."""
    tables = curate(FilmDumps(spark, data_dir), job_dir(spark, "curate_rated_subset", data_dir))
    counts = None
    for name, table in tables.items():
        part = table.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


CURATE_RATED_SUBSET_SQL = with_typed("""
WITH kept_titles AS (SELECT * FROM typed_titles WHERE tconst IN (SELECT tconst FROM kept_ratings)),
kept_credits AS (SELECT * FROM credits WHERE tconst IN (SELECT tconst FROM kept_ratings)),
kept_persons AS (SELECT * FROM typed_persons WHERE nconst IN (SELECT nconst FROM kept_credits))
SELECT 'ratings' AS table_name, count(*) AS "rows" FROM kept_ratings
UNION ALL SELECT 'titles', count(*) FROM kept_titles
UNION ALL SELECT 'credits', count(*) FROM kept_credits
UNION ALL SELECT 'persons', count(*) FROM kept_persons
""")


def load_dumps(dumps: FilmDumps, out_dir: str) -> DataFrame:
    """Type each dump, store the typed table and its quarantine, and count rows.

    The quarantine keeps each left-out raw row with its first invalid column.
    Each run replaces the earlier tables.
    """
    spark = dumps.spark
    parts = []
    for name in film.DUMPS:
        typed = dumps.typed(name)
        # Counts come from the stored files' footers; every raw row is in exactly one of them.
        rows_typed = materialize(typed.typed, f"{out_dir}/{name}/typed").count()
        rows_quarantined = materialize(typed.quarantine, f"{out_dir}/{name}/quarantine").count()
        parts.append((name, rows_typed + rows_quarantined, rows_typed, rows_quarantined))
    return spark.createDataFrame(parts, "table_name string, rows_read bigint, rows_typed bigint, "
                                        "rows_quarantined bigint")


def load_raw_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load job: read the four dumps, store typed and quarantined rows, report counts per dump."""
    return load_dumps(FilmDumps(spark, data_dir), job_dir(spark, "load_raw_dumps", data_dir))


LOAD_RAW_DUMPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE {ok}) AS rows_typed, count(*) FILTER (WHERE NOT ({ok})) AS rows_quarantined "
    f"FROM {name}"
    for name, ok in [(n, row_ok(layout)) for n, layout in film.DUMPS.items()])
