"""The per-person career profile: credits aggregated into the 58-column feature table.

The fused plan keeps each title's genres as a distinct array, joins credits
to their title and rating once, and computes every feature family in one
``groupBy(nconst)``.  The per-family jobs below share the same building
blocks; each one is a subset of the columns of the full table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import film
from marquee.functions.fingerprint import text_fingerprint
from marquee.operators.aggregates import (category_shares, fact_count, mean_features, range_features,
                                          tag_pairs, tag_shares)
from marquee.operators.features import group_features
from marquee.operators.subset import restrict_to_keys
from marquee.operators.unnest import tag_array, unnest_tags
from marquee.plans.curation import kept_ratings
from marquee.plans.sqltext import with_typed
from marquee.session import job_dir
from marquee.sources.dumps import FilmDumps
from marquee.sources.store import materialize, read_table, write_table
from marquee.sources.tsv import write_tsv

GENRE_LIST = "genre_list"
TITLED = "_titled"


def title_attributes(titles: DataFrame) -> DataFrame:
    """Title columns the features use, with the genre list as a distinct array."""
    return titles.select("tconst", "titleType", "isAdult", "startYear",
                         tag_array("genres", ",", film.MAX_GENRES).alias(GENRE_LIST),
                         F.lit(True).alias(TITLED))


def title_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (title, genre) pairs from the first three genre-list positions."""
    titles = FilmDumps(spark, data_dir).titles
    return unnest_tags(titles, "tconst", "genres", ",", film.MAX_GENRES, tag="genre", unique_key=True)


TITLE_GENRE_PAIRS_SQL = with_typed("SELECT tconst, genre FROM genre_pairs")


def titled_credits(dumps: FilmDumps) -> DataFrame:
    """Distinct credits whose title has a typed row, with the title's attributes."""
    return dumps.credit_facts.join(title_attributes(dumps.titles), "tconst", "inner")


def _titled() -> Column:
    return F.col(TITLED).isNotNull()


def count_columns(where: Column | None = None) -> list[Column]:
    return [fact_count("title_count", where)]


def type_columns(where: Column | None = None) -> list[Column]:
    return category_shares("titleType", film.type_vocabulary(), where)


def role_columns(where: Column | None = None) -> list[Column]:
    return category_shares("category", film.role_vocabulary(), where)


def year_columns(where: Column | None = None) -> list[Column]:
    return (mean_features({"is_adult": "isAdult"}, where)
            + range_features("startYear", "release_year", where))


def genre_columns(where: Column | None = None) -> list[Column]:
    return tag_shares(GENRE_LIST, film.genre_vocabulary(), where)


def vote_columns() -> list[Column]:
    return mean_features({"votes_avg": "numVotes", "rating_avg": "averageRating"})


def person_credit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits per person on titles with a title row; two roles on one title count twice."""
    return group_features(titled_credits(FilmDumps(spark, data_dir)), "nconst", count_columns())


def person_title_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, the share of titled credits in each of the ten title types."""
    return group_features(titled_credits(FilmDumps(spark, data_dir)), "nconst", type_columns())


def person_role_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, the share of titled credits in each role category, actress counted as actor."""
    return group_features(titled_credits(FilmDumps(spark, data_dir)), "nconst", role_columns())


def person_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, mean adult flag and earliest, latest and mean release year of titled credits."""
    out = group_features(titled_credits(FilmDumps(spark, data_dir)), "nconst", year_columns())
    return out.select("nconst", "is_adult", "release_year_min", "release_year_max", "release_year_avg")


def person_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, the share of (credit, genre) pairs in each of the 28 genres."""
    facts = titled_credits(FilmDumps(spark, data_dir))
    pairs = tag_pairs(GENRE_LIST, name="_pairs")
    return group_features(facts, "nconst", genre_columns() + [pairs], F.col("_pairs") > 0).drop("_pairs")


def person_vote_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, unweighted mean votes and rating over credits on rated titles."""
    dumps = FilmDumps(spark, data_dir)
    facts = dumps.credit_facts.join(dumps.ratings.select("tconst", "averageRating", "numVotes"), "tconst")
    return group_features(facts, "nconst", vote_columns())


def enriched_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct credits with their title's and rating's attributes; credits lacking either drop out."""
    dumps = FilmDumps(spark, data_dir)
    credits = dumps.credit_facts
    titles = dumps.titles.select("tconst", "titleType", "isAdult", "startYear", "genres")
    ratings = dumps.ratings.select("tconst", "averageRating", "numVotes")
    out = credits.join(titles, "tconst").join(ratings, "tconst")
    return out.select("tconst", "ordering", "nconst", "category", "titleType", "isAdult", "startYear",
                      "genres", "averageRating", "numVotes")


def build_person_features(dumps: FilmDumps, k: int = film.TOP_VOTED) -> DataFrame:
    """The 58-column feature table over credits on the ``k`` most-voted titles.

    One row per person with a person row, a kept credit whose title has a
    row, and at least one genre there.  Vote and rating means run over all
    kept credits; the other families over those with a title row.

    Kept ratings and their titles number ``k`` however large the dumps are, so
    they are broadcast: titles and credits are filtered where they are read.
    """
    ratings = F.broadcast(kept_ratings(dumps.ratings, k).select("tconst", "averageRating", "numVotes"))
    titles = F.broadcast(restrict_to_keys(title_attributes(dumps.titles), ratings.select("tconst"), "tconst"))
    kept = restrict_to_keys(dumps.credits, ratings.select("tconst"), "tconst")
    credits = kept.select("tconst", "ordering", "nconst", "category",
                          text_fingerprint("job", "characters").alias("_texts")).distinct()
    facts = (credits.select("tconst", "nconst", "category")
             .join(ratings, "tconst", "inner")
             .join(titles, "tconst", "left"))
    titled = _titled()
    columns = (count_columns(titled) + vote_columns() + year_columns(titled) + type_columns(titled)
               + role_columns(titled) + genre_columns(titled) + [tag_pairs(GENRE_LIST, titled, "_pairs")])
    per_person = group_features(facts, "nconst", columns,
                                (F.col("title_count") > 0) & (F.col("_pairs") > 0))
    persons = dumps.persons.select("nconst", F.col("birthYear").alias("birthyear"))
    out = per_person.join(persons, "nconst", "inner")
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in film.FEATURE_SCHEMA.fields])


def person_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the per-person feature table; returns the stored table."""
    table = build_person_features(FilmDumps(spark, data_dir))
    return materialize(table, job_dir(spark, "person_feature_table", data_dir))


def materialize_feature_table(spark: SparkSession, data_dir: str, mode: str = "replace") -> DataFrame:
    """Store the feature table in replace or append mode and read it back."""
    path = job_dir(spark, "materialize_feature_table", data_dir)
    write_table(build_person_features(FilmDumps(spark, data_dir)), path, mode)
    return read_table(spark, path)


def export_feature_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table as headerless escaped TSV; returns each line next to its key."""
    table = build_person_features(FilmDumps(spark, data_dir))
    path = job_dir(spark, "export_feature_tsv", data_dir)
    write_tsv(table, path)
    lines = spark.read.text(path)
    return lines.select(F.substring_index("value", "\t", 1).alias("nconst"), F.col("value").alias("line"))


_TITLED_CREDITS_SQL = """
titled AS (
  SELECT c.*, t.titleType, t.isAdult, t.startYear
  FROM credits c JOIN typed_titles t USING (tconst))
"""


def _share_sql(column: str, vocab: dict[str, tuple[str, ...]], total: str) -> str:
    parts = []
    for name, values in vocab.items():
        vals = ", ".join(f"'{v}'" for v in values)
        parts.append(f"CAST(count(*) FILTER (WHERE {column} IN ({vals})) AS DOUBLE) / {total} AS {name}")
    return ",\n  ".join(parts)


def _genre_share_sql(total: str) -> str:
    return ",\n  ".join(
        f"CAST(count(*) FILTER (WHERE genre = '{g}') AS DOUBLE) / {total} AS {name}"
        for name, (g,) in film.genre_vocabulary().items())


PERSON_CREDIT_COUNT_SQL = with_typed(f"""
WITH {_TITLED_CREDITS_SQL.strip()}
SELECT nconst, CAST(count(*) AS INTEGER) AS title_count FROM titled GROUP BY nconst
""")

PERSON_TITLE_TYPE_SHARES_SQL = with_typed(f"""
WITH {_TITLED_CREDITS_SQL.strip()}
SELECT nconst, {_share_sql('titleType', film.type_vocabulary(), 'count(*)')}
FROM titled GROUP BY nconst
""")

PERSON_ROLE_SHARES_SQL = with_typed(f"""
WITH {_TITLED_CREDITS_SQL.strip()}
SELECT nconst, {_share_sql('category', film.role_vocabulary(), 'count(*)')}
FROM titled GROUP BY nconst
""")

PERSON_RELEASE_YEARS_SQL = with_typed(f"""
WITH {_TITLED_CREDITS_SQL.strip()}
SELECT nconst, avg(isAdult) AS is_adult, min(startYear) AS release_year_min,
       max(startYear) AS release_year_max, avg(startYear) AS release_year_avg
FROM titled GROUP BY nconst
""")

PERSON_GENRE_SHARES_SQL = with_typed(f"""
WITH pairs AS (
  SELECT c.nconst, g.genre FROM credits c JOIN typed_titles t USING (tconst) JOIN genre_pairs g USING (tconst))
SELECT nconst, {_genre_share_sql('count(*)')}
FROM pairs GROUP BY nconst
""")

PERSON_VOTE_RATING_MEANS_SQL = with_typed("""
SELECT c.nconst, avg(r.numVotes) AS votes_avg, avg(r.averageRating) AS rating_avg
FROM credits c JOIN typed_ratings r USING (tconst) GROUP BY c.nconst
""")

ENRICHED_CREDITS_SQL = with_typed("""
SELECT c.tconst, c.ordering, c.nconst, c.category, t.titleType, t.isAdult, t.startYear, t.genres,
       r.averageRating, r.numVotes
FROM credits c JOIN typed_titles t USING (tconst) JOIN typed_ratings r USING (tconst)
""")

TITLE_VOCAB_TOTAL = "NULLIF(count(*) FILTER (WHERE t_ok), 0)"

PERSON_FEATURE_TABLE_SQL = with_typed(f"""
WITH kc AS (
  SELECT c.nconst, c.category, r.averageRating, r.numVotes, t.tconst IS NOT NULL AS t_ok,
         t.titleType, t.isAdult, t.startYear
  FROM credits c JOIN kept_ratings r USING (tconst) LEFT JOIN typed_titles t USING (tconst)),
base AS (
  SELECT nconst,
    CAST(count(*) FILTER (WHERE t_ok) AS INTEGER) AS title_count,
    avg(numVotes) AS votes_avg, avg(averageRating) AS rating_avg,
    avg(isAdult) AS is_adult, min(startYear) AS release_year_min, max(startYear) AS release_year_max,
    avg(startYear) AS release_year_avg,
    {_share_sql('titleType', film.type_vocabulary(), TITLE_VOCAB_TOTAL).replace('WHERE ', 'WHERE t_ok AND ')},
    {_share_sql('category', film.role_vocabulary(), TITLE_VOCAB_TOTAL).replace('WHERE ', 'WHERE t_ok AND ')}
  FROM kc GROUP BY nconst),
gp AS (
  SELECT c.nconst, g.genre FROM credits c JOIN kept_ratings r USING (tconst)
  JOIN typed_titles t USING (tconst) JOIN genre_pairs g USING (tconst)),
genre AS (SELECT nconst, {_genre_share_sql('count(*)')} FROM gp GROUP BY nconst)
SELECT {', '.join('p.birthYear AS birthyear' if c == 'birthyear' else ('b.nconst' if c == 'nconst' else c)
                  for c in film.FEATURE_COLUMNS)}
FROM base b JOIN genre g USING (nconst) JOIN typed_persons p USING (nconst)
WHERE b.title_count > 0
""")

MATERIALIZE_FEATURE_TABLE_SQL = PERSON_FEATURE_TABLE_SQL
