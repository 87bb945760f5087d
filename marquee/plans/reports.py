"""Reports over the typed dumps: rating summaries, credit mixes, top lists and sketches.

All of them aggregate with map-side partial aggregation before any shuffle,
so a hot genre, type or person never brings its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.fingerprint import text_fingerprint
from marquee.operators.unnest import tag_array
from marquee.plans.features import GENRE_LIST, title_attributes
from marquee.plans.sqltext import with_typed
from marquee.session import job_dir
from marquee.sources.dumps import FilmDumps
from marquee.sources.store import materialize

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _title_genres(dumps: FilmDumps) -> DataFrame:
    """Distinct (tconst, genre) pairs of the typed titles, with the title's attributes."""
    return (title_attributes(dumps.titles)
            .select("tconst", "titleType", "startYear", F.explode(GENRE_LIST).alias("genre")))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rated titles, how many have a rating value, their mean rating and total votes."""
    dumps = FilmDumps(spark, data_dir)
    rated = _title_genres(dumps).join(dumps.ratings, "tconst")
    return rated.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("averageRating").alias("rated"),
        F.avg("averageRating").alias("mean_rating"),
        F.coalesce(F.sum("numVotes"), F.lit(0)).cast("bigint").alias("total_votes"))


GENRE_RATING_SUMMARY_SQL = with_typed("""
SELECT g.genre, count(*) AS titles, count(r.averageRating) AS rated, avg(r.averageRating) AS mean_rating,
       CAST(coalesce(sum(r.numVotes), 0) AS BIGINT) AS total_votes
FROM genre_pairs g JOIN typed_ratings r USING (tconst) GROUP BY g.genre
""")


def title_type_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title type: rated titles, mean rating and mean votes."""
    dumps = FilmDumps(spark, data_dir)
    rated = dumps.titles.select("tconst", "titleType").join(dumps.ratings, "tconst")
    return rated.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("averageRating").alias("mean_rating"),
        F.avg("numVotes").alias("mean_votes"))


TITLE_TYPE_RATING_SUMMARY_SQL = with_typed("""
SELECT t.titleType, count(*) AS titles, avg(r.averageRating) AS mean_rating, avg(r.numVotes) AS mean_votes
FROM typed_titles t JOIN typed_ratings r USING (tconst) GROUP BY t.titleType
""")


def decade_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per release decade and genre."""
    pairs = _title_genres(FilmDumps(spark, data_dir)).filter(F.col("startYear").isNotNull())
    decade = (F.floor(F.col("startYear") / 10) * 10).cast("int")
    return pairs.groupBy(decade.alias("decade"), "genre").agg(F.count("tconst").alias("titles"))


DECADE_GENRE_COUNTS_SQL = with_typed("""
SELECT CAST(floor(t.startYear / 10) * 10 AS INTEGER) AS decade, g.genre, count(DISTINCT g.tconst) AS titles
FROM genre_pairs g JOIN typed_titles t USING (tconst) WHERE t.startYear IS NOT NULL GROUP BY 1, 2
""")


def person_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credited person, the genre of most (credit, genre) pairs, ties to the smaller name."""
    dumps = FilmDumps(spark, data_dir)
    genres = title_attributes(dumps.titles).select("tconst", GENRE_LIST)
    pairs = (dumps.credit_facts.select("tconst", "nconst").join(genres, "tconst")
             .select("nconst", F.explode(GENRE_LIST).alias("genre")))
    per_genre = pairs.groupBy("nconst", "genre").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("genre").alias("genre")))
    out = per_genre.groupBy("nconst").agg(best.alias("_best"), F.sum("n").alias("total_pairs"))
    return out.select("nconst", F.col("_best.genre").alias("top_genre"),
                      (-F.col("_best.neg")).cast("bigint").alias("top_pairs"),
                      F.col("total_pairs").cast("bigint").alias("total_pairs"),
                      (F.col("_best.neg") * -1.0 / F.col("total_pairs")).alias("share"))


PERSON_TOP_GENRE_SQL = with_typed("""
WITH pg AS (
  SELECT c.nconst, g.genre, count(*) AS n FROM credits c JOIN genre_pairs g USING (tconst) GROUP BY 1, 2),
ranked AS (
  SELECT nconst, genre, n, sum(n) OVER (PARTITION BY nconst) AS total_pairs,
         row_number() OVER (PARTITION BY nconst ORDER BY n DESC, genre) AS rn FROM pg)
SELECT nconst, genre AS top_genre, n AS top_pairs, CAST(total_pairs AS BIGINT) AS total_pairs,
       n * 1.0 / total_pairs AS share
FROM ranked WHERE rn = 1
""")


def most_credited_persons(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` persons with most distinct credits, ties by key, with names where known."""
    dumps = FilmDumps(spark, data_dir)
    counts = dumps.credit_facts.groupBy("nconst").agg(F.count(F.lit(1)).alias("credits"))
    top = counts.orderBy(F.col("credits").desc(), F.col("nconst")).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(F.col("credits").desc(), F.col("nconst")))
                        .cast("int").alias("credit_rank"), "nconst", "credits")
    named = ranked.join(dumps.persons.select("nconst", "name"), "nconst", "left")
    return named.select("credit_rank", "nconst", "name", "credits")


MOST_CREDITED_PERSONS_SQL = with_typed("""
WITH counts AS (SELECT nconst, count(*) AS credits FROM credits GROUP BY nconst),
top AS (SELECT CAST(row_number() OVER (ORDER BY credits DESC, nconst) AS INTEGER) AS credit_rank, nconst, credits
        FROM counts ORDER BY credits DESC, nconst LIMIT 100)
SELECT t.credit_rank, t.nconst, p.name, t.credits FROM top t LEFT JOIN typed_persons p USING (nconst)
""")


def role_mix_by_title_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title type, the count and share of each credit role among titled credits."""
    dumps = FilmDumps(spark, data_dir)
    titled = dumps.credit_facts.select("tconst", "category").join(
        dumps.titles.select("tconst", "titleType"), "tconst")
    counts = titled.groupBy("titleType", "category").agg(F.count(F.lit(1)).alias("credits"))
    total = F.sum("credits").over(Window.partitionBy("titleType"))
    return counts.select("titleType", "category", "credits", (F.col("credits") / total).alias("share"))


ROLE_MIX_BY_TITLE_TYPE_SQL = with_typed("""
WITH c AS (SELECT t.titleType, c.category, count(*) AS credits
           FROM credits c JOIN typed_titles t USING (tconst) GROUP BY 1, 2)
SELECT titleType, category, credits, credits * 1.0 / sum(credits) OVER (PARTITION BY titleType) AS share FROM c
""")


def title_crew_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credited title: distinct credits, distinct persons, highest ordering, whether it has a row."""
    dumps = FilmDumps(spark, data_dir)
    per_title = dumps.credit_facts.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("credits"), F.countDistinct("nconst").alias("persons"),
        F.max("ordering").alias("max_ordering"))
    has_row = dumps.titles.select("tconst", F.lit(True).alias("_row"))
    out = per_title.join(has_row, "tconst", "left")
    return out.select("tconst", "credits", "persons", "max_ordering",
                      F.coalesce(F.col("_row"), F.lit(False)).alias("has_title_row"))


TITLE_CREW_SIZES_SQL = with_typed("""
SELECT c.tconst, count(*) AS credits, count(DISTINCT c.nconst) AS persons, max(c.ordering) AS max_ordering,
       bool_or(t.tconst IS NOT NULL) AS has_title_row
FROM credits c LEFT JOIN typed_titles t USING (tconst) GROUP BY c.tconst
""")


def rating_histogram_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated titles per title type and whole-point rating bucket."""
    dumps = FilmDumps(spark, data_dir)
    rated = (dumps.titles.select("tconst", "titleType").join(dumps.ratings, "tconst")
             .filter(F.col("averageRating").isNotNull()))
    return rated.groupBy("titleType", F.floor("averageRating").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("titles"))


RATING_HISTOGRAM_BY_TYPE_SQL = with_typed("""
SELECT t.titleType, CAST(floor(r.averageRating) AS INTEGER) AS bucket, count(*) AS titles
FROM typed_titles t JOIN typed_ratings r USING (tconst) WHERE r.averageRating IS NOT NULL GROUP BY 1, 2
""")


def age_at_first_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person with a birth year, the age at the release of the earliest credited title."""
    dumps = FilmDumps(spark, data_dir)
    dated = dumps.titles.select("tconst", "startYear").filter(F.col("startYear").isNotNull())
    first = (dumps.credits.select("tconst", "nconst").join(dated, "tconst")
             .groupBy("nconst").agg(F.min("startYear").alias("first_year")))
    persons = dumps.persons.select("nconst", "birthYear").filter(F.col("birthYear").isNotNull())
    out = persons.join(first, "nconst")
    return out.select("nconst", "birthYear", "first_year",
                      (F.col("first_year") - F.col("birthYear")).cast("int").alias("age"))


AGE_AT_FIRST_CREDIT_SQL = with_typed("""
WITH f AS (SELECT c.nconst, min(t.startYear) AS first_year FROM credits c JOIN typed_titles t USING (tconst)
           WHERE t.startYear IS NOT NULL GROUP BY c.nconst)
SELECT p.nconst, p.birthYear, f.first_year, CAST(f.first_year - p.birthYear AS INTEGER) AS age
FROM typed_persons p JOIN f USING (nconst) WHERE p.birthYear IS NOT NULL
""")


def approx_distinct_persons_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct credited persons per genre (HyperLogLog++, about 1% error)."""
    dumps = FilmDumps(spark, data_dir)
    genres = title_attributes(dumps.titles).select("tconst", GENRE_LIST)
    pairs = (dumps.credits.select("tconst", "nconst").join(genres, "tconst")
             .select("nconst", F.explode(GENRE_LIST).alias("genre")))
    return pairs.groupBy("genre").agg(
        F.approx_count_distinct("nconst", DISTINCT_RSD).cast("double").alias("persons_estimate"))


def approx_vote_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of vote counts per title type."""
    dumps = FilmDumps(spark, data_dir)
    rated = (dumps.titles.select("tconst", "titleType").join(dumps.ratings, "tconst")
             .filter(F.col("numVotes").isNotNull()))
    q = F.percentile_approx("numVotes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rated.groupBy("titleType").agg(F.count(F.lit(1)).alias("titles"), q.alias("_q"))
    return out.select("titleType", "titles", *[F.col("_q")[i].cast("int").alias(n)
                                               for i, n in enumerate(("p50", "p90", "p99"))])


def credit_counts(credits: DataFrame) -> DataFrame:
    """Distinct credits per person."""
    return credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("credits"))


def approx_credit_heavy_hitters(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Persons holding at least ``support`` of all distinct credits, with their counts and shares.

    Per-person counts come from a partially aggregated group-by, so the
    counts are exact, which is within any estimate's error bound.
    """
    from marquee.session import reliable_checkpoint
    counts = reliable_checkpoint(credit_counts(FilmDumps(spark, data_dir).credit_facts))
    total = counts.agg(F.sum("credits")).first()[0] or 0
    hitters = counts.filter(F.col("credits") >= F.lit(support * total))
    return hitters.select("nconst", F.col("credits").cast("double").alias("credits_estimate"),
                          (F.col("credits") / F.lit(float(total))).alias("share_estimate"))


def approx_median_rating_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating over each person's distinct rated credits (exact below 100 values)."""
    dumps = FilmDumps(spark, data_dir)
    rated = (dumps.credit_facts.select("tconst", "nconst")
             .join(dumps.ratings.select("tconst", "averageRating"), "tconst")
             .filter(F.col("averageRating").isNotNull()))
    return rated.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("rated_credits"),
        F.percentile_approx("averageRating", 0.5, QUANTILE_ACCURACY).alias("median_rating"))


def hash_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample decided by a seeded hash of the whole row.

    Each row is kept independently of partitioning and order, so the same seed
    and input give the same rows, and identical rows share one decision.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2 ** 63)))
    return df.filter(u < F.lit(fraction))


def sample_credits(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% Bernoulli sample of the distinct typed credits."""
    credits = FilmDumps(spark, data_dir).credits
    # Sampling before deduplication is equivalent (copies hash alike) and shuffles 1% of the rows.
    return hash_sample(credits, fraction, seed).distinct()


def orphan_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw credits whose title or person key has no row in the dumps."""
    dumps = FilmDumps(spark, data_dir)
    raw = dumps.raw("title_principals")
    credits = raw.select("tconst", "ordering", "nconst", "category", text_fingerprint("job", "characters").alias("_texts"))

    # Keys without a row are few. They are stored, so that their size is known and credits meet them without a shuffle.
    def missing(key: str, table: str, flag: str) -> DataFrame:
        keys = raw.select(key).distinct().join(dumps.raw(table).select(key), key, "left_anti")
        return materialize(keys.withColumn(flag, F.lit(True)), f"{job_dir(spark, 'orphan_credits', data_dir)}/{table}")

    out = (credits.join(missing("tconst", "title_basics", "_t"), "tconst", "left")
           .join(missing("nconst", "name_basics", "_p"), "nconst", "left")
           .withColumns({"missing_title": F.col("_t").isNotNull() | F.col("tconst").isNull(),
                         "missing_person": F.col("_p").isNotNull() | F.col("nconst").isNull()}))
    return out.where("missing_title OR missing_person").distinct().select(
        "tconst", "ordering", "nconst", "category", "missing_title", "missing_person")


ORPHAN_CREDITS_SQL = """
WITH c AS (SELECT DISTINCT * FROM title_principals)
SELECT c.tconst, c.ordering, c.nconst, c.category,
       c.tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL) AS missing_title,
       c.nconst NOT IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL) AS missing_person
FROM c
WHERE c.tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
   OR c.nconst NOT IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL)
"""


def repeated_credit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw credit rows delivered more than once, with their number of copies."""
    raw = FilmDumps(spark, data_dir).raw("title_principals")
    cols = list(raw.columns)
    # Rows meet by fingerprint first, so only the text of repeated rows is shuffled.
    marked = raw.withColumn("_row", text_fingerprint(*cols))
    repeated = marked.groupBy("_row").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return (marked.join(repeated.select("_row"), "_row", "left_semi")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))


REPEATED_CREDIT_ROWS_SQL = """
SELECT tconst, ordering, nconst, category, job, characters, count(*) AS copies
FROM title_principals GROUP BY ALL HAVING count(*) > 1
"""


def profession_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed persons per listed profession."""
    persons = FilmDumps(spark, data_dir).persons
    listed = persons.select(F.explode(tag_array("primaryProfession", ",", None)).alias("profession"))
    return listed.groupBy("profession").agg(F.count(F.lit(1)).alias("persons"))


PROFESSION_COUNTS_SQL = with_typed("""
SELECT profession, count(*) AS persons FROM (
  SELECT nconst, unnest(list_distinct(list_filter(string_split(primaryProfession, ','), lambda x: x <> '')))
         AS profession
  FROM typed_persons WHERE primaryProfession IS NOT NULL) GROUP BY profession
""")


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per pair of genres listed together (at most three genres per title)."""
    genres = title_attributes(FilmDumps(spark, data_dir).titles).select("tconst", GENRE_LIST)
    pairs = (genres.select("tconst", GENRE_LIST, F.explode(GENRE_LIST).alias("genre_a"))
             .select("tconst", "genre_a", F.explode(GENRE_LIST).alias("genre_b"))
             .filter(F.col("genre_a") < F.col("genre_b")))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("titles"))


GENRE_COOCCURRENCE_SQL = with_typed("""
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM genre_pairs a JOIN genre_pairs b ON a.tconst = b.tconst AND a.genre < b.genre GROUP BY 1, 2
""")


def top_titles_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-voted titles in each genre, ties by key."""
    dumps = FilmDumps(spark, data_dir)
    rated = (title_attributes(dumps.titles).select("tconst", GENRE_LIST)
             .join(dumps.ratings.select("tconst", "numVotes"), "tconst")
             .filter(F.col("numVotes").isNotNull())
             .select("tconst", "numVotes", F.explode(GENRE_LIST).alias("genre")))
    w = Window.partitionBy("genre").orderBy(F.col("numVotes").desc(), F.col("tconst"))
    ranked = rated.withColumn("vote_rank", F.row_number().over(w)).filter(F.col("vote_rank") <= k)
    # Names join the few winners, so the ranking carries keys and votes only.
    named = ranked.join(dumps.titles.select("tconst", "primaryTitle"), "tconst")
    return named.select("genre", F.col("vote_rank").cast("int"), "tconst", "primaryTitle", "numVotes")


TOP_TITLES_PER_GENRE_SQL = with_typed("""
SELECT genre, CAST(vote_rank AS INTEGER) AS vote_rank, tconst, primaryTitle, numVotes FROM (
  SELECT g.genre, t.tconst, t.primaryTitle, r.numVotes,
         row_number() OVER (PARTITION BY g.genre ORDER BY r.numVotes DESC, t.tconst) AS vote_rank
  FROM genre_pairs g JOIN typed_titles t USING (tconst) JOIN typed_ratings r USING (tconst)
  WHERE r.numVotes IS NOT NULL) WHERE vote_rank <= 10
""")


def known_for_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person with a known-for list: titles listed, those with a title row, those credited."""
    dumps = FilmDumps(spark, data_dir)
    persons = (dumps.persons.filter(F.col("knownForTitles").isNotNull())
               .select("nconst", tag_array("knownForTitles", ",", None).alias("_known")))
    listed = persons.select("nconst", F.explode_outer("_known").alias("tconst"))
    with_row = dumps.titles.select("tconst").distinct().withColumn("_row", F.lit(True))
    credited = dumps.credits.select("nconst", "tconst").distinct().withColumn("_cred", F.lit(True))
    out = listed.join(with_row, "tconst", "left").join(credited, ["nconst", "tconst"], "left")
    return out.groupBy("nconst").agg(
        F.count("tconst").cast("int").alias("listed"),
        F.count_if(F.col("_row").isNotNull() & F.col("tconst").isNotNull()).cast("int").alias("with_row"),
        F.count_if(F.col("_cred").isNotNull() & F.col("tconst").isNotNull()).cast("int").alias("credited"))


KNOWN_FOR_RESOLUTION_SQL = with_typed("""
WITH p AS (SELECT nconst, list_distinct(list_filter(string_split(knownForTitles, ','), lambda x: x <> '')) AS k
           FROM typed_persons WHERE knownForTitles IS NOT NULL),
l AS (SELECT nconst, unnest(k) AS tconst FROM p),
agg AS (SELECT l.nconst, count(*) AS listed,
           count(*) FILTER (WHERE l.tconst IN (SELECT tconst FROM typed_titles)) AS with_row,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM typed_credits c
                                          WHERE c.nconst = l.nconst AND c.tconst = l.tconst)) AS credited
        FROM l GROUP BY l.nconst)
SELECT p.nconst, CAST(coalesce(a.listed, 0) AS INTEGER) AS listed, CAST(coalesce(a.with_row, 0) AS INTEGER) AS with_row,
       CAST(coalesce(a.credited, 0) AS INTEGER) AS credited
FROM p LEFT JOIN agg a USING (nconst)
""")
