"""The film-credit preset: dump layouts, vocabularies and the feature schema.

Everything that names a film column lives here; operators elsewhere take
column names and vocabularies as arguments.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Raw dump layouts: (column, kind) in file order.  Every raw column is text;
# the kind says how typing treats it ("int", "decimal" or "text").
TITLE_BASICS = (
    ("tconst", "text"), ("titleType", "text"), ("primaryTitle", "text"),
    ("originalTitle", "text"), ("isAdult", "int"), ("startYear", "int"),
    ("endYear", "int"), ("runtimeMinutes", "int"), ("genres", "text"),
)
TITLE_RATINGS = (("tconst", "text"), ("averageRating", "decimal"), ("numVotes", "int"))
TITLE_PRINCIPALS = (
    ("tconst", "text"), ("ordering", "int"), ("nconst", "text"),
    ("category", "text"), ("job", "text"), ("characters", "text"),
)
NAME_BASICS = (
    ("nconst", "text"), ("primaryName", "text"), ("birthYear", "int"),
    ("deathYear", "int"), ("primaryProfession", "text"), ("knownForTitles", "text"),
)

DUMPS = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_principals": TITLE_PRINCIPALS,
    "name_basics": NAME_BASICS,
}

# Renames applied when a dump is typed.
DUMP_RENAMES = {"name_basics": {"primaryName": "name"}}

# Title types, in feature-column order.
TITLE_TYPES = ("movie", "short", "tvEpisode", "tvMiniSeries", "tvMovie",
               "tvSeries", "tvShort", "tvSpecial", "video", "videoGame")

# Credit roles, in feature-column order; actress is counted as actor.
ROLES = ("actor", "actress", "archive_footage", "archive_sound", "cinematographer",
         "composer", "director", "editor", "producer", "production_designer",
         "self", "writer")
ROLE_ALIASES = {"actress": "actor"}

# The 28 genres, in feature-column order.
GENRES = ("Action", "Adult", "Adventure", "Animation", "Biography", "Comedy",
          "Crime", "Documentary", "Drama", "Family", "Fantasy", "Film-Noir",
          "Game-Show", "History", "Horror", "Music", "Musical", "Mystery", "News",
          "Reality-TV", "Romance", "Sci-Fi", "Short", "Sport", "Talk-Show",
          "Thriller", "War", "Western")

# Only the first three positions of a genre list count.
MAX_GENRES = 3

# How many of the most-voted ratings the curation keeps.
TOP_VOTED = 150_000


def snake(name: str) -> str:
    """Column-name form of a vocabulary value: tvMiniSeries -> tv_mini_series, Sci-Fi -> sci_fi."""
    name = re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name)
    return re.sub(r"[^0-9a-zA-Z]+", "_", name).lower()


def type_vocabulary() -> dict[str, tuple[str, ...]]:
    """Output column -> raw titleType values."""
    return {f"title_type_{snake(t)}": (t,) for t in TITLE_TYPES}


def role_vocabulary() -> dict[str, tuple[str, ...]]:
    """Output column -> raw category values; aliases fold into their target."""
    out: dict[str, list[str]] = {}
    for role in ROLES:
        target = ROLE_ALIASES.get(role, role)
        out.setdefault(f"role_category_{snake(target)}", []).append(role)
    return {k: tuple(v) for k, v in out.items()}


def genre_vocabulary() -> dict[str, tuple[str, ...]]:
    """Output column -> genre value."""
    return {f"genre_{snake(g)}": (g,) for g in GENRES}


def feature_schema() -> T.StructType:
    """The 58-column per-person feature table: key, label and 56 features."""
    fields = [
        T.StructField("nconst", T.StringType()),
        T.StructField("birthyear", T.IntegerType()),
        T.StructField("title_count", T.IntegerType()),
        T.StructField("votes_avg", T.DoubleType()),
        T.StructField("rating_avg", T.DoubleType()),
        T.StructField("is_adult", T.DoubleType()),
        T.StructField("release_year_min", T.IntegerType()),
        T.StructField("release_year_max", T.IntegerType()),
        T.StructField("release_year_avg", T.DoubleType()),
    ]
    for vocab in (type_vocabulary(), role_vocabulary(), genre_vocabulary()):
        fields += [T.StructField(name, T.DoubleType()) for name in vocab]
    return T.StructType(fields)


FEATURE_SCHEMA = feature_schema()
FEATURE_COLUMNS = tuple(FEATURE_SCHEMA.fieldNames())
KEY = "nconst"
LABEL = "rating_avg"

# Message layout of the actor_items topic.
TOPIC = "actor_items"
SCHEMA_ID = 1
SOURCE_HEADER = ("application-source", "real-time-producer")
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

# Parameter grid of the rating regressor search.
GRID = {"eta": (0.0, 0.5, 1.0), "gamma": (0, 5, 10), "max_depth": (1, 6, 11)}
SEARCH_BLOCKS = 3
SPLIT_SEED = 42
TEST_BUCKETS = 4
