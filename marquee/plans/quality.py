"""Data-quality reports over the raw dumps: column profiles and out-of-vocabulary values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import film
from marquee.functions.cleaning import is_invalid, is_missing, missing_to_null
from marquee.plans.sqltext import missing
from marquee.sources.dumps import FilmDumps


def profile_columns(raw: DataFrame, table_name: str, layout) -> DataFrame:
    """Rows, missing values, invalid numbers and distinct present values per column of one raw table.

    Counts come from one partially aggregated pass; distinct values from a
    (column, value fingerprint) unpivot deduplicated map-side before its shuffle.
    """
    names = [c for c, _ in layout]
    flags = [F.count(F.lit(1)).alias("rows")]
    for c, kind in layout:
        flags.append(F.count_if(is_missing(F.col(c))).alias(f"m_{c}"))
        flags.append(F.count_if(is_invalid(c, kind)).alias(f"i_{c}"))
    totals = raw.agg(*flags)
    counts = totals.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.col(f"m_{c}").alias("missing"),
                 F.col(f"i_{c}").alias("invalid")) for c in names])).alias("s")).select("table_name", "s.*")
    # Values are counted by two 64-bit hashes with different seeds, so long texts are not shuffled.
    values = (raw.select(*[missing_to_null(F.col(c)).alias(c) for c in names])
              .unpivot([], names, "column_name", "value")
              .filter("value IS NOT NULL")
              .select("column_name", F.xxhash64("value").alias("one"), F.xxhash64(F.lit(1), "value").alias("other"))
              .distinct()
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    out = counts.join(values, "column_name", "left")
    return out.select("table_name", "column_name", "rows", "missing", "invalid",
                      F.coalesce(F.col("distinct_values"), F.lit(0)).alias("distinct_values"))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the four raw dumps: rows, missing values, invalid numbers, distinct values."""
    dumps = FilmDumps(spark, data_dir)
    out = None
    for name, layout in film.DUMPS.items():
        part = profile_columns(dumps.raw(name), name, layout)
        out = part if out is None else out.unionByName(part)
    return out


def _profile_sql() -> str:
    from marquee.plans.sqltext import _valid
    parts = []
    for table, layout in film.DUMPS.items():
        for c, kind in layout:
            invalid = (f"count(*) FILTER (WHERE {missing(c)} IS NOT NULL AND NOT {_valid(c, kind)})"
                       if kind != "text" else "0")
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS \"rows\", "
                f"count(*) FILTER (WHERE {missing(c)} IS NULL) AS missing, CAST({invalid} AS BIGINT) AS invalid, "
                f"count(DISTINCT {missing(c)}) AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = _profile_sql()


def unknown_vocabulary_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title types, roles and genres outside the fixed vocabularies, with occurrence counts."""
    dumps = FilmDumps(spark, data_dir)
    titles = dumps.raw("title_basics")
    credits = dumps.raw("title_principals")
    types = (titles.select(missing_to_null(F.col("titleType")).alias("value"))
             .filter(F.col("value").isNotNull() & ~F.col("value").isin(*film.TITLE_TYPES))
             .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
             .select(F.lit("titleType").alias("column_name"), "value", "occurrences"))
    roles = (credits.select(missing_to_null(F.col("category")).alias("value"))
             .filter(F.col("value").isNotNull() & ~F.col("value").isin(*film.ROLES))
             .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
             .select(F.lit("category").alias("column_name"), "value", "occurrences"))
    listed = F.array_distinct(F.filter(F.split(missing_to_null(F.col("genres")), ","), lambda x: x != ""))
    genres = (titles.select(F.explode(listed).alias("value"))
              .filter(~F.col("value").isin(*film.GENRES))
              .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
              .select(F.lit("genre").alias("column_name"), "value", "occurrences"))
    return types.unionByName(roles).unionByName(genres)


def _vocab(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


UNKNOWN_VOCABULARY_VALUES_SQL = f"""
SELECT 'titleType' AS column_name, v AS value, count(*) AS occurrences
FROM (SELECT {missing('titleType')} AS v FROM title_basics) WHERE v IS NOT NULL AND v NOT IN ({_vocab(film.TITLE_TYPES)})
GROUP BY v
UNION ALL
SELECT 'category', v, count(*) FROM (SELECT {missing('category')} AS v FROM title_principals)
WHERE v IS NOT NULL AND v NOT IN ({_vocab(film.ROLES)}) GROUP BY v
UNION ALL
SELECT 'genre', g, count(*) FROM (
  SELECT unnest(list_distinct(list_filter(string_split({missing('genres')}, ','), lambda x: x <> ''))) AS g
  FROM title_basics) WHERE g NOT IN ({_vocab(film.GENRES)}) GROUP BY g
"""
