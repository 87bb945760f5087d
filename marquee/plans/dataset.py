"""Jobs over the delivered per-person feature table: validation, cleaning, slicing and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import film
from marquee.operators.cleaning import check_schema, complete_cases, distinct_rows, fill_defaults
from marquee.operators.ordering import keyset_page as keyset_page_of
from marquee.operators.ordering import slice_rows
from marquee.operators.splits import train_test_split as split_of
from marquee.session import job_dir
from marquee.sources.store import materialize

DATASET = "person_dataset"
SHARE_PREFIXES = ("title_type_", "role_category_", "genre_")


def dataset_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{DATASET}.parquet"


def read_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered feature table, checked against the declared 58-column schema."""
    df = spark.read.parquet(dataset_path(data_dir))
    check_schema(df, film.FEATURE_SCHEMA)
    return df


def load_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered feature table and store it for training; returns the stored table."""
    return materialize(read_dataset(spark, data_dir), job_dir(spark, "load_feature_dataset", data_dir))


LOAD_FEATURE_DATASET_SQL = f"SELECT * FROM {DATASET}"


def distinct_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_dataset(spark, data_dir))


def complete_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_cases(distinct_dataset(spark, data_dir))


def distinct_dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table without repeated rows."""
    return distinct_dataset(spark, data_dir)


DISTINCT_DATASET_ROWS_SQL = f"SELECT DISTINCT * FROM {DATASET}"


def complete_dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feature rows with every field filled, as training requires."""
    return complete_dataset(spark, data_dir)


COMPLETE_DATASET_ROWS_SQL = (f"SELECT DISTINCT * FROM {DATASET} WHERE "
                             + " AND ".join(f"{c} IS NOT NULL" for c in film.FEATURE_COLUMNS))


def fill_feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feature rows with missing numbers replaced by 0, as messages carry them."""
    return fill_defaults(distinct_dataset(spark, data_dir))


FILL_FEATURE_DEFAULTS_SQL = "SELECT " + ", ".join(
    c if c == film.KEY else f"coalesce({c}, 0) AS {c}" for c in film.FEATURE_COLUMNS) + \
    f" FROM (SELECT DISTINCT * FROM {DATASET})"


def feature_names(schema: T.StructType, label: str = film.LABEL) -> list[str]:
    """The model's features: numeric columns other than the label, in table order."""
    return [f.name for f in schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name != label]


def training_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature columns with their 1-based positions; depends only on the schema."""
    names = feature_names(read_dataset(spark, data_dir).schema)
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, feature string")


TRAINING_FEATURE_COLUMNS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position, column_name AS feature "
    f"FROM (SELECT column_name, ordinal_position FROM information_schema.columns WHERE table_name = '{DATASET}' "
    "AND data_type IN ('INTEGER', 'DOUBLE', 'BIGINT') AND column_name <> 'rating_avg')")


def slice_dataset_rows(spark: SparkSession, data_dir: str, blocks: int = film.SEARCH_BLOCKS) -> DataFrame:
    """The first training block: complete rows numbered size+1 to 2*size in key order, size = n/4."""
    rows = complete_dataset(spark, data_dir)
    n = rows.count()
    size = n // (blocks + 1)
    return slice_rows(rows, [F.col(film.KEY)], size, size, "position")


SLICE_DATASET_ROWS_SQL = f"""
WITH c AS ({COMPLETE_DATASET_ROWS_SQL}),
n AS (SELECT CAST(floor(count(*) / 4) AS BIGINT) AS size FROM c),
r AS (SELECT CAST(row_number() OVER (ORDER BY nconst) AS INTEGER) AS position, * FROM c)
SELECT r.* FROM r, n WHERE r.position > n.size AND r.position <= 2 * n.size
"""

PAGE_CURSOR = "nm0000001450"
PAGE_SIZE = 10


def keyset_page(spark: SparkSession, data_dir: str, cursor: str = PAGE_CURSOR,
                size: int = PAGE_SIZE) -> DataFrame:
    """The next ``size`` distinct feature rows above ``cursor`` in key order, with the new cursor."""
    return keyset_page_of(distinct_dataset(spark, data_dir), film.KEY, cursor, size)


KEYSET_PAGE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM {DATASET} WHERE nconst > '{PAGE_CURSOR}' ORDER BY nconst LIMIT {PAGE_SIZE})
SELECT CAST(row_number() OVER (ORDER BY nconst) AS INTEGER) AS page_position,
       max(nconst) OVER () AS next_cursor, * FROM p
"""


def dataset_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled count, mean, minimum and maximum of each numeric column over distinct rows."""
    rows = distinct_dataset(spark, data_dir)
    numeric = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType)]
    aggs = []
    for c in numeric:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n_{c}"), F.avg(v).alias(f"a_{c}"), F.min(v).alias(f"lo_{c}"),
                 F.max(v).alias(f"hi_{c}")]
    wide = rows.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("filled"),
                 F.col(f"a_{c}").alias("mean_value"), F.col(f"lo_{c}").alias("min_value"),
                 F.col(f"hi_{c}").alias("max_value")) for c in numeric])).alias("s")).select("s.*")


DATASET_FEATURE_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS filled, avg(CAST({c} AS DOUBLE)) AS mean_value, "
    f"min(CAST({c} AS DOUBLE)) AS min_value, max(CAST({c} AS DOUBLE)) AS max_value "
    f"FROM (SELECT DISTINCT * FROM {DATASET})"
    for c in film.FEATURE_COLUMNS if c != film.KEY)


def _share_columns(prefix: str) -> list[str]:
    return [c for c in film.FEATURE_COLUMNS if c.startswith(prefix)]


def feature_share_validation(spark: SparkSession, data_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Per distinct row: sums of the type, role and genre shares, and whether all shares are sane."""
    rows = distinct_dataset(spark, data_dir)
    sums = []
    checks = []
    for prefix, name in zip(SHARE_PREFIXES, ("type_sum", "role_sum", "genre_sum")):
        cols = _share_columns(prefix)
        sums.append(F.aggregate(F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in cols]),
                                F.lit(0.0), lambda acc, x: acc + x).alias(name))
        checks += [F.col(c).isNotNull() & (F.col(c) >= 0) & (F.col(c) <= 1) for c in cols]
    out = rows.select(film.KEY, *sums, *[c.alias(f"_ok{i}") for i, c in enumerate(checks)])
    valid = F.lit(True)
    for i in range(len(checks)):
        valid = valid & F.coalesce(F.col(f"_ok{i}"), F.lit(False))
    for name in ("type_sum", "role_sum", "genre_sum"):
        valid = valid & (F.col(name) <= 1 + tolerance)
    return out.select(film.KEY, "type_sum", "role_sum", "genre_sum", valid.alias("valid"))


def _share_sum_sql(prefix: str) -> str:
    return " + ".join(f"coalesce({c}, 0.0)" for c in _share_columns(prefix))


FEATURE_SHARE_VALIDATION_SQL = f"""
SELECT nconst, {_share_sum_sql('title_type_')} AS type_sum, {_share_sum_sql('role_category_')} AS role_sum,
       {_share_sum_sql('genre_')} AS genre_sum,
       coalesce(({' AND '.join(f'({c} IS NOT NULL AND {c} BETWEEN 0 AND 1)' for p in SHARE_PREFIXES
                              for c in _share_columns(p))})
         AND {_share_sum_sql('title_type_')} <= 1 + 1e-9 AND {_share_sum_sql('role_category_')} <= 1 + 1e-9
         AND {_share_sum_sql('genre_')} <= 1 + 1e-9, false) AS valid
FROM (SELECT DISTINCT * FROM {DATASET})
"""


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows flagged ``is_test`` by the seeded key hash."""
    return split_of(complete_dataset(spark, data_dir), film.KEY, film.SPLIT_SEED, film.TEST_BUCKETS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows' keys with their test flag: a quarter of keys by a seeded md5 hash."""
    return split_rows(spark, data_dir).select(film.KEY, "is_test")


TEST_KEY_SQL = ("(CAST(concat('0x', substr(md5(concat('42:', nconst)), 1, 8)) AS BIGINT) % 4 = 0)")

TRAIN_TEST_SPLIT_SQL = f"SELECT nconst, {TEST_KEY_SQL} AS is_test FROM ({COMPLETE_DATASET_ROWS_SQL})"
