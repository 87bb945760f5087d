"""Reading the raw film dumps as all-text tables, checked against their declared layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import film
from marquee.functions.fingerprint import text_fingerprint
from marquee.operators.cleaning import Typed, check_columns, type_columns
from marquee.sources.tsv import read_tsv


def dump_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "tsv": ".tsv"}[fmt]
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def read_dump(spark: SparkSession, path: str, layout: Sequence[tuple[str, str]],
              fmt: str = "parquet", header: bool = True) -> DataFrame:
    """A raw dump as text columns in declared order; a different layout fails the read."""
    names = [name for name, _ in layout]
    if fmt == "parquet":
        df = spark.read.parquet(path)
        check_columns(df, names)
        return df.select(*[F.col(c).cast("string").alias(c) for c in names])
    if fmt == "tsv":
        return read_tsv(spark, path, names, header=header)
    raise ValueError(f"unknown dump format {fmt!r}")


class FilmDumps:
    """The four raw dumps of one folder, with their typed forms.

    ``fmt`` is ``parquet`` or ``tsv``; by default the session's
    ``spark.marquee.dumpFormat`` decides, which ready-made jobs follow.

    Typed frames are lazy; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt or spark.conf.get("spark.marquee.dumpFormat", "parquet")
        self._raw: dict[str, DataFrame] = {}
        self._typed: dict[str, Typed] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_dump(self.spark, dump_path(self.data_dir, name, self.fmt), film.DUMPS[name],
                                        self.fmt)
        return self._raw[name]

    def typed(self, name: str) -> Typed:
        if name not in self._typed:
            self._typed[name] = type_columns(self.raw(name), film.DUMPS[name], film.DUMP_RENAMES.get(name))
        return self._typed[name]

    @property
    def titles(self) -> DataFrame:
        return self.typed("title_basics").typed

    @property
    def ratings(self) -> DataFrame:
        return self.typed("title_ratings").typed

    @property
    def credits(self) -> DataFrame:
        return self.typed("title_principals").typed

    @property
    def persons(self) -> DataFrame:
        return self.typed("name_basics").typed

    @property
    def distinct_credits(self) -> DataFrame:
        """Typed credits with redelivered identical rows counted once, all six columns kept."""
        return self.credits.distinct()

    @property
    def credit_facts(self) -> DataFrame:
        """Distinct credits as (tconst, ordering, nconst, category), for jobs that count credits.

        Two credits that differ only in their long free-text columns stay two
        credits: those columns are deduplicated through a 16-byte fingerprint,
        so the shuffle carries the fingerprint instead of the text.
        """
        keyed = self.credits.select("tconst", "ordering", "nconst", "category",
                                    text_fingerprint("job", "characters").alias("_texts"))
        return keyed.distinct().drop("_texts")
