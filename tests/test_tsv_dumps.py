"""The dumps in their delivered text form (tab-separated, a header line, \\N for missing) give the same results."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from marquee import film
from marquee.plans.features import build_person_features
from marquee.sources.dumps import FilmDumps


def test_tsv_dumps_give_the_same_feature_table(spark, tmp_path):
    parquet = FilmDumps(spark, data_dir("sf0.001"))
    folder = str(tmp_path)
    for name, layout in film.DUMPS.items():
        names = [c for c, _ in layout]
        raw = parquet.raw(name)
        header = spark.createDataFrame([("\t".join(names),)], "value string")
        lines = raw.select(F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("\\N")) for c in names]).alias("value"))
        header.union(lines).coalesce(1).write.text(f"{folder}/{name}.tsv")
    from_text = FilmDumps(spark, folder, fmt="tsv")
    for name in film.DUMPS:
        assert from_text.typed(name).typed.count() == parquet.typed(name).typed.count()
    assert_same_rows(build_person_features(from_text).toPandas(), build_person_features(parquet).toPandas())
