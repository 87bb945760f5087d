"""Stored-table commit laws, and the TSV export reading back to the same rows."""

from __future__ import annotations

import math

import pytest

from conftest import data_dir
from marquee import film
from marquee.plans.features import export_feature_tsv, person_feature_table
from marquee.sources.store import read_table, write_table
from marquee.sources.tsv import read_tsv, tsv_lines


def test_replace_and_append(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    write_table(df, path, "replace")
    write_table(df, path, "replace")
    assert sorted(read_table(spark, path).collect()) == sorted(df.collect())
    write_table(df, path, "append")
    assert sorted(read_table(spark, path).collect()) == sorted(df.collect() * 2)


def test_failed_write_leaves_contents(spark, tmp_path):
    from pyspark.sql import functions as F
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1,), (2,)], "id int")
    write_table(df, path, "replace")
    failing = df.withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        write_table(failing, path, "replace")
    assert sorted(r[0] for r in read_table(spark, path).collect()) == [1, 2]


def test_escaped_lines_round_trip(spark, tmp_path):
    # Text with a tab, a newline, a backslash and a literal \N, made up for the test.
    df = spark.createDataFrame([("a\tb", 1, 0.1), ("c\nd\\e", None, None), ("\\N", 3, 1e-7)],
                               "s string, i int, d double")
    lines = df.select(tsv_lines(df)).collect()
    assert all(len(r[0].split("\t")) == 3 for r in lines)
    path = str(tmp_path / "x")
    df.select(tsv_lines(df)).write.text(path)
    back = read_tsv(spark, path, ["s", "i", "d"], unescape=True).collect()
    got = sorted((r["s"], r["i"], r["d"]) for r in back)
    want = sorted([("a\tb", "1", "0.1"), ("c\nd\\e", "\\N", "\\N"), ("\\\\N", "3", "1.0E-7")])
    assert [g[1:] for g in got] == [w[1:] for w in want]
    assert sorted(g[0] for g in got) == sorted(["a\tb", "c\nd\\e", "\\N"])


def test_feature_export_reads_back(spark):
    d = data_dir("sf0.001")
    table = {r["nconst"]: r for r in person_feature_table(spark, d).collect()}
    lines = export_feature_tsv(spark, d).collect()
    assert len(lines) == len(table)
    types = [f.dataType.simpleString() for f in film.FEATURE_SCHEMA.fields]
    for r in lines:
        fields = r["line"].split("\t")
        assert len(fields) == 58 and fields[0] == r["nconst"]
        row = table[r["nconst"]]
        for name, kind, text in zip(film.FEATURE_COLUMNS, types, fields):
            value = row[name]
            if value is None:
                assert text == "\\N"
            elif kind == "double":
                assert float(text) == value or (math.isnan(value) and text == "NaN")
            elif kind == "int":
                assert int(text) == value
            else:
                assert text == value


def test_feature_table_replace_then_append(spark):
    from marquee.plans.features import materialize_feature_table
    d = data_dir("sf0.001")
    once = materialize_feature_table(spark, d, "replace").collect()
    again = materialize_feature_table(spark, d, "replace").collect()
    key = lambda r: r["nconst"]
    assert sorted(once, key=key) == sorted(again, key=key) and len({r["nconst"] for r in once}) == len(once)
    doubled = materialize_feature_table(spark, d, "append").collect()
    assert sorted(doubled, key=key) == sorted(once * 2, key=key)
