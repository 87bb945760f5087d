"""The feature table on a hand-worked five-title example, and small cases of the typing rules.

All rows are made up for the test.
"""

from __future__ import annotations

import math

import pytest

from marquee import film
from marquee.operators.unnest import tag_array, unnest_tags
from marquee.plans.features import build_person_features
from marquee.sources.dumps import FilmDumps


def _write(spark, folder, name, rows):
    cols = [c for c, _ in film.DUMPS[name]]
    spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols)).coalesce(1) \
        .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    N = "\\N"
    _write(spark, folder, "title_basics", [
        ("t1", "movie", "A", "A", "0", "2000", N, N, "Action,Drama"),
        ("t2", "short", "B", "B", "1", "2010", N, N, "Biography"),
        ("t3", "tvSeries", "C", "C", "0", N, N, N, "Comedy,Drama,Romance,War"),
        ("t4", "tvPilot", "D", "D", "0", "1990", N, N, N),
        ("t5", "movie", "E", "E", "0", "2020", N, N, "Drama"),
    ])
    _write(spark, folder, "title_ratings", [("t1", "8.0", "1000"), ("t2", "6.0", "90"),
                                            ("t3", "7.0", "200"), ("t4", "5.0", "10")])
    _write(spark, folder, "title_principals", [
        ("t1", "1", "n1", "actor", N, N), ("t1", "2", "n1", "director", N, N),
        ("t2", "1", "n1", "writer", N, N), ("t2", "2", "n2", "actress", N, N),
        ("t3", "1", "n2", "self", N, N), ("t4", "1", "n2", "actress", N, N),
        ("t4", "2", "n3", "composer", N, N), ("t5", "1", "n4", "actor", N, N),
        ("t1", "3", "n9", "producer", N, N),
        # A redelivered copy of a credit counts once.
        ("t1", "1", "n1", "actor", N, N),
    ])
    _write(spark, folder, "name_basics", [("n1", "P1", "1970", N, N, N), ("n2", "P2", N, N, N, N),
                                          ("n3", "P3", "1950", N, N, N), ("n4", "P4", "1980", N, N, N),
                                          ("n5", "P5", "1990", N, N, N)])
    return folder


def test_worked_example(spark, example):
    rows = {r["nconst"]: r.asDict() for r in build_person_features(FilmDumps(spark, example)).collect()}
    assert sorted(rows) == ["n1", "n2"]
    n1, n2 = rows["n1"], rows["n2"]
    assert (n1["birthyear"], n1["title_count"]) == (1970, 3)
    assert (n2["birthyear"], n2["title_count"]) == (None, 3)
    assert math.isclose(n1["votes_avg"], 2090 / 3) and math.isclose(n1["rating_avg"], 22 / 3)
    assert math.isclose(n1["is_adult"], 1 / 3)
    assert (n1["release_year_min"], n1["release_year_max"]) == (2000, 2010)
    assert math.isclose(n1["release_year_avg"], 6010 / 3)
    assert math.isclose(n2["votes_avg"], 100) and math.isclose(n2["rating_avg"], 6)
    assert (n2["release_year_min"], n2["release_year_max"], n2["release_year_avg"]) == (1990, 2010, 2000)
    assert math.isclose(n1["title_type_movie"], 2 / 3) and math.isclose(n1["title_type_short"], 1 / 3)
    assert math.isclose(n2["title_type_short"], 1 / 3) and math.isclose(n2["title_type_tv_series"], 1 / 3)
    for role in ("actor", "director", "writer"):
        assert math.isclose(n1[f"role_category_{role}"], 1 / 3)
    assert math.isclose(n2["role_category_actor"], 2 / 3) and math.isclose(n2["role_category_self"], 1 / 3)
    assert math.isclose(n1["genre_action"], 2 / 5) and math.isclose(n1["genre_drama"], 2 / 5)
    assert math.isclose(n1["genre_biography"], 1 / 5)
    for g in ("biography", "comedy", "drama", "romance"):
        assert math.isclose(n2[f"genre_{g}"], 1 / 4)
    assert n2["genre_war"] == 0.0
    assert list(film.FEATURE_COLUMNS) == list(rows["n1"].keys())


def test_top_k_keeps_the_most_voted(spark, example):
    rows = build_person_features(FilmDumps(spark, example), k=2).collect()
    # Only t1 and t3 are kept; n2's only kept credit with a genre is on t3.
    assert sorted(r["nconst"] for r in rows) == ["n1", "n2"]
    n1 = next(r for r in rows if r["nconst"] == "n1")
    assert n1["title_count"] == 2


def test_unnest_tags(spark):
    # Cases: repeated tag; empty piece; empty list; NULL; a fourth tag is ignored.
    df = spark.createDataFrame([("a", "A,A,B"), ("b", "A,,B,C"), ("c", ""), ("d", None), ("e", "A,B,C,D")],
                               "k string, tags string")
    got = sorted(tuple(r) for r in unnest_tags(df, "k", "tags", ",", 3).collect())
    assert got == [("a", "A"), ("a", "B"), ("b", "A"), ("b", "B"), ("e", "A"), ("e", "B"), ("e", "C")]
    arr = df.select(tag_array("tags").alias("t")).collect()
    assert arr[3]["t"] is None


def test_typing_rules(spark, tmp_path):
    folder = str(tmp_path)
    # Padded, signed, out-of-range, decimal-in-int, genre list in a number column, marker with a space.
    _write(spark, folder, "title_ratings", [("t1", " 7.5 ", " 13 "), ("t2", "8", "+5"), ("t3", "6.0", "2147483648"),
                                            ("t4", "6.1", "1.5"), ("t5", "\\N", ""), ("t6", "-1.0", "3"),
                                            ("t7", "5.5", "\\N ")])
    typed, quarantine = FilmDumps(spark, folder).typed("title_ratings")
    got = {r["tconst"]: (r["averageRating"], r["numVotes"]) for r in typed.collect()}
    assert got == {"t1": (7.5, 13), "t2": (8.0, 5), "t5": (None, None)}
    bad = {r["tconst"]: r["invalid_column"] for r in quarantine.collect()}
    assert bad == {"t3": "numVotes", "t4": "numVotes", "t6": "averageRating", "t7": "numVotes"}
