"""Approximate reports stay within their error bounds of the exact answers; sampling is reproducible."""

from __future__ import annotations

import math

import pytest

from conftest import data_dir, duck_for
from marquee.plans import reports
from marquee.plans.sqltext import with_typed

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_persons_within_five_percent(spark, folder):
    d = data_dir(folder)
    exact = dict(duck_for(d).execute(with_typed(
        "SELECT g.genre, count(DISTINCT c.nconst) FROM typed_credits c JOIN genre_pairs g USING (tconst) GROUP BY 1"
    )).fetchall())
    got = {r["genre"]: r["persons_estimate"] for r in reports.approx_distinct_persons_per_genre(spark, d).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n, (g, got[g], n)


def _rank_ok(values, v, q, slack):
    values = sorted(values)
    target = math.ceil(q * len(values))
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_vote_quantiles_rank_error(spark, folder):
    d = data_dir(folder)
    rows = duck_for(d).execute(with_typed(
        "SELECT t.titleType, r.numVotes FROM typed_titles t JOIN typed_ratings r USING (tconst) "
        "WHERE r.numVotes IS NOT NULL")).fetchall()
    groups = {}
    for t, v in rows:
        groups.setdefault(t, []).append(v)
    got = reports.approx_vote_quantiles_by_type(spark, d).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[r["titleType"]]
        assert r["titles"] == len(values)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[name], q, 0.01 * len(values)), (r, name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_median_rating_rank_error(spark, folder):
    d = data_dir(folder)
    rows = duck_for(d).execute(with_typed(
        "SELECT c.nconst, r.averageRating FROM credits c JOIN typed_ratings r USING (tconst) "
        "WHERE r.averageRating IS NOT NULL")).fetchall()
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    got = reports.approx_median_rating_per_person(spark, d).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[r["nconst"]]
        assert r["rated_credits"] == len(values)
        assert _rank_ok(values, r["median_rating"], 0.5, 0.01 * len(values)), r


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    d = data_dir(folder)
    counts = dict(duck_for(d).execute(with_typed("SELECT nconst, count(*) FROM credits GROUP BY 1")).fetchall())
    n = sum(counts.values())
    got = {r["nconst"]: r for r in reports.approx_credit_heavy_hitters(spark, d).collect()}
    must = {p for p, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for p, r in got.items():
        assert counts[p] >= 0.009 * n
        assert abs(r["credits_estimate"] - counts[p]) <= 0.001 * n
        assert math.isclose(r["share_estimate"], r["credits_estimate"] / n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_is_reproducible_and_sized(spark, folder):
    d = data_dir(folder)
    n = duck_for(d).execute(with_typed("SELECT count(*) FROM credits")).fetchone()[0]
    first = reports.sample_credits(spark, d)
    rows = first.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    assert len(set(rows)) == len(rows)
    again = reports.sample_credits(spark.newSession(), d).repartition(3).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
