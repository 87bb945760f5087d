"""Property tests: Spark's typing and tag rules against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators.cleaning import type_columns
from marquee.operators.unnest import tag_array

LAYOUT = (("k", "text"), ("n", "int"), ("d", "decimal"))

number_text = st.one_of(
    st.none(), st.just(""), st.just("\\N"), st.just("\\N "),
    st.text(alphabet=" +-0123456789.x\t\n", max_size=12),
    st.integers(min_value=-2 ** 33, max_value=2 ** 33).map(str),
    st.integers(min_value=0, max_value=10 ** 6).map(lambda i: f"  {i / 10} "),
)


def py_missing(v):
    return v is None or v in ("", "\\N")


def py_int(v):
    if py_missing(v):
        return ("missing", None)
    t = v.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2 ** 31 <= int(t) < 2 ** 31:
        return ("ok", int(t))
    return ("bad", None)


def py_decimal(v):
    if py_missing(v):
        return ("missing", None)
    t = v.strip(" ")
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", t):
        return ("ok", float(t))
    return ("bad", None)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(number_text, number_text), min_size=1, max_size=40))
def test_typing_matches_the_rules(spark, pairs):
    rows = [(str(i), n, d) for i, (n, d) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "k string, n string, d string")
    typed, quarantine = type_columns(df, LAYOUT)
    got = {r["k"]: (r["n"], r["d"]) for r in typed.collect()}
    bad = {r["k"]: r["invalid_column"] for r in quarantine.collect()}
    for k, n, d in rows:
        sn, vn = py_int(n)
        sd, vd = py_decimal(d)
        if sn == "bad":
            assert bad[k] == "n"
        elif sd == "bad":
            assert bad[k] == "d"
        else:
            assert got[k] == (vn, vd)


tag_text = st.one_of(st.none(), st.text(alphabet="AbC,, x", max_size=15))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(tag_text, min_size=1, max_size=30))
def test_tags_match_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, g string")
    got = {r["i"]: r["t"] for r in df.select("i", tag_array("g", ",", 3).alias("t")).collect()}
    for i, v in enumerate(values):
        if v is None:
            assert got[i] is None
            continue
        want = []
        for piece in v.split(",")[:3]:
            if piece and piece not in want:
                want.append(piece)
        assert list(got[i]) == want
