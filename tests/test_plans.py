"""Shape of the physical plans, and exactly-once paging after a lost cursor write."""

from __future__ import annotations

import contextlib
import io

from conftest import data_dir
from marquee import film
from marquee.plans import messaging
from marquee.plans.features import build_person_features
from marquee.plans.live import FilmTables
from marquee.sources.dumps import FilmDumps
from marquee.sources.store import read_table
from marquee.streaming.publish import publish_pages, read_cursor, write_cursor


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_feature_plan_is_native_and_groups_once(spark):
    plan = plan_text(build_person_features(FilmDumps(spark, data_dir("sf0.001"))))
    for node in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    person_groupings = [line for line in plan.splitlines()
                        if line.startswith("Keys [1]: [nconst") and "Functions" not in line]
    # Partial and final aggregation of the one grouping by person.
    assert len(person_groupings) == 2, person_groupings


def test_large_dumps_are_not_shuffled_to_find_kept_titles(spark):
    """Joins on the title key broadcast the kept titles, also where odd rows have no key or a repeated one."""
    titles = spark.createDataFrame([("t1", "movie", 0, 2000, "Drama"), ("t1", "short", 0, 2001, "War"), (None, "movie", 1, 1990, "War")],
                                   "tconst string, titleType string, isAdult int, startYear int, genres string")
    ratings = spark.createDataFrame([("t1", 8.0, 10), ("t2", 5.0, 40), (None, 1.0, 99), ("t3", None, None)],
                                    "tconst string, averageRating double, numVotes int")
    credit = ("t1", 1, "p1", "actor", None, None)
    credits = spark.createDataFrame([credit, credit, ("t2", 1, "p1", "self", "", None), (None, 1, "p1", "self", None, None),
                                     ("t1", 2, None, "self", None, None), ("t3", 1, "p2", None, None, None)],
                                    "tconst string, ordering int, nconst string, category string, job string, characters string")
    persons = spark.createDataFrame([("p1", None), ("p2", 1950), (None, 1960)], "nconst string, birthYear int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = build_person_features(FilmTables(titles, ratings, credits, persons))
        rows, plan = table.collect(), plan_text(table)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [(r["nconst"], r["birthyear"], r["title_count"], r["votes_avg"], r["rating_avg"], r["genre_war"]) for r in rows] == [
        ("p1", None, 2, 20.0, 7.0, 0.5)]
    # Only the join to the persons deals rows out.
    assert plan.split("== Initial Plan ==")[0].count("SortMergeJoin") == 1


def test_scan_reads_only_needed_columns(spark):
    from marquee.plans.reports import title_type_rating_summary
    plan = plan_text(title_type_rating_summary(spark, data_dir("sf0.001")))
    assert "primaryTitle" not in plan and "genres" not in plan


def test_lost_cursor_write_does_not_resend_a_page(spark, tmp_path):
    rows = messaging.held_out_rows(spark, data_dir("sf0.01"))
    sink, cursor = str(tmp_path / "messages"), str(tmp_path / "cursor")
    publish_pages(rows, film.KEY, messaging.to_messages, sink, cursor, 40, stop_after=1)
    first_cursor = read_cursor(spark, cursor)
    publish_pages(rows, film.KEY, messaging.to_messages, sink, cursor, 40, stop_after=1)
    # The second page is committed but its cursor write is lost.
    write_cursor(spark, cursor, first_cursor)
    publish_pages(rows, film.KEY, messaging.to_messages, sink, cursor, 40)
    keys = [bytes(r["key"]) for r in read_table(spark, sink).collect()]
    assert len(keys) == len(set(keys)) == rows.count()


def test_more_pages_take_no_more_spark_jobs(spark, tmp_path):
    rows = messaging.held_out_rows(spark, data_dir("sf0.01"))

    def jobs(name: str, page_size: int) -> int:
        spark.sparkContext.setJobGroup(name, name)
        publish_pages(rows, film.KEY, messaging.to_messages, str(tmp_path / name), str(tmp_path / f"{name}-cursor"), page_size)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    try:
        assert jobs("many", 2) == jobs("some", 20)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
