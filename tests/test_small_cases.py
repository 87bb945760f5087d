"""Small cases of the generic operators: pages, slices, blocks, splits, frames. Rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from marquee.operators.ordering import global_row_number, keyset_page, slice_rows, top_k
from marquee.operators.splits import holdout_blocks, key_bucket
from marquee.operators.subset import cascade_subset
from marquee import film
from marquee.plans import reports
from marquee.session import job_dir


def test_keyset_pages(spark):
    df = spark.createDataFrame([(f"n{i}",) for i in range(1, 6)], "k string")
    cursor, pages = None, []
    while True:
        page = keyset_page(df, "k", cursor, 2).collect()
        if not page:
            break
        pages.append([r["k"] for r in page])
        assert {r["next_cursor"] for r in page} == {page[-1]["k"]}
        assert [r["page_position"] for r in page] == list(range(1, len(page) + 1))
        cursor = page[-1]["next_cursor"]
    assert pages == [["n1", "n2"], ["n3", "n4"], ["n5"]]
    assert cursor == "n5"


def test_positions_ignore_partitioning(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    ranked = global_row_number(df, ["v"], "pos").collect()
    assert sorted((r["pos"], r["v"]) for r in ranked) == [(i + 1, i) for i in range(1000)]
    assert [r["v"] for r in slice_rows(df, ["v"], 10, 250).orderBy("position").collect()] == list(range(250, 260))


def test_top_k_text_order_differs_from_numeric(spark):
    votes = spark.createDataFrame([("t1", "1000"), ("t2", "90"), ("t3", "200"), ("t4", "10")], "t string, v string")
    as_text = [r["t"] for r in top_k(votes, [F.col("v").desc(), "t"], 2).collect()]
    as_number = [r["t"] for r in top_k(votes, [F.col("v").cast("int").desc(), "t"], 2, "rank").orderBy("rank").collect()]
    assert as_text == ["t2", "t3"] and as_number == ["t1", "t3"]


def test_holdout_blocks_are_equal(spark):
    df = spark.range(10_003).select(F.format_string("k%06d", "id").alias("k"))
    blocks = holdout_blocks(df, "k", 3).groupBy("block").count().collect()
    assert sorted((r["block"], r["count"]) for r in blocks) == [(0, 2500), (1, 2500), (2, 2500), (3, 2500)]


def test_split_hash(spark):
    row = spark.range(1).select(F.conv(F.substring(F.md5(F.lit("42:nm0000001")), 1, 8), 16, 10)
                                .cast("bigint").alias("h")).first()
    assert row["h"] == 3136778291
    got = spark.range(1).select(key_bucket(F.lit("nm0000001"), 42, 4).alias("b")).first()["b"]
    assert got == 3136778291 % 4


def test_cascade_with_a_hot_key(spark):
    # One person holds most credits; the cascade still returns each person once.
    credits = spark.createDataFrame([("t1", "hot")] * 50 + [("t2", "hot"), ("t2", "p2"), ("t3", "p3")],
                                    "tconst string, nconst string")
    persons = spark.createDataFrame([("hot",), ("p2",), ("p3",), ("p4",)], "nconst string")
    seed = spark.createDataFrame([("t1",), ("t2",)], "tconst string")
    kept_credits, kept_persons = cascade_subset(seed, [(credits, "tconst", "nconst"), (persons, "nconst", "nconst")])
    assert kept_credits.count() == 52
    assert sorted(r[0] for r in kept_persons.collect()) == ["hot", "p2"]


def test_enrich_and_assemble(spark):
    from pyspark.sql import types as T

    from marquee.operators.features import assemble_features, enrich_facts
    facts = spark.createDataFrame([("t1", "p1"), ("t2", "p1"), ("t9", "p2")], "tconst string, nconst string")
    titles = spark.createDataFrame([("t1", 2000), ("t2", 2010)], "tconst string, year int")
    enriched = enrich_facts(facts, [(titles, "tconst", "inner")])
    assert sorted(tuple(r) for r in enriched.collect()) == [("t1", "p1", 2000), ("t2", "p1", 2010)]
    counts = enriched.groupBy("nconst").count()
    years = enriched.groupBy("nconst").agg(F.min("year").alias("first"))
    persons = spark.createDataFrame([("p1",), ("p2",)], "nconst string")
    schema = T.StructType([T.StructField("nconst", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("first", T.IntegerType())])
    out = assemble_features(persons, [counts, years], "nconst", schema, {"count": "n"})
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
    assert [tuple(r) for r in out.collect()] == [("p1", 2, 2000)]


def test_text_fingerprint_separates_tuples(spark):
    from marquee.functions.fingerprint import text_fingerprint
    rows = [("a", None), ("a", ""), (None, "a"), ("", "a"), ("1:a", ""), ("", "1:a"), ("a", "b"), ("ab", None),
            ("a", None)]
    df = spark.createDataFrame(rows, "job string, characters string")
    prints = [bytes(r[0]) for r in df.select(text_fingerprint("job", "characters")).collect()]
    assert len(set(prints[:8])) == 8 and prints[0] == prints[8]


def test_output_folders_keep_remote_paths(spark, tmp_path, monkeypatch):
    before = job_dir(spark, "job", "s3a://bucket/film")
    monkeypatch.chdir(tmp_path)
    assert job_dir(spark, "job", "s3a://bucket/film/") == before
    assert job_dir(spark, "job", "film") != before


def test_credits_of_a_repeated_person_key_stay_once(spark, tmp_path):
    # Made-up dumps: one person row twice, one credit without a title, one without a person.
    text = lambda rows, names: spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    tables = {"title_principals": [("t1", "1", "n1"), ("t2", "1", "n1"), ("t1", "2", "n2")],
              "title_basics": [("t1",), ("t1",)], "name_basics": [("n1",), ("n1",)]}
    for name, rows in tables.items():
        columns = [c for c, _ in film.DUMPS[name]]
        keys = {"title_principals": ["tconst", "ordering", "nconst"], "title_basics": ["tconst"],
                "name_basics": ["nconst"]}[name]
        full = [tuple(dict(zip(keys, r)).get(c, "1") for c in columns) for r in rows]
        text(full, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    found = reports.orphan_credits(spark, str(tmp_path)).collect()
    assert sorted((r["tconst"], r["nconst"], r["missing_title"], r["missing_person"]) for r in found) == [
        ("t1", "n2", False, True), ("t2", "n1", True, False)]


def test_orphans_are_found_without_shuffling_all_credits(spark, tmp_path):
    text = lambda name, rows: spark.createDataFrame(rows, ", ".join(f"{c} string" for c, _ in film.DUMPS[name])).write.parquet(
        f"{tmp_path}/{name}.parquet")
    filled = lambda name, key: (key, *["1"] * (len(film.DUMPS[name]) - 1))
    text("title_basics", [filled("title_basics", f"tt{k}") for k in range(5000)])
    text("name_basics", [filled("name_basics", f"nm{k}") for k in range(5000)])
    credits = [(f"tt{k}", "1", f"nm{k}", "actor", None, None) for k in range(5001)]
    text("title_principals", credits + [credits[-1], ("tt1", "2", "nm9999", "actor", None, None)])
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        found = reports.orphan_credits(spark, str(tmp_path))
        assert sorted(tuple(r) for r in found.collect()) == [
            ("tt1", "2", "nm9999", "actor", False, True), ("tt5000", "1", "nm5000", "actor", True, True)]
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
