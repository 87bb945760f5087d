"""Near copies, repeated strings and similar vectors against brute force on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np

from marquee.llm.components import components
from marquee.llm.near_copies import drop_near_copies, near_copy_groups
from marquee.llm.repeated_bytes import remove_repeated_strings
from marquee.llm.similar_vectors import similar_vector_groups


def groups_of(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def made_up_texts(count: int = 150) -> list[tuple[int, str | None]]:
    """Random words, and copies of earlier texts with a few words changed."""
    rng = random.Random(5)
    texts: list[list[str]] = []
    for _ in range(count):
        if texts and rng.random() < 0.6:
            words = list(rng.choice(texts))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(9999)}"
        else:
            words = [f"w{rng.randrange(9999)}" for _ in range(rng.randint(1, 120))]
        texts.append(words)
    rows = [(i * 3, "\t".join(w).upper() if i % 7 == 0 else " ".join(w)) for i, w in enumerate(texts)]
    return rows + [(1000, None), (1001, ""), (1002, " \n "), (1003, "a b"), (1004, "A  b"), (1005, "b a"), rows[0]]


def test_near_copies_match_brute_force(spark):
    rows = made_up_texts()
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups_of(sets, links)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, kept int")
    found = near_copy_groups(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        i = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), expected[i], expected[i] == i)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in sets if expected[i] == i)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same text here"), (None, "same text here"), (4, "same text here")],
                                 "doc_id long, text string")
    assert all(r["kept"] for r in near_copy_groups(docs).collect())
    assert near_copy_groups(docs.limit(0)).count() == 0
    assert remove_repeated_strings(docs.limit(0)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert similar_vector_groups(vectors).count() == 0


def test_repeated_strings_match_brute_force(spark):
    rng, length = random.Random(1), 30
    passages = ["".join(rng.choice("abcé") for _ in range(rng.randint(20, 90))) for _ in range(12)]

    def part():
        return rng.choice([rng.choice(passages), "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 40))),
                           rng.choice(passages)[5:40]])
    docs = [(i, "".join(part() for _ in range(rng.randint(0, 9)))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, "x" * 100), (None, "y" * 90), (503, passages[0] * 3)] * 2
    starts = collections.Counter()
    raw = [(i, (t or "").encode()) for i, t in docs]
    for _, text in raw:
        starts.update(text[k:k + length] for k in range(len(text) - length + 1))
    expected = []
    for i, text in raw:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if starts[text[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((i, len(text), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()),
                         hashlib.sha256(kept).hexdigest()))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = [tuple(r) for r in remove_repeated_strings(frame, length=length).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 40))
    rows = [centres[k % 20] + rng.normal(size=40) * (0.15 if k % 3 else 1.0) for k in range(400)]
    rows += [rows[0], rows[0] * 2, np.zeros(40), np.full(40, np.nan), np.ones(3), np.ones(3) * 2]
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a, b) for a in range(len(rows)) for b in range(a) if a not in (402, 403) and b not in (402, 403)
             and len(rows[a]) == len(rows[b]) and cosine(rows[a], rows[b]) >= 0.95]
    counts = collections.Counter(i for pair in links for i in pair)
    expected = groups_of(range(len(rows)), links)
    data = [(i, [float(x) for x in row], "x") for i, row in enumerate(rows)]
    data += [(900, None, "x"), (901, [1.0, None], "x"), (902, [], "x"), (None, [1.0] * 3, "x")]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, n_links string")
    found = {r["vec_id"]: tuple(r)[1:] for r in similar_vector_groups(frame).collect()}
    assert len(found) == len(data)
    for i in range(len(rows)):
        assert found[i] == (counts[i], expected[i], expected[i] == i)
    assert all(found[i] == (0, i, True) for i in (900, 901, 902))
    assert found[None] == (0, None, True)


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(7, i) for i in range(1000, 1300)] + [(5, 5), (None, 3)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 100 for i in range(100, 181)}, 7: 7, **{i: 7 for i in range(1000, 1300)}}


def test_very_long_texts(spark):
    """Made-up texts of three megabytes: two near copies, one of them with a passage of a short text."""
    rng = random.Random(8)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(400_000)]
    passage = " ".join(f"p{k}" for k in range(150))
    long = " ".join(words)
    docs = spark.createDataFrame([(1, long), (2, f"{long} {passage}"), (3, f"short {passage}")], "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in near_copy_groups(docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 3}
    left = {r["doc_id"]: r for r in remove_repeated_strings(docs, with_text=True).collect()}
    assert [left[k]["text"] for k in (1, 2, 3)] == ["", "", "short"] and left[2]["n_spans"] == 1
