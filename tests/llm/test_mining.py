"""Hard negatives, phrases and web addresses against brute force on small made-up rows."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from marquee.llm.hard_negatives import hard_negatives
from marquee.llm.phrases import collocations
from marquee.llm.url_templates import judge_urls


def hard_negatives_by_hand(rows, every):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (label, anchor) in usable.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (other, v) in usable.items()
                        if i != a and len(v) == len(anchor))
        for p_score, positive, _ in [s for s in scores if s[2] == label][:5]:
            inside = [s for s in scores if s[2] != label and 80 * -p_score <= 100 * -s[0] <= 100 * -p_score][:5]
            found |= {(a, positive, k, i, -p_score, -s) for k, (s, i, _) in enumerate(inside, 1)}
    return found


def test_hard_negatives_match_brute_force(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(70)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.6) for c in centres[i % 4]], rng.randrange(3), "x") for i in range(300)]
    rows += [(i + 300, rows[i][1], rows[i][2], "x") for i in range(40)]
    rows += [(400, None, 1, "x"), (410, [0.0] * 70, 1, "x"), (420, [1.0, None] * 35, 1, "x"), (430, [math.nan] * 70, 1, "x"),
             (440, rows[0][1], None, "x"), (450, [], 1, "x"), (460, [0.5, 0.25], 1, "x"), (461, [0.5, 0.25], 1, "x"),
             (462, [0.5, 0.25], 2, "x"), (None, rows[1][1], 1, "x"), rows[0], rows[10]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives(vectors, anchor_every=10).collect()
    expected = hard_negatives_by_hand(rows, 10)
    assert len(found) == len(expected) > 100
    assert {tuple(r[c] for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
            for r in found} == expected
    assert hard_negatives(vectors.limit(0)).isEmpty()
    assert hard_negatives(vectors.where("vec_id % 10 <> 0"), anchor_every=10).isEmpty()


def test_hard_negatives_keep_large_scores_exact(spark):
    # Made-up components near the largest ones allowed, where single or double precision would round.
    rows = [(0, [4000.25, 1.0], 1), (1, [4000.5, 3.0], 1), (2, [4000.5, 2.99], 2), (3, [4000.5, 3.01], 2), (4, [-4000.0, 1.0], 2)]
    found = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert [(r["negative_id"], r["negative_score"]) for r in found] == [
        (2, 1024064 * 1024128 + 256 * math.floor(256 * 2.99))]
    with pytest.raises(Exception, match="too large"):
        hard_negatives(spark.createDataFrame([(0, [1e300], 1)], "vec_id long, embedding array<double>, label int")).collect()


def collocations_by_hand(rows, least, most):
    counts = collections.defaultdict(collections.Counter)
    for _, text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, found in counts.items():
        total = sum(c for p, c in found.items() if len(p) == 1)
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in phrases.items()):
                continue
            score, k = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


def made_up_prose() -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(25)] + ["É", "É", "naïve", "Ünder", "a b", "漢字"]
    marks = [" "] * 14 + ["  ", "\t", ", ", ".", "\n", " \r\n", "\x0b", "; "]
    rows = []
    for i in range(250):
        text = ""
        for _ in range(rng.randint(0, 60)):
            text += "New York Stock  exchange" if rng.random() < 0.05 else rng.choice(words[:rng.randint(1, 31)])
            text += rng.choice(marks)
        rows.append((i, text, rng.choice(["en", "en", "fr", None])))
    return rows + [(900, None, "en"), (901, "", None), (902, " .\n", "xx"), (903, "one", "yy"), rows[0], rows[1]]


@pytest.mark.parametrize("key_bits", [64, 9])
def test_collocations_match_brute_force(spark, key_bits):
    """With nine-bit fingerprints nearly all phrases collide and are told apart by their text."""
    rows = made_up_prose()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, n int")
    found = collocations(docs, least=8, most=200, key_bits=key_bits).collect()
    expected = collocations_by_hand(rows, 8, 200)
    assert len(found) == len(expected) > 120
    assert {tuple(r) for r in found} == expected
    assert collocations(docs.limit(0)).isEmpty()


def test_phrases_cross_the_parts_of_a_long_text(spark):
    # A made-up text longer than the part handled at once, without any mark that ends a piece.
    text = "aa bbb cccc " * 200_000
    found = collocations(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string")).collect()
    assert {(r["phrase"], r["a"]) for r in found} == {
        ("aa bbb cccc aa", 199_999), ("bbb cccc aa bbb", 199_999), ("cccc aa bbb cccc", 199_999)}
    assert found[0]["n"] == 600_000


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_judge_first_and_the_longest_wins(spark):
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "https://www.example.net/en/1?u=http://x.org/fr/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://m.example.com/de/1#top": ("m.example.com", "/de/1", "example.com/de/", "block"),
        "ftp://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/y": ("a.net", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://É.example.org/a\nb": ("É.example.org", "/a\nb", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = judge_urls(pages, spark.createDataFrame([], "page_id long, bad boolean"), RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [*cases.values()]
    assert judge_urls(pages.limit(0), spark.createDataFrame([], "page_id long, bad boolean"), RULES).isEmpty()


def test_templates_spread_labels_to_pages_with_similar_addresses(spark):
    """Made-up sites: one has a bad section, one is bad throughout, one is good; a fifth of the pages are labelled."""
    urls, bad = [], []
    for i in range(200):
        urls += [f"http://shop.test/promo/offer-{i}", f"http://shop.test/{('news', 'sport')[i % 2]}/{i}/story-{i}.html",
                 f"http://farm.test/{i}x/{i}", f"http://good.test/{i}"]
        bad += [True, i % 40 == 0, True, False]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0]), (None, urls[0])], "page_id long, url string")
    labels = [(i, b) for i, b in enumerate(bad) if i // 4 % 5 == 0] + [(1, None), (None, True), (0, False), (9999, True)]
    found = judge_urls(pages, spark.createDataFrame(labels, "page_id long, bad boolean"), {}).collect()
    assert len(found) == len(urls) + 2
    for row in found:
        wanted = "block" if "/promo/" in row["path"] or row["host"] == "farm.test" else "allow"
        assert row["verdict"] == wanted, row
