"""Quality, toxicity, benchmark leaks, pseudonyms, main text, quotes and mixing on small made-up rows."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.benchmark_leaks import alignment_score, drop_leaks, leaked_items
from marquee.llm.main_text import extract_main_text, main_text
from marquee.llm.pseudonyms import Permutation, Pseudonyms, luhn_sum, pseudonymise
from marquee.llm.quality_cotraining import score_quality
from marquee.llm.quoted_replies import reply_ordered
from marquee.llm.source_mix import calibrated_sample
from marquee.llm.toxicity_grades import grade_toxicity
from tests.conftest import data_dir


def words(rng: random.Random, count: int) -> str:
    return " ".join(f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(400)}x" for _ in range(count))


def held_out(spark, name: str):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    return docs, labels.where(~part), labels.where(part).select("doc_id", F.col(name).alias("truth"))


def test_quality_on_held_out_labels(spark):
    docs, labels, truth = held_out(spark, "quality")
    rows = score_quality(docs, labels).join(truth, "doc_id").collect()
    assert sum(r["accepted"] == (r["truth"] == 1) for r in rows) >= 0.95 * len(rows)


def test_toxicity_on_held_out_labels(spark):
    docs, labels, truth = held_out(spark, "toxic")
    rows = grade_toxicity(docs, labels).join(truth, "doc_id").collect()
    toxic, clean = ([r for r in rows if r["truth"] == k] for k in (1, 0))
    assert sum(r["toxic"] for r in clean) <= 0.03 * len(clean)
    assert sum(r["toxic"] for r in toxic) >= 0.6 * len(toxic)
    assert min(r["severity"] for r in rows) >= 0 and max(r["severity"] for r in rows) <= 2


def test_scoring_without_labels_and_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, "a"), (None, "", "en", "s", -5, "b"), (1, "x", "en", "s", 1, "c")],
                                 "doc_id long, text string, lang string, source string, n_chars long, accepted string")
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert [r["accepted"] for r in score_quality(docs, none).collect()] == [True] * 3
    assert [r["toxic"] for r in grade_toxicity(docs, none).collect()] == [False] * 3
    some = spark.createDataFrame([(k, k % 2, k % 2) for k in range(40)] + [(None, 1, 1)], none.schema)
    more = docs.unionByName(spark.createDataFrame(
        [(k, "good words here" if k % 2 else "### ###", "en", "s", 9, "d") for k in range(40)], docs.schema))
    more = more.withColumn("label", F.lit("x")).withColumn("quality", F.lit("y")).withColumn("v", F.lit("z"))
    assert score_quality(more, some).count() == grade_toxicity(more, some).count() == 43


def test_leaks_match_aligning_every_document_with_every_item(spark):
    """Made-up items in text with natural word frequencies; a third of the documents hold an edited copy."""
    rng = random.Random(9)
    vocabulary = [words(rng, 1) for _ in range(3000)]
    common = [1 / k for k in range(1, 3001)]
    prose = lambda count: rng.choices(vocabulary, common, k=count)
    items = [prose(rng.randint(12, 60)) for _ in range(40)]
    docs = []
    for k in range(450):
        text = prose(rng.randint(5, 150))
        if k % 3 == 0:
            copy = []
            for word in items[rng.randrange(5) if k % 2 else k % 40]:
                change = rng.random() / rng.choice([0.05, 0.1, 0.2])
                copy += [] if change < 0.3 else [rng.choice(vocabulary)] if change < 0.8 else [word, "new"] if change < 1 else [word]
            text[len(text) // 2:len(text) // 2] = copy
        docs.append(text)
    wanted = set()
    numbers = {w: i for i, w in enumerate({*vocabulary, "new"})}
    coded = [np.array([numbers[w] for w in text]) for text in docs]
    for i, item in enumerate(items):
        item = np.array([numbers[w] for w in item])
        wanted |= {(d, i) for d, text in enumerate(coded) if alignment_score(item, text) >= 0.5 * len(item)}
    frame = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in leaked_items(frame, bench).collect()}
    assert found <= wanted and len(wanted) > 100 and len(found) >= 0.95 * len(wanted)


def test_leaks_whole_edited_and_none(spark):
    rng = random.Random(2)
    items = [(k, words(rng, 30)) for k in range(20)] + [(50, None), (51, ""), (52, "one two")]
    edited = items[1][1].split()
    for place in (4, 11, 17, 25):
        edited[place] = "changed"
    docs = [(k, words(rng, 200)) for k in range(60)]
    docs += [(100, f"{docs[0][1]} {items[0][1].upper()}!! {docs[1][1]}"), (101, " ".join(edited)), (102, None), (103, "")]
    docs += [(200 + k, f"{words(rng, 20)} {items[3][1]}") for k in range(40)] + [(101, " ".join(edited))]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in leaked_items(frame, bench).collect()}
    assert set(found) == {(100, 0), (101, 1), *((200 + k, 3) for k in range(40))}
    assert found[100, 0] == 1.0 and found[101, 1] == pytest.approx((26 - 4) / 30)
    kept = drop_leaks(frame, bench)
    assert kept.columns == frame.columns and kept.count() == 62
    assert leaked_items(frame, bench.limit(0)).count() == 0


@pytest.mark.parametrize("places", [(4, 11, 20, 28), (3, 10, 17, 24, 27, 28, 29), (2, 6, 10, 14, 18, 22, 26)])
def test_leaks_with_edits_all_over_the_item(spark, places):
    rng = random.Random(5)
    item = words(rng, 30)
    edited = [f"changed{k}" if k in places else word for k, word in enumerate(item.split())]
    docs = spark.createDataFrame([(1, f"{words(rng, 50)} {' '.join(edited)} {words(rng, 50)}"), (2, words(rng, 90)),
                                  (3, f"{words(rng, 50)} {' '.join(item.split()[:5])}"),
                                  (4, f"{' '.join(item.split()[10:])} {words(rng, 50)}")], "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert set(score) == {1, 4} and score[1] >= 0.5 and score[4] == pytest.approx(20 / 30)


#: Made up for the test; none of these belongs to anyone.
PRIVATE = ("Write a.b7@mail9.example.com from 97.51.17.173, card 4111 1111 1111 1111, born 1984-02-29, "
           "GB82 WEST 1234 5698 7654 32, +1 (017) 555-7713, key 0cf1bbc67ab39b2ddebadc809bed189ed8c6ac4d.")


def test_pseudonyms_keep_format_links_and_checks(spark):
    change = Pseudonyms(b"key")
    new, found = change(PRIVATE)
    shape = lambda text: re.sub(r"\d+", "9", text)
    assert found == 7 and len(set(PRIVATE.split()) & set(new.split())) == 5
    assert luhn_sum(re.sub(r"\D", "", re.search(r"card ([\d ]+)", new)[1])) % 10 == 0
    assert change("x " + PRIVATE)[0] == "x " + new and Pseudonyms(b"other")(PRIVATE)[0] != new
    plain = "Version 3.2.1 of 2024, part 999.1.1.1 on 2024-13-40, CC BY 4.0"
    assert change(plain) == (plain, 0) and shape(new).count("9") > 5
    permute = Permutation(b"key", "x")
    assert sorted(permute.number(i, 1000) for i in range(1000)) == list(range(1000))
    assert len({permute.text(f"{i:03d}") for i in range(1000)}) == 1000
    docs = spark.createDataFrame([(1, PRIVATE, 5), (2, None, 5), (3, "", 5)], "found long, text string, doc_id long")
    rows = pseudonymise(docs, "key").collect()
    assert [tuple(r) for r in rows] == [(1, new, 5), (2, None, 5), (3, "", 5)]


def test_only_valid_card_numbers_are_replaced_alike_everywhere():
    # Made-up numbers: a common example card, a timestamp, a book number and digits without a right check digit.
    change = Pseudonyms(b"key")
    alone, found = change("4111 1111 1111 1111")
    assert found == 1 and alone[0] == "4" and luhn_sum(alone.replace(" ", "")) % 10 == 0 and "1111 1111" not in alone
    plain = alone.replace(" ", "")
    for text in ("card {} 12 people", "{} 2024", "12 {}", "{}-3", "({})", "no. 7 {} {}"):
        assert change(text.replace("{}", "4111 1111 1111 1111"))[0] == text.replace("{}", alone)
        assert change(text.replace("{}", "4111111111111111"))[0] == text.replace("{}", plain)
    for text in ("at 1700000000000 ms", "978-3-16-148410-0", "4111 1111 1111 1112", "9807915762804490", "1" * 500):
        assert change(text) == (text, 0)
    assert len({change(f"411111111111{k:04d}")[0] for k in range(2000)}) == 2000


def test_dates_before_times():
    # Made-up birthday.
    change = Pseudonyms(b"key")
    day = change("1990-05-06")[0]
    assert day != "1990-05-06" and change("born 1990-05-06T10:00:00Z.") == (f"born {day}T10:00:00Z.", 1)


def test_ibans_before_other_words():
    # Made-up account and card numbers in the usual example formats.
    change = Pseudonyms(b"key")
    alone = change("AT61 1904 3002 3457 3201")[0]
    assert change("AT61 1904 3002 3457 3201 BIC of the bank") == (f"{alone} BIC of the bank", 1)
    assert change("BE68 5390 0754 7034 EUR 20")[0].endswith(" EUR 20") and change("BE68 5390 0754 7034 EUR 20")[1] == 1
    text, found = change("AT61 1904 3002 3457 3201 4111 1111 1111 1111")
    assert found == 2 and text.startswith(alone + " ") and "4111 1111" not in text
    text, found = change("AB12 4111 1111 1111 1111")
    assert found == 1 and text.startswith("AB12 ") and "4111 1111" not in text


def test_main_text_beside_the_largest_container():
    long = "".join(f"<p>{'words of the long text ' * 12}</p>" for _ in range(12))
    lines = main_text(f"<body><h1>Title</h1><div>{long}</div><div><h2>Last</h2><p>{'a closing remark ' * 5}</p></div></body>")
    assert lines.startswith("Title\nwords") and "\nLast\na closing remark" in lines


def test_main_text_inside_a_form():
    text = "words of the text " * 20
    controls = "<label>Your name</label><input name=n><select><option>One</option></select><button>Send</button>"
    for tag in ("article", "div"):
        page = f'<body><form id="form1" action="./">{controls}<{tag}><h1>T</h1><p>{text}</p></{tag}></form></body>'
        assert main_text(page) == f"T\n{text.strip()}"
    assert main_text(f"<article><p>{text}</p><form>{controls}<p>Write to us</p></form></article>") == text.strip()


def test_main_text_keeps_sections_named_by_their_topic():
    text = "words of the text " * 20
    page = (f'<body><div class="site-header"><h1>Our site</h1></div><article><div class="entry-header"><h1>Headline</h1>'
            f'<p>By someone</p></div><p>{text}</p><h2 id="related-work">Related work</h2><p>{text}</p>'
            f'<h2 id="search-methods" class="promo">Methods</h2><section id="search-algorithms"><p>Search {text}</p></section>'
            '<section id="comments"><p>Nice article!</p></section><div id="ad-slot-3">Buy</div>'
            '<div class="box social">Share this</div></article><div id="sidebar-left">More</div></body>')
    plain = text.strip()
    assert main_text(page).split("\n") == ["Headline", plain, "Related work", plain, "Methods", f"Search {plain}"]


def test_main_text_of_very_deep_and_very_long_pages():
    """Time grows with the page, not with its depth times its length."""
    start = time.perf_counter()
    depth = 16_000
    assert main_text("<div><p>some words of text</p>" * depth).count("\n") == depth - 1
    assert main_text("<b>" * depth + "words" + "</i></section>" * depth) == "words"
    assert len(main_text(f"<article><p>{'word ' * 1_000_000}</p></article>")) == 4_999_999
    assert time.perf_counter() - start < 10


def test_main_text(spark):
    page = ('<html><head><title>No</title><script>if (a<b) "</p>"</script></head><body class="menu"><nav><a>Home</a></nav>'
            '<div class="ad">Buy</div><article><header><h1>A &amp; B</h1><p>By someone</p></header><p>Sh.</p>'
            '<p>Long <b>te</b>xt \n with&nbsp;words that go on for quite a while here.<br><p>more'
            '<ul><li>one<li>two</ul><div class="comments"><p>Great article, thank you so much for writing it!</p></div>'
            '</article><footer>&copy; us</footer></body></html>')
    expected = "A & B\nSh.\nLong text with words that go on for quite a while here.\nmore\none\ntwo"
    assert main_text(page) == expected
    plain = ('<div id=top><a>x</a> <a>y</a></div><div><h2>T</h2><p>Short.</p><p>' + "words of the text " * 20 + "</p></div>")
    assert main_text(plain).split("\n")[:2] == ["T", "Short."]
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "u", ""), (4, "u", "<p"), (5, "u", "just text")],
                                 "page_id long, url string, html string")
    assert [(r["text"], r["n_chars"]) for r in extract_main_text(rows).collect()] == [
        (expected, len(expected)), ("", 0), ("", 0), ("", 0), ("just text", 9)]


def test_quoted_replies(spark):
    # Made-up thread: turn 2 answers 0, turn 3 answers 2 and quotes both, turn 4 quotes nothing known.
    turns = [(1, 0, "a", "First question\nwith two lines"), (1, 1, "b", "Something else"),
             (1, 2, "b", "On Monday a wrote:\n> first  QUESTION\n> with two lines\nAn answer"),
             (1, 3, "a", ">> First question\n> An answer\nThanks"), (1, 4, "c", "> unknown\nHello"), (1, 4, "c", "> unknown\nHello"),
             (2, 1, "a", "> First question\nOther talk"), (None, 1, "a", "lost"), (3, None, None, None)]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, thread string")
    found = {(r["conv_id"], r["turn"]): (r["thread"], r["depth"], r["reply_to"], r["text"])
             for r in reply_ordered(frame).collect()}
    assert found == {(1, 0): (0, 0, None, "First question\nwith two lines"), (1, 1): (1, 0, None, "Something else"),
                     (1, 2): (0, 1, 0, "An answer"), (1, 3): (0, 2, 2, "Thanks"), (1, 4): (4, 0, None, "Hello"),
                     (2, 1): (1, 0, None, "Other talk"), (None, 1): (1, 0, None, "lost"), (3, None): (None, 0, None, "")}


def test_mix_keeps_unnamed_values(spark):
    rows = [(k, "w " * 5, ("en", "de", "en", None, "it")[k % 5]) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = calibrated_sample(docs, {"lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}})
    share = {r["lang"]: r["t"] / 10000 for r in mixed.groupBy("lang").agg(F.sum("n_tokens").alias("t")).collect()}
    taken = {r["lang"]: r["t"] for r in mixed.groupBy("lang").agg(
        F.sum(F.col("n_tokens") * F.col("probability") * F.col("weight")).alias("t")).collect()}
    whole = sum(taken.values())
    assert taken[None] / whole == pytest.approx(share[None]) and taken["it"] / whole == pytest.approx(share["it"])
    assert taken["en"] / taken["de"] == pytest.approx(2.5)


def test_mix_meets_all_targets(spark):
    rows = [(k, "w " * (1 + k % 9), "big" if k % 3 else f"s{k % 5}", ("en", "de", None)[k % 7 % 3], "x") for k in range(6000)]
    docs = spark.createDataFrame(rows + [(None, None, None, None, "x"), (1, "", "new", "en", "x")],
                                 "doc_id long, text string, source string, lang string, weight string")
    mixed = calibrated_sample(docs, {"source": 0.5, "lang": {"en": 0.3, "de": 0.5}}, keep_share=0.4)
    assert mixed.count() == 6002
    share = {r["lang"]: r["t"] for r in mixed.groupBy("lang").agg(
        F.sum(F.col("n_tokens") * F.col("probability") * F.col("weight")).alias("t")).collect()}
    total = sum(share.values())
    assert share["en"] / total == pytest.approx(0.3, abs=2e-3) and share["de"] / total == pytest.approx(0.5, abs=2e-3)
    taken, all_tokens = mixed.agg(F.sum(F.when(F.col("sampled"), F.col("n_tokens"))), F.sum("n_tokens")).first()
    assert 0.3 < taken / all_tokens < 0.45
    assert calibrated_sample(docs.limit(0), {"source": 0.5}).count() == 0


def test_mix_matches_fitting_by_hand(spark):
    """Made-up documents of one word each; the raked weights are those of plain proportional fitting."""
    rng = random.Random(6)
    rows = [(k, "word", rng.choice("aabbbc"), rng.choice("xxxy")) for k in range(600)]
    table = np.zeros((3, 2))
    for _, _, a, b in rows:
        table["abc".index(a), "xy".index(b)] += 1
    weight = table.copy()
    for _ in range(200):
        weight *= (600 * np.array([0.2, 0.3, 0.5]) / weight.sum(axis=1))[:, None]
        weight *= 600 * np.array([0.5, 0.5]) / weight.sum(axis=0)
    docs = spark.createDataFrame(rows, "doc_id long, text string, one string, two string")
    sample = calibrated_sample(docs, {"one": {"a": 0.2, "b": 0.3, "c": 0.5}, "two": {"x": 0.5, "y": 0.5}}).collect()
    chance = weight / table
    asked = {(r["one"], r["two"]): r["probability"] * r["weight"] for r in sample}
    rates = [asked[a, b] / chance[i, j] for i, a in enumerate("abc") for j, b in enumerate("xy")]
    assert len(sample) == 600 and max(rates) <= 1.01 * min(rates)
