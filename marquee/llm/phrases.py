"""Phrases whose words keep company more than chance would have it, from fingerprints of all word n-grams.

Texts are hashed by Rabin-Karp: prefix sums of a polynomial over the bytes of
many texts at once give the fingerprint of any stretch of words by one
subtraction.  Spark adds up counts by fingerprint, each with a pointer to one
place where the n-gram stands, and only frequent n-grams are ever read back as
text.  An n-gram is counted only where both shorter ones inside it are
frequent, since it can't be more frequent than they are.

A second, independent fingerprint goes along with each count.  Where the two
disagree, different n-grams have met in one count, and those are counted again
by their text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.words import mix

NO_LANG = "und"
_AT_ONCE = 1 << 20
_BASES = 0x5851F42D4C957F2D, 0x2545F4914F6CDD1D
_FEWEST_BITS, _MOST_BITS = 1 << 16, 1 << 28
_SPACE, _BREAK = 32, 10
#: A-Z in lower case, tabs as spaces, and every mark that ends a piece as a line break.
_PLAIN = bytes(_BREAK if c in b".,;:!?\n\x0b\x0c\r" else _SPACE if c == 9 else c for c in bytes(range(256)).lower())
_BETWEEN = re.compile(rb"[ \n]")


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, modulo 2 to the 64."""
    def powers(x: int) -> np.ndarray:
        out = np.full(size, x, np.uint64)
        out[0] = 1
        return np.cumprod(out)
    return powers(base), powers(pow(base, -1, 1 << 64))


_BYTE_VALUES = [mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base)) for base in _BASES]


def _stretch_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, which: int) -> np.ndarray:
    """Polynomial hash of ``data[start:end]`` for many stretches at once."""
    size = _AT_ONCE
    while size < len(data):
        size *= 2
    up, down = _powers(_BASES[which], size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[which][data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


class Words:
    """Places of the words of several texts in one array of normalised bytes."""

    def __init__(self, texts: list[bytes], owners: np.ndarray):
        raw = np.frombuffer(b"\n".join(texts), np.uint8)
        gap = (raw == _SPACE) | (raw == _BREAK)
        after_gap = np.concatenate([[True], gap[:-1]]) if len(raw) else gap
        start = np.flatnonzero(~gap & after_gap)
        end = np.flatnonzero(gap & ~after_gap) if len(raw) else start
        if len(end) < len(start):
            end = np.append(end, len(raw))
        # One space stays between two words, so that an n-gram's hash doesn't depend on the spaces in the text.
        kept = ~gap
        kept[end[end < len(raw)]] = True
        place = np.cumsum(kept) - kept
        self.data = np.where(gap, np.uint8(_SPACE), raw)[kept]
        self.start = place[start]
        self.end = self.start + (end - start)
        breaks = np.cumsum(raw == _BREAK)
        self.piece = breaks[start]
        first = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
        text = np.searchsorted(first, start, "right") - 1
        self.owner, self.place = owners[text], start - first[text]

    def grams(self, n: int) -> np.ndarray:
        """Number of the first word of every run of ``n`` words within a piece."""
        m = len(self.start) - n + 1
        return np.flatnonzero(self.piece[:m] == self.piece[n - 1:n - 1 + m]) if m > 0 else np.empty(0, np.int64)

    def hashes(self, first: np.ndarray, n: int, which: int) -> np.ndarray:
        return _stretch_hashes(self.data, self.start[first], self.end[first + n - 1], which)


def _cut(text: bytes, n: int) -> Iterator[tuple[int, bytes, int]]:
    """Parts of a long text as (offset, bytes, own length); a part also holds the ``n`` - 1 words after its own."""
    start = 0
    while start < len(text):
        gap = _BETWEEN.search(text, min(len(text), start + _AT_ONCE))
        end = stop = gap.start() if gap else len(text)
        for _ in range(n - 1):
            while stop < len(text) and text[stop] in b" \n":
                stop += 1
            gap = _BETWEEN.search(text, stop)
            stop = gap.start() if gap else len(text)
        yield start, text[start:stop], end - start
        start = end


def _portions(batch: pd.DataFrame, n: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Words of about a megabyte of texts at a time, with each text's row number, offset and own length."""
    texts, owners, size = [], [], 0

    def portion():
        about = np.asarray(owners, np.int64).reshape(-1, 3)
        return Words(texts, np.arange(len(texts))), about

    for row, text in enumerate(batch["text"]):
        for offset, part, own in _cut((text or b"").translate(_PLAIN), n):
            texts.append(part)
            owners.append((row, offset, own))
            size += len(part)
            if size >= _AT_ONCE:
                yield portion()
                texts, owners, size = [], [], 0
    if texts:
        yield portion()


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(64 * len(bits) - 1)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _occurrences(batch: pd.DataFrame, n: int, shorter: np.ndarray | None, width: int):
    """Per portion: words, first words of the n-grams that may be frequent, their keys, rows and places in the text."""
    seeds = {lang: np.uint64(xxhash.xxh3_64_intdigest(lang.encode())) for lang in set(batch["lang"])}
    seed = np.array([seeds[lang] for lang in batch["lang"]], np.uint64)
    unused = np.uint64(64 - width)

    def keys(words: Words, first: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
        return mix(words.hashes(first, size, 0) + seed[rows]) >> unused

    for words, about in _portions(batch, n):
        first = words.grams(n)
        if shorter is not None and len(first):
            parts = words.grams(n - 1)
            frequent = np.zeros(len(words.start) + 1, bool)
            frequent[parts] = _in_filter(shorter, keys(words, parts, about[words.owner[parts], 0], n - 1))
            first = first[frequent[first] & frequent[first + 1]]
        owner = about[words.owner[first]]
        own = words.place[first] < owner[:, 2]
        first, owner = first[own], owner[own]
        yield words, first, keys(words, first, owner[:, 0], n), owner[:, 0], owner[:, 1] + words.place[first]


def _count(n: int, shorter: np.ndarray | None, width: int):
    """Counts by key with a pointer to the first place; single words come with their total per language."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["row_key"].to_numpy()
            lang, langs = pd.factorize(batch["lang"])
            totals = np.zeros(len(langs), np.int64)
            for words, first, keys, rows, places in _occurrences(batch, n, shorter, width):
                if len(keys):
                    order = np.argsort(keys)
                    keys, checks = keys[order], words.hashes(first, n, 1)[order].view(np.int64)
                    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                    at = order[new]
                    yield pd.DataFrame({
                        "lang": None, "gram": keys[new].view(np.int64), "n": np.diff(np.append(new, len(keys))),
                        "low": np.minimum.reduceat(checks, new), "high": np.maximum.reduceat(checks, new),
                        "row_key": texts[rows[at]], "place": places[at]})
                if n == 1:
                    totals += np.bincount(lang[rows], minlength=len(langs))
            if n == 1:
                yield pd.DataFrame({"lang": langs, "gram": 0, "n": totals, "low": 0, "high": 0, "row_key": 0, "place": 0})
    return run


def _spelled(text: bytes, place: int, n: int) -> bytes:
    """The ``n`` words of ``text`` from ``place`` on, joined by single spaces."""
    words = []
    for _ in range(n):
        gap = _BETWEEN.search(text, place)
        end = gap.start() if gap else len(text)
        words.append(text[place:end])
        place = end + 1
        while text[place:place + 1] == b" ":
            place += 1
    return b" ".join(words)


def _read_back(width: int):
    """The phrase at each pointer, without those whose fingerprint is another: their text only shares a row's key."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, lang, pointers in zip(batch["text"], batch["lang"], batch["pointers"]):
                plain = (text or b"").translate(_PLAIN)
                rows += [(lang, _spelled(plain, p["place"], p["words"]), p["words"], p["n"], p["gram"]) for p in pointers]
            found = pd.DataFrame(rows, columns=["lang", "phrase", "words", "f", "gram"])
            for n, same in found.groupby("words"):
                again = same[["lang"]].assign(text=same["phrase"])
                for words, first, keys, of, _ in _occurrences(again, n, None, width):
                    right = same.iloc[of[keys.view(np.int64) == same["gram"].to_numpy()[of]]]
                    yield right.assign(phrase=right["phrase"].str.decode("utf-8"))[["lang", "phrase", "words", "f"]]
    return run


def _spell_mixed(n: int, mixed: np.ndarray, shorter: np.ndarray | None, width: int):
    """Every occurrence of the n-grams in the filter ``mixed``, as text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs = batch["lang"].to_numpy()
            for words, first, keys, rows, _ in _occurrences(batch, n, shorter, width):
                hit = np.flatnonzero(_in_filter(mixed, keys))
                data = words.data.tobytes()
                yield pd.DataFrame({"lang": langs[rows[hit]], "gram": keys[hit].view(np.int64), "phrase": [
                    data[words.start[k]:words.end[k + n - 1]].decode() for k in first[hit]]})
    return run


def _bit_filter(grams: DataFrame) -> np.ndarray:
    """Bitmap of the keys' low bits, sized by their number up to 32 megabytes.

    Beyond that size more keys pass that needn't; none is ever missed.
    """
    size, wanted = _FEWEST_BITS, 16 * grams.count()
    while size < min(wanted, _MOST_BITS):
        size *= 2
    slot = F.col("gram").bitwiseAND(F.lit(size - 1))
    words = grams.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(gram & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(size // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, text_col: str = "text",
                     lang_col: str = "lang", id_col: str = "doc_id",
                     key_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """All runs of up to ``longest`` words that occur ``least`` times or more in a language, and the languages' sizes.

    Returns (``lang``, ``phrase``, ``words``, ``f``) and (``lang``, ``n``).
    ``key_bits`` is the width of the fingerprints; results don't depend on it.
    """
    source = docs.select(F.col(text_col).cast("binary").alias("text"),
                         F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANG)).alias("lang"),
                         F.xxhash64(id_col, text_col).alias("row_key"))
    schema = "lang string, gram long, n long, low long, high long, row_key long, place long"
    shorter, sizes, pointed, spelled = None, None, [], []
    for words in range(1, longest + 1):
        counted = stored(source.mapInPandas(_count(words, shorter, key_bits), schema).groupBy("lang", "gram").agg(
            F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
            F.first("row_key").alias("row_key"), F.first("place").alias("place"))
            .where((F.col("n") >= least) | F.col("lang").isNotNull()))
        if words == 1:
            sizes = counted.where("lang is not null").select("lang", "n")
        found = counted.where("lang is null")
        pointed.append(found.where("low = high").select("row_key", "place", F.lit(words).alias("words"), "n", "gram"))
        mixed = found.where("low <> high").select("gram")
        if not mixed.isEmpty():
            again = source.mapInPandas(_spell_mixed(words, _bit_filter(mixed), shorter, key_bits),
                                       "lang string, gram long, phrase string")
            spelled.append(stored(again.join(mixed, "gram", "left_semi").groupBy("lang", "phrase").agg(
                F.lit(words).alias("words"), F.count("*").alias("f")).where(F.col("f") >= least)))
        if found.isEmpty():
            break
        shorter = _bit_filter(found)

    pointers = stored(functools.reduce(DataFrame.unionByName, pointed).groupBy("row_key").agg(
        F.collect_list(F.struct("place", "words", "n", "gram")).alias("pointers")))
    # Repeated rows share a key and give the same phrases.
    phrases = source.join(pointers, "row_key").select("text", "lang", "pointers").mapInPandas(
        _read_back(key_bits), "lang string, phrase string, words int, f long").distinct()
    return stored(functools.reduce(DataFrame.unionByName, [phrases, *spelled])), sizes


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, inside_percent: int = 80, most: int = 2000,
                 text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                 key_bits: int = 64) -> DataFrame:
    """Each language's ``most`` phrases of 2 to ``longest`` words that hold together best.

    A-Z count as lower case.  Texts are cut into pieces at ``. , ; : ! ?`` and
    line breaks, and pieces into words at spaces and tabs; phrases lie within
    pieces and occur ``least`` times or more.  A phrase cut in two after some
    word scores 2,000,000 times its count over the sum of its parts' counts,
    rounded down; its weakest cut counts, the earliest on ties.  A phrase
    inside a longer one that has ``inside_percent`` per cent of its
    occurrences or more is left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l``
    and ``r`` (the counts of its two parts), ``n`` (words of the language) and
    ``score``.  Null languages count as ``und``, null texts as empty, repeated
    rows as often as they occur.  Other columns of ``docs`` are ignored.
    """
    phrases, sizes = frequent_phrases(docs, longest, least, text_col, lang_col, id_col, key_bits)
    counts = phrases.select("lang", "phrase", "f")
    candidates = phrases.where("words > 1").withColumnRenamed("f", "a").withColumn("split", F.split("phrase", " "))
    joined = lambda start, length: F.array_join(F.slice("split", start, length), " ")

    whole = F.explode(F.sequence(F.lit(2), F.col("words") - 1))
    inside = (candidates.where("words > 2").withColumn("length", whole)
              .withColumn("start", F.explode(F.expr("sequence(1, words - length + 1)")))
              .groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    cuts = (candidates.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
            .withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("left", joined(F.lit(1), F.col("k")))
            .withColumn("right", joined(F.col("k") + 1, F.col("words") - F.col("k")))
            .join(counts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(counts.toDF("lang", "right", "r"), ["lang", "right"]))
    exact = F.expr("cast(cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r) as long)")
    scored = cuts.withColumn("score", exact).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
            .join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
