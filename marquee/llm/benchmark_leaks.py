"""Benchmark items that leaked into documents, whole, in part or with edits.

Seeds are an item's rarest word n-grams among those that documents hold at all:
a few from every stretch of the item, none overlapping another, so that one
edit spoils one seed at most.  A document that holds two seeds about as far
apart as the item does is a candidate, and a Smith-Waterman alignment of words
around them scores how much of the item it holds.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.words import ngram_hashes, word_hashes

_FILTER_BITS = 1 << 24
#: Words to a stretch of an item, and seeds taken from each.
_STRETCH, _SEEDS = 12, 4
_WORD = re.compile(r"[^\W_]+")


def plain_words(text: str | None) -> list[str]:
    """Words without case, punctuation and symbols."""
    return _WORD.findall((text or "").casefold())


def _grams(text: str | None, n: int) -> np.ndarray:
    return ngram_hashes(word_hashes([w.encode() for w in plain_words(text)]), n).view(np.int64)


def _gram_rows(n: int, wanted: np.ndarray | None = None):
    """Rows (key, place, gram) of every n-gram, or of those that the bit filter ``wanted`` may hold."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, places, grams = [], [], []
            for key, text in zip(batch["key"], batch["text"]):
                found = _grams(text, n)
                place = np.arange(len(found))
                if wanted is not None:
                    slot = found & (_FILTER_BITS - 1)
                    place = np.flatnonzero((wanted[slot >> 6] >> (slot & 63)) & 1)
                keys.append(np.full(len(place), key, np.int64))
                places.append(place)
                grams.append(found[place])
            if keys:
                yield pd.DataFrame({"key": np.concatenate(keys), "place": np.concatenate(places),
                                    "gram": np.concatenate(grams)})
    return run


def _rarest(held: pd.DataFrame, n: int) -> pd.DataFrame:
    """Up to ``_SEEDS`` of the rarest n-grams of each stretch of one item that don't overlap."""
    taken: list[int] = []
    room = dict.fromkeys(held["place"] // _STRETCH, _SEEDS)
    order = np.lexsort((held["place"], held["found"]))
    rows = [k for k in order if _take(int(held["place"].iloc[k]), n, taken, room)]
    return held.iloc[rows][["key", "place", "gram"]].assign(seeds=len(rows))


def _take(place: int, n: int, taken: list[int], room: dict[int, int]) -> bool:
    k = bisect.bisect(taken, place)
    free = room[place // _STRETCH] > 0 and all(abs(place - other) >= n for other in taken[max(0, k - 1):k + 1])
    if free:
        taken.insert(k, place)
        room[place // _STRETCH] -= 1
    return free


def _bit_filter(grams: DataFrame) -> np.ndarray:
    """A fixed two-megabyte bitmap of the n-grams' low bits, whatever their number."""
    slot = F.col("gram").bitwiseAND(_FILTER_BITS - 1)
    words = grams.select((slot / 64).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast((gram & {_FILTER_BITS - 1}) % 64 as int))")
                         .alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).collect()
    out = np.zeros(_FILTER_BITS // 64, np.int64)
    for row in words:
        out[row["word"]] = row["bits"]
    return out


def alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """Best local alignment of two word sequences: 1 for a match, -1 for a change, a missing or an added word."""
    step = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        above = np.zeros_like(row)
        above[1:] = np.maximum(row[:-1] + np.where(passage == word, 1, -1), row[1:] - 1)
        # Words added in the passage cost one each, so a running maximum carries the best start along.
        row = np.maximum(np.maximum.accumulate(np.maximum(above, 0) + step) - step, 0)
        best = max(best, int(row.max()))
    return best


def item_share(item: np.ndarray, document: np.ndarray, shifts: np.ndarray, least: float = 0.0) -> float:
    """Largest share of ``item`` aligned near any of ``shifts``, the places where the item would start.

    Shares below ``least`` may be returned as 0.
    """
    # Where a document starts in the middle of an item, the shift is negative.
    best, slack, done = 0, len(item) // 2 + 2, -len(item)
    for shift in np.sort(shifts):
        if shift <= done:
            continue
        near = shifts[(shifts >= shift) & (shifts <= shift + slack)].max()
        done = near
        passage = document[max(0, shift - slack):near + len(item) + slack]
        # No alignment scores more than the number of the item's words that the passage holds.
        if np.isin(item, passage).sum() / len(item) >= least:
            best = max(best, alignment_score(item, passage))
    return best / max(1, len(item))


def _align(threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, last, words = [], None, None
            for key, text, item_id, item, shifts in zip(*(batch[c] for c in ("key", "text", "item_id", "item", "shifts"))):
                if key != last:
                    last, words = key, word_hashes([w.encode() for w in plain_words(text)])
                share = item_share(word_hashes([w.encode() for w in plain_words(item)]), words, np.asarray(shifts),
                                   threshold)
                if share >= threshold:
                    rows.append((key, item_id, share))
            yield pd.DataFrame(rows, columns=["key", "item_id", "score"])
    return run


def row_key(id_col: str, text_col: str):
    return F.xxhash64(F.col(id_col), F.col(text_col))


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", gram: int = 3,
                 threshold: float = 0.5) -> DataFrame:
    """Documents that hold at least ``threshold`` of an item, by alignment score over item length.

    Returns one row per distinct document row and item: ``key`` (see
    :func:`row_key`), ``doc_id``, ``item_id`` and ``score`` (1.0: the whole
    item word by word).  Case, punctuation and symbols don't count.  Null and
    empty texts match nothing, nor do items with fewer than ``gram`` words.
    Other columns are ignored.
    """
    docs = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item")).where(
        "item_id is not null").withColumn("key", F.xxhash64("item_id", "item")).dropDuplicates(["key"])
    schema = "key long, place long, gram long"
    item_grams = stored(items.select("key", F.col("item").alias("text")).mapInPandas(_gram_rows(gram), schema))
    shared = stored(docs.select("key", "text").mapInPandas(_gram_rows(gram, _bit_filter(item_grams)), schema))

    counts = shared.groupBy("gram").agg(F.count("*").alias("found"))
    seeds = stored(item_grams.join(counts, "gram").groupBy("key").applyInPandas(
        lambda held: _rarest(held, gram), "key long, place long, gram long, seeds int"))
    seeds = seeds.select(F.col("key").alias("item_key"), "gram", "seeds", F.col("place").alias("item_place"))
    near = (shared.join(seeds, "gram")
            .groupBy("key", "item_key").agg(F.max("seeds").alias("seeds"), F.array_sort(F.collect_list(
                F.struct((F.col("place") - F.col("item_place")).alias("shift"), "item_place"))).alias("hits"))
            .join(items.select(F.col("key").alias("item_key"), "item_id", "item"), "item_key"))
    # Items with few seeds may be left with a single one after edits.
    slack = F.size(F.split("item", r"\s+")) / 2 + 2
    together = F.exists(F.sequence(F.lit(1), F.size("hits") - 1), lambda k: (
        F.get("hits", k)["shift"] - F.get("hits", k - 1)["shift"] <= slack)
        & (F.get("hits", k)["item_place"] != F.get("hits", k - 1)["item_place"]))
    near = stored(near.where((F.col("seeds") <= _SEEDS) | (F.size("hits") > 1) & together)
                  .select("key", "item_id", "item", F.array_distinct("hits.shift").alias("shifts")))
    # Texts join last, so each moves at most once however many items it shares n-grams with.
    return (docs.join(near, "key")
            .select("key", "text", "item_id", "item", "shifts")
            .mapInPandas(_align(threshold), f"key long, item_id {dict(items.dtypes)['item_id']}, score double")
            .groupBy("key", "item_id").agg(F.max("score").alias("score"))
            .join(docs.select("key", "doc_id").distinct(), "key"))


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns unchanged."""
    leaked = leaked_items(docs, items, id_col, text_col, **options).select("key").distinct()
    keyed = docs.withColumn("_row_key", row_key(id_col, text_col))
    return keyed.join(leaked.withColumnRenamed("key", "_row_key"), "_row_key", "left_anti").drop("_row_key")
