"""Near-duplicate documents: MinHash samples, banded candidates, odd sketches, exact confirmation.

Each document becomes a set of word shingles.  A fixed number of MinHash
samples is cut into bands, and documents that agree on a whole band are
candidates.  The same samples are folded into a parity bitmap (an odd
sketch): the population count of the XOR of two bitmaps bounds how many
samples differ, which drops dissimilar candidates before any text is read
again.  What remains is confirmed on the full shingle sets.

Buckets of any size are handled without pairing up their members: identical
sets are merged first, every member is compared with one hub, and only
members still outside their bucket's largest component are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.storage import stored
from marquee.llm.words import mix, shingle_set

BANDS = 20
ROWS = 5
SKETCH_WORDS = 8
_PARITY_WORDS = 16
_SAMPLES = BANDS * ROWS
_CHUNK = 4096

_SIGNATURE = ("doc_id long, n_shingles long, set_low long, set_high long, bands array<long>, sketch array<long>")


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * _SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (seeds[:_SAMPLES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), \
        (seeds[_SAMPLES:] >> np.uint64(32)).astype(np.uint32)


def minhash_samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the fixed 32-bit permutations."""
    multiply, add = _permutations()
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(_SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), _CHUNK):
        part = multiply[:, None] * values[None, start:start + _CHUNK] + add[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands never meet."""
    rows = samples.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for j in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, j])
    return key.view(np.int64)


def _parity(hashes: np.ndarray, size: int) -> np.ndarray:
    """Bitmap of ``size`` 64-bit words in which every hash has flipped one bit."""
    flips = np.bincount((hashes % np.uint64(64 * size)).astype(np.int64), minlength=64 * size) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples: each (position, value) flips one bit."""
    place = mix((np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32)) | samples.astype(np.uint64))
    return _parity(place, SKETCH_WORDS)


def most_differing_bits(similarity: float) -> int:
    """XOR population count that pairs of at least ``similarity`` stay under, but for about one in a million.

    Each differing sample flips at most two bits, and the number of differing
    samples is binomial; five and a half standard deviations are allowed.
    """
    miss = 1 - similarity
    return int(2 * (_SAMPLES * miss + 5.5 * (_SAMPLES * miss * (1 - miss)) ** 0.5)) + 1


def _signatures(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, words)
                if not len(shingles):
                    rows.append((doc_id, 0, 0, 0, None, None))
                    continue
                samples = minhash_samples(shingles)
                digest = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)
                rows.append((doc_id, len(shingles), digest[0], digest[1], band_keys(samples), odd_sketch(samples)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_low", "set_high", "bands", "sketch"])
    return run


def _shingle_sets(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "shingles": [shingle_set(t, words).tobytes() for t in batch["text"]]})
    return run


def _set_parities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size and parity bitmap of each whole shingle set."""
    for batch in batches:
        sets = [np.frombuffer(x, np.uint64) for x in batch["shingles"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "size": [len(x) for x in sets],
                            "parity": [_parity(x, _PARITY_WORDS) for x in sets]})


def _similar(percent: int):
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(out)
    return similar


def _differing_bits(sketch: str, size: int) -> Column:
    """Population count of the XOR of both sides' bitmaps."""
    return reduce(add, (F.bit_count(F.col(f"a_{sketch}")[i].bitwiseXOR(F.col(f"b_{sketch}")[i])) for i in range(size)))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` per cent of their union.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id reachable over links, itself included) and ``kept`` (the
    document is its group's smallest id).  Texts are lower-cased in A-Z and
    split at white space.  Texts with fewer than ``words`` words are one
    shingle; null, empty and blank texts have none and link with nothing.  A
    row without an id is kept and links with nothing.  Other columns of
    ``docs`` are ignored.

    A pair at exactly 85 per cent is missed by all 20 bands of five samples
    about once in 100,000 pairs, at 80 per cent about once in 3,000.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    signed = stored(source.mapInPandas(_signatures(words), _SIGNATURE))
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    same = linkable.groupBy("set_low", "set_high").agg(F.min("doc_id").alias("first_id"))
    distinct = stored(linkable.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                      .select("doc_id", "bands", "sketch").dropDuplicates(["doc_id"]))

    placed = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = placed.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stored(placed.join(hubs.select("bucket", "hub"), "bucket"))
    sketches = distinct.select("doc_id", "sketch")
    compared = members.select("doc_id").distinct()
    sets = stored(source.join(compared, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .mapInPandas(_shingle_sets(words), "doc_id long, shingles binary"))

    limit = most_differing_bits(percent / 100)
    to_hub = (members.where("doc_id <> hub").select(F.col("doc_id").alias("b"), F.col("hub").alias("a")).distinct()
              .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("b_sketch")), "b")
              .join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("a_sketch")), "a")
              .where(_differing_bits("sketch", SKETCH_WORDS) <= limit).select("a", "b"))
    groups = components(_confirm(to_hub, sets, percent))

    # Members outside their hub's component may still be linked with any other member.  The pairs most alike by
    # their sketches come first: what they join needs no further comparison, which leaves few for the full limit.
    for bits in (int(2 * _SAMPLES * (1 - percent / 100)), limit):
        joined = members.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        largest = (joined.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
            F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("parts"), F.sum("n").alias("all"))
            .where("parts > 1 and all > 2").select("bucket", F.col("most.component").alias("largest")))
        open_members = stored(joined.join(stored(largest), "bucket")
                              .withColumn("outside", F.col("component") != F.col("largest")).drop("largest"))
        if open_members.isEmpty():
            break
        found = _confirm(_open_pairs(open_members, sketches, sets, bits, percent), sets, percent)
        groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(found))

    first = same.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "set_low", "set_high", F.coalesce("component", "first_id").alias("component"))
    return (signed.select("doc_id", "n_shingles", "set_low", "set_high").join(first, ["set_low", "set_high"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _open_pairs(members: DataFrame, sketches: DataFrame, sets: DataFrame, bits: int, percent: int) -> DataFrame:
    """Pairs (a, b) of bucket members in different components that may be similar enough.

    At least one of the two is outside the bucket's largest component, so a few
    outsiders don't make thousands of copies meet each other.

    Two parity bitmaps of whole sets differ in at most as many bits as the
    sets have shingles apart, so this bound never loses a link, and for all
    but very long texts it leaves hardly any pair below the similarity.
    """
    known = stored(sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                   .mapInPandas(_set_parities, "doc_id long, size long, parity array<long>").join(sketches, "doc_id"))
    placed = members.join(known, "doc_id")
    side = lambda p: placed.where("doc_id <> hub").select("bucket", F.col("doc_id").alias(p), *(
        F.col(c).alias(f"{p}_{c}") for c in ("component", "outside", "sketch", "size", "parity")))
    return (side("a").where("a_outside").join(side("b"), "bucket")
            .where("a_component <> b_component and (a < b or not b_outside)")
            .where(_differing_bits("sketch", SKETCH_WORDS) <= bits)
            .where((100 + percent) * _differing_bits("parity", _PARITY_WORDS)
                   <= (100 - percent) * (F.col("a_size") + F.col("b_size")))
            .select("a", "b").distinct())


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    return (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set")), "a")
            .where(_similar(percent)("a_set", "b_set")).select("a", "b"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns unchanged; repeated rows stay once."""
    groups = near_copy_groups(docs, id_col, text_col, words, percent)
    dropped = groups.where("not kept").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").dropDuplicates([id_col, text_col])
