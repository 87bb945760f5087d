"""Removal of every byte that belongs to a long string found more than once in a collection of texts.

A string of ``length`` bytes is judged by its anchor: the short gram with the
smallest hash inside it, the leftmost on ties.  The anchor depends on the
string alone, so equal strings have equal anchors at equal offsets.  Strings
that start next to each other mostly share one anchor, and such a run is one
record:

1. Runs whose anchor is unique in the collection hold no repeated string.
2. Runs that agree on anchor and on all bytes they span are repeated whole.
3. The remaining runs lie at the edges of repeated passages.  Each is cut into
   a few parts by where the anchor stands in the string.  All strings of a part
   hold the same stretch of bytes, its core, so a part whose core is found in
   no other run holds no repeated string.
4. Only the strings of the parts left are hashed and counted one by one.

Every step is a count by hash with partial aggregation, so a passage found in
a third of all documents is as cheap as a rare one, and no two documents are
ever paired up.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.words import mix

_SEGMENT = 1 << 19
_RESULT = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
_PARTS = 4
_CORES = [f"core{i}" for i in range(_PARTS)]
_BASE = 0x5851F42D4C957F2D
_PLACE_BITS = np.uint64(24)
_PLACE = np.uint64((1 << 24) - 1)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's base and of its inverse, modulo 2 to the 64."""
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Rolling:
    """Hash of any stretch of a segment in constant time."""

    def __init__(self, segment: np.ndarray, capacity: int):
        self.up, self.down = _powers(capacity)
        self.sums = np.zeros(len(segment) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[segment] * self.up[:len(segment)], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        down = self.down[start]
        return (self.sums[end] - self.sums[start]) * down


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima of fixed blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def _gram(length: int) -> int:
    return max(1, length // 3)


def _part_width(length: int) -> int:
    """Number of places of the anchor in the string that one part of a run takes in."""
    return -(-(length - _gram(length) + 1) // _PARTS)


def _core_hashes(roll: _Rolling, first: np.ndarray, last: np.ndarray, anchor: np.ndarray,
                 length: int) -> list[np.ndarray]:
    """Per part, the hash of the bytes that all its strings hold, for every run; 0 where a run has no such string."""
    width, found = _part_width(length), []
    for low in range(0, _PARTS * width, width):
        high = min(low + width - 1, length - _gram(length))
        present = (anchor - last <= high) & (anchor - first >= low)
        core = mix(roll(np.where(present, anchor - low, 0), np.where(present, anchor - high + length, 0)))
        found.append(np.where(present, (core >> np.uint64(32)).astype(np.uint32) | np.uint32(1), 0)
                     .astype(np.uint32).view(np.int32))
    return found


def anchor_runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Each run of strings that share an anchor.

    First and last start, place of the anchor after the first start, anchor
    hash, content hash and the core hash of each part.
    """
    gram = _gram(length)
    data = np.frombuffer(text, np.uint8)
    parts = []
    for low in range(0, len(data) - length + 1, _SEGMENT):
        segment = data[low:low + _SEGMENT + length - 1]
        roll = _Rolling(segment, _SEGMENT + length)
        grams = len(segment) - gram + 1
        keys = mix(roll(slice(0, grams), slice(gram, gram + grams)))
        place = _sliding_minimum((keys & ~_PLACE) | np.arange(grams, dtype=np.uint64), length - gram + 1) & _PLACE
        cut = np.flatnonzero(np.diff(place)) + 1
        first = np.concatenate([[0], cut])
        last = np.concatenate([cut - 1, [len(place) - 1]])
        anchor = place[first].astype(np.int64)
        shape = ((anchor - first).astype(np.uint64) << np.uint64(32)) | (last - first).astype(np.uint64)
        content = mix(roll(first, last + length) ^ mix(shape))
        parts.append((first + low, last + low, (anchor - first).astype(np.int32), keys[anchor].view(np.int64),
                      content.view(np.int64), *_core_hashes(roll, first, last, anchor, length)))
    if not parts:
        return tuple(np.empty(0, np.int64) for _ in range(5 + _PARTS))
    return tuple(np.concatenate(x) for x in zip(*parts))


def string_hashes(text: bytes, first: int, last: int, length: int) -> np.ndarray:
    """Hash of each string of ``length`` bytes that starts from ``first`` to ``last``."""
    segment = np.frombuffer(text, np.uint8)[first:last + length]
    n = last - first + 1
    return mix(_Rolling(segment, _SEGMENT + length)(slice(0, n), slice(length, length + n))).view(np.int64)


def remove_strings(text: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[bytes, int]:
    """``text`` without the strings that start in the given ranges, and the number of stretches removed."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    stretches = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if len(gone) else 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), stretches


def _pack(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (first << 32) | last


def _unpack(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> 32, spans & 0xFFFFFFFF


def _scan(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row_key, text in zip(batch["row_key"], batch["text"]):
                first, last, *others = anchor_runs(text or b"", length)
                if len(first):
                    rows.append((row_key, _pack(first, last), *others))
            yield pd.DataFrame(rows, columns=["row_key", "span", "place", "anchor", "content", *_CORES])
    return run


def _count_strings(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_key, text, spans, single in zip(*(batch[c] for c in ("row_key", "text", "spans", "single"))):
                first, last = _unpack(np.asarray(spans, np.int64))
                found = [string_hashes(text, a, b, length) for a, b in zip(first, last)]
                sizes = last - first + 1
                yield pd.DataFrame({
                    "string": np.concatenate(found), "row_key": row_key,
                    "start": np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)]),
                    "single": np.repeat(np.asarray(single, bool), sizes)})
    return run


def _remove(length: int, with_text: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                text = text or b""
                kept, stretches = text, 0
                if spans is not None:
                    kept, stretches = remove_strings(text, *_unpack(np.asarray(spans, np.int64)), length)
                rows.append((doc_id, len(text), len(text) - len(kept), stretches, hashlib.sha256(kept).hexdigest(),
                             *([kept.decode(errors="ignore")] if with_text else [])))
            yield pd.DataFrame(rows, columns=_RESULT + ["text"] * with_text)
    return run


def _shared_parts(kinds: DataFrame, length: int) -> DataFrame:
    """Spans of the parts of runs whose core another run with the same anchor holds too."""
    parts = kinds.select("anchor", (F.col("n") == 1).alias("single"), "first.row_key", "first.span", "first.place",
                         F.posexplode(F.array(*(f"first.{c}" for c in _CORES))).alias("part", "core")).where("core <> 0")
    found_twice = stored(parts.groupBy("anchor", "part", "core").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    first, last = F.shiftright("span", 32), F.col("span").bitwiseAND(F.lit(0xFFFFFFFF))
    nearest = first + F.col("place") - F.col("part") * _part_width(length)
    return parts.join(found_twice, ["anchor", "part", "core"], "left_semi").select(
        "row_key", "single", (F.shiftleft(F.greatest(first, nearest - _part_width(length) + 1), 32)
                              + F.least(last, nearest)).alias("span"))


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                            with_text: bool = False) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else in ``docs``.

    Texts are taken as UTF-8 bytes, null as empty.  Strings never cross
    documents, overlaps count, and strings are judged on the input, not on
    what is left.  Repeated rows are separate documents, so their text is
    removed from each of them.  Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and
    ``kept_sha256`` (of the remaining bytes), and with ``with_text`` also
    ``text``, what remains, without characters that lost some of their bytes.
    Other columns of ``docs`` are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    source = source.withColumn("row_key", F.xxhash64("doc_id", "text"))
    scanned = stored(source.mapInPandas(_scan(length), (
        "row_key long, span array<long>, place array<int>, anchor array<long>, content array<long>"
        + "".join(f", {c} array<int>" for c in _CORES))))
    runs = scanned.select("row_key", F.inline(F.arrays_zip("span", "place", "anchor", "content", *_CORES)))

    # Counts are stored before they are joined: a join that reads plain shuffles can be split where one key is frequent.
    shared = stored(runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"),
                                               F.max("content").alias("high"))
                    .where("n > 1").select("anchor", (F.col("low") == F.col("high")).alias("alike")))
    shared_runs = stored(runs.join(shared, "anchor"))
    # Runs alike in content count once; the first of each kind stands for all of them.
    kinds = stored(shared_runs.where("not alike").groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "span", "place", *_CORES)).alias("first")))
    repeated = shared_runs.join(kinds.where("n = 1").select("anchor", "content"), ["anchor", "content"], "left_anti")

    edges = _shared_parts(kinds, length).groupBy("row_key").agg(
        F.collect_list(F.struct("span", "single")).alias("edge"))
    strings = stored(source.join(edges, "row_key")
                     .select("row_key", "text", F.col("edge.span").alias("spans"), F.col("edge.single").alias("single"))
                     .mapInPandas(_count_strings(length), "string long, row_key long, start long, single boolean"))
    seen_again = stored(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"))
    starts = strings.where("single").join(seen_again, "string", "left_semi").select(
        "row_key", (F.shiftleft("start", 32) + F.col("start")).alias("span"))

    spans = repeated.select("row_key", "span").unionByName(starts).groupBy("row_key").agg(
        F.collect_set("span").alias("spans"))
    kinds_of_result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return source.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInPandas(
        _remove(length, with_text), kinds_of_result + ", text string" * with_text)
