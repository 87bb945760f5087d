"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

Vectors are scaled to whole numbers, so scores are exact integers and ties are
real ties.  They are multiplied in a residue number system: each component
matrix is reduced modulo several small primes, the residues are multiplied in
single precision, where every sum stays exact, and Chinese remaindering puts
the signed scores together again.

Anchors meet all rows in blocks.  A block returns only each anchor's best few
rows, so output grows with the anchors and never with the pairs compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

#: The largest primes whose residues, at most half as large, can be summed over 64 products within 24 bits.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
_DIMS_AT_ONCE = 64
_ROW_BLOCK = 16_384
_ANCHOR_BLOCK = 8_192
_ANCHORS_AT_ONCE = 64


def primes_for(bound: int) -> tuple[int, ...]:
    """As many primes as tell all whole numbers from -``bound`` to ``bound`` apart."""
    for k in range(1, len(PRIMES) + 1):
        if math.prod(PRIMES[:k]) > 2 * bound:
            return PRIMES[:k]
    raise ValueError("the vectors' components are too large for exact 64-bit scores; use a smaller scale")


def residues(values: np.ndarray, prime: int) -> np.ndarray:
    """``values`` modulo ``prime``, as the residues nearest to zero."""
    half = prime // 2
    return ((values + half) % prime - half).astype(np.float32)


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of two whole-number matrices, given by their residues for each prime."""
    score, whole = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, prime in zip(left, right, primes):
        remainder = np.zeros(score.shape, np.int64)
        for start in range(0, a.shape[1], _DIMS_AT_ONCE):
            remainder += (a[:, start:start + _DIMS_AT_ONCE] @ b[:, start:start + _DIMS_AT_ONCE].T).astype(np.int64)
        # The next digit of the mixed-radix form, chosen nearest to zero so that the sum comes out signed.
        digit = (remainder - score) % prime * pow(whole, -1, prime) % prime
        score += np.where(digit > prime // 2, digit - prime, digit) * whole
        whole *= prime
    return score


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def _scaled(scale: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed, size = [], []
            for vector in batch["vector"]:
                x = np.asarray([] if vector is None else vector, np.float64)
                usable = len(x) > 0 and bool(np.isfinite(x).all())
                q = np.floor(x * scale) if usable else x
                if usable and np.abs(q).max() >= 2**31:
                    raise ValueError("the vectors' components are too large for exact scores; use a smaller scale")
                packed.append(q.astype("<i4").tobytes() if usable else None)
                size.append(math.isqrt(int((q * q).sum())) + 1 if usable else 0)
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "packed": packed, "size": size})
    return run


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<i4").reshape(len(packed), -1).astype(np.int64)


def _block_positives(primes: tuple[int, ...], count: int):
    """Each anchor's best rows of its own label among a block of rows."""
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        own = {label: part for label, part in rows.groupby("label")} if len(anchors) else {}
        for label, asked in anchors.groupby("label"):
            if label not in own:
                continue
            ids, other = own[label]["id"].to_numpy(), _matrix(own[label]["packed"])
            right = [residues(other, p) for p in primes]
            for start in range(0, len(asked), _ANCHORS_AT_ONCE):
                part = asked.iloc[start:start + _ANCHORS_AT_ONCE]
                left = _matrix(part["packed"])
                scores = exact_scores([residues(left, p) for p in primes], right, primes)
                for anchor, row in zip(part["id"], scores):
                    others = np.flatnonzero(ids != anchor)
                    best = others[_best(row[others], ids[others], count)]
                    found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": ids[best],
                                               "positive_score": row[best]}))
        return pd.concat(found) if found else pd.DataFrame(
            {c: np.empty(0, np.int64) for c in ("anchor_id", "positive_id", "positive_score")})
    return run


def _block_negatives(primes: tuple[int, ...], count: int, percent: int):
    """For each anchor and positive, the best rows of other labels within the window, among a block of rows."""
    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        right = [residues(_matrix(rows["packed"]), p) for p in primes] if len(rows) and len(anchors) else []
        for start in range(0, len(anchors) if right else 0, _ANCHORS_AT_ONCE):
            part = anchors.iloc[start:start + _ANCHORS_AT_ONCE]
            left = _matrix(part["packed"])
            scores = exact_scores([residues(left, p) for p in primes], right, primes)
            for anchor, label, positives, row in zip(part["id"], part["label"], part["positives"], scores):
                windows = [(p["positive_id"], p["positive_score"], -(-percent * p["positive_score"] // 100))
                           for p in positives]
                near = np.flatnonzero((row >= min(w[2] for w in windows)) & (row <= max(w[1] for w in windows))
                                      & (labels != label))
                for positive, highest, lowest in windows:
                    inside = near[(row[near] >= lowest) & (row[near] <= highest)]
                    for k in inside[_best(row[inside], ids[inside], count)]:
                        found.append((anchor, positive, highest, ids[k], row[k]))
        return pd.DataFrame(found, columns=columns).astype(np.int64)
    return run


def _meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], compare: Callable, schema: str) -> DataFrame:
    """``compare`` every block of rows with every block of anchors of the same vector length."""
    row_blocks, anchor_blocks = blocks
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["dims", "row_block", "anchor_block"]
    # New names for the columns both sides got from the same table, else Spark can't tell them apart.
    anchors = anchors.toDF(*anchors.columns)
    rows = rows.withColumn("row_block", place(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    anchors = anchors.withColumn("anchor_block", place(anchor_blocks)).withColumn("row_block", every(row_blocks))
    return rows.groupBy(*key).cogroup(anchors.groupBy(*key)).applyInPandas(compare, schema)


def _first(found: DataFrame, group: list[str], kind: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchor_every: int = 100, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """The best-scoring rows of other labels for each anchor and each of its positives.

    Anchors are the rows whose id is divisible by ``anchor_every``.  A score
    is the inner product with the anchor after each component x became
    floor(``scale`` * x); ties go to the smaller id.  An anchor's positives
    are its first other rows of the same label, and a positive's hard
    negatives are the first rows of other labels that score at least
    ``least_percent`` per cent of the positive, and not more than it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label or
    vector, an empty vector, or a null or non-finite component take no part;
    vectors of different lengths are never compared; of rows that share an id
    one counts.  An anchor without positives, or a positive without rows in
    its window, gives no rows.  Components too large for exact 64-bit scores
    are an error.  Other columns of ``vectors`` are ignored.
    """
    spark = vectors.sparkSession
    kind = dict(vectors.dtypes)[label_col]
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                                 F.col(vector_col).alias("vector")).where("id is not null and label is not null")
                  .mapInPandas(_scaled(scale), f"id long, label {kind}, packed binary, size long")
                  .where("packed is not null").groupBy("id").agg(F.min(F.struct("label", "packed", "size")).alias("row"))
                  .select("id", "row.*", (F.octet_length("row.packed") / 4).cast("int").alias("dims")))
    anchors = rows.where(F.col("id") % anchor_every == 0)
    total, asked, largest = rows.agg(F.count("*"), F.count_if(F.col("id") % anchor_every == 0), F.max("size")).first()
    if not asked:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    primes = primes_for(largest * largest)
    blocks = math.ceil(total / _ROW_BLOCK), math.ceil(asked / _ANCHOR_BLOCK)

    matches = stored(_first(_meet(rows, anchors, blocks, _block_positives(primes, positives),
                                  "anchor_id long, positive_id long, positive_score long"),
                            ["anchor_id"], "positive", positives))
    wanted = matches.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _meet(rows, anchors.join(wanted, "id"), blocks, _block_negatives(primes, negatives, least_percent),
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
