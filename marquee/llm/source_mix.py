"""Mixing documents to target shares of sources, languages, topics or any other labels.

Iterative proportional fitting rakes the token weight of every combination of
labels until all target shares hold at once.  A document's chance to be
sampled follows from its combination's weight.  Everything runs as DataFrame
expressions; documents are read once for the counts and once for the sample.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

#: Stands for a missing label.
NO_LABEL = ""

_ADDED = ("n_tokens", "probability", "weight", "sampled")

Target = Mapping[str, float] | float


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")


def target_shares(cells: DataFrame, label: str, target: Target) -> DataFrame:
    """``label`` and ``share`` for each value found in ``cells``; shares sum to 1.

    A number is an exponent on the tokens each value has now: 1 keeps the
    present shares, 0 makes all values equal.  A mapping names shares; values
    it leaves out divide what is left by their tokens.  If nothing is left, the
    mapping is the mix among the values it names, and the others keep the
    share they have now; naming a value with 0 leaves it out.
    """
    sizes = cells.groupBy(label).agg(F.sum("tokens").alias("size"))
    if isinstance(target, Mapping):
        named = F.coalesce(*(F.when(F.col(label) == k, F.lit(float(v))) for k, v in target.items()), F.lit(None))
        found, present, unnamed = sizes.agg(F.sum(named), F.sum(F.when(named.isNotNull(), F.col("size"))),
                                            F.sum(F.when(named.isNull(), F.col("size")))).first()
        left = 1 - sum(target.values())
        if left < 1e-9:
            left = found * (unnamed or 0) / present if found else 1.0
        raw = F.coalesce(named, F.lit(left) * F.col("size") / F.lit(unnamed))
    else:
        raw = F.pow(F.col("size").cast("double"), F.lit(float(target)))
    whole = sizes.agg(F.sum(raw)).first()[0]
    return sizes.select(label, (raw / F.lit(whole)).alias("share"))


def raked_weights(cells: DataFrame, targets: Mapping[str, Target], tolerance: float = 1e-3,
                  most_rounds: int = 60) -> DataFrame:
    """``cells`` (labels and ``tokens``) with ``weight``, whose sums per label match the targets.

    Rounds go on until no label's sum is off by more than ``tolerance`` of
    its target, or, where targets contradict each other, for ``most_rounds``.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for label, target in targets.items():
        shares = target_shares(cells, label, target).withColumnRenamed("share", f"{label} share")
        cells = cells.join(shares, label)
    cells = stored(cells.withColumn("weight", F.col("tokens").cast("double")))
    together = 4
    for _ in range(0, most_rounds, together):
        for label in [*targets] * together:
            held = F.sum("weight").over(Window.partitionBy(label))
            cells = cells.withColumn("weight", F.when(held > 0, F.col("weight") * F.col(f"{label} share") * total / held)
                                     .otherwise(0.0))
        cells = stored(cells)
        # The label fitted last holds exactly; the others show how far the fit has come.
        off = [F.abs(F.sum("weight").over(Window.partitionBy(label)) / total / F.col(f"{label} share") - 1)
               .alias(str(k)) for k, label in enumerate(targets)]
        worst = cells.where(" and ".join(f"`{label} share` > 0" for label in targets)).select(*off).agg(
            F.max(F.greatest(*map(str, range(len(off))), F.lit(0.0)))).first()[0]
        if not worst or worst <= tolerance:
            break
    return cells.drop(*(f"{label} share" for label in targets))


def _sampling_rate(raked: DataFrame, keep_share: float) -> float:
    """The factor's multiple, in steps of a tenth, that samples ``keep_share`` of the tokens or a little less."""
    most, total = raked.agg(F.max("factor"), F.sum("tokens")).first()
    if not most:
        return 1.0
    rates = [1.1 ** k / most for k in range(100)]
    taken = raked.agg(*(F.sum(F.col("tokens") * F.least(F.col("factor") * rate, F.lit(1.0))) for rate in rates)).first()
    return max((rate for rate, tokens in zip(rates, taken) if tokens <= keep_share * total), default=rates[0])


def calibrated_sample(docs: DataFrame, targets: Mapping[str, Target], id_col: str = "doc_id",
                      text_col: str = "text", keep_share: float = 0.5, seed: int = 0) -> DataFrame:
    """``docs`` with ``n_tokens``, ``probability``, ``weight`` and ``sampled``; the weighted sample meets all ``targets``.

    ``targets`` maps label columns to target shares of the tokens (see
    :func:`target_shares`); tokens are counted as words.  About ``keep_share``
    of all tokens are sampled, each document with a probability in proportion
    to its raked weight.  Where the targets ask for more than there is, the
    documents are all taken and ``weight`` tells how often to repeat them; it
    is 1 elsewhere.  The draw is a
    hash of id, text and ``seed``: it repeats, and equal rows share their
    fate.  Null labels are one value of their own.  Documents without words
    carry no weight and get the probability of their labels, or 0 where only
    such documents have them.
    """
    own = [F.coalesce(F.col(label).cast("string"), F.lit(NO_LABEL)).alias(f"_mix_{label}") for label in targets]
    keyed = docs.select("*", word_count(text_col).alias("_mix_tokens"), *own)
    labels = {f"_mix_{label}": target for label, target in targets.items()}
    cells = stored(keyed.groupBy(*labels).agg(F.sum("_mix_tokens").alias("tokens")).where("tokens > 0"))
    raked = raked_weights(cells, labels).withColumn("factor", F.col("weight") / F.col("tokens"))
    asked = F.lit(_sampling_rate(raked, keep_share)) * F.col("factor")
    chance = stored(raked.select(*labels, F.least(asked, F.lit(1.0)).alias("_mix_probability"),
                                 F.greatest(asked, F.lit(1.0)).alias("_mix_weight")))
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    named = keyed.join(chance, [*labels], "left")
    probability = F.coalesce("_mix_probability", F.lit(0.0))
    return named.select(*(F.col(f"`{c}`") for c in docs.columns if c not in _ADDED),
                        F.col("_mix_tokens").alias("n_tokens"), probability.alias("probability"),
                        F.coalesce("_mix_weight", F.lit(1.0)).alias("weight"), (drawn < probability).alias("sampled"))


def with_topic(docs: DataFrame, topic_col: str = "topic", text_col: str = "text") -> DataFrame:
    """``docs`` with a topic: their own column if they have one, else the :func:`content_kind` of the text."""
    return docs if topic_col in docs.columns else docs.withColumn(topic_col, content_kind(text_col))


def content_kind(text_col: str = "text") -> Column:
    """A coarse topic from what a text holds: licence terms, contact details, tables, marked-up or plain prose."""
    has = lambda mark: F.col(text_col).contains(mark)
    return (F.when(has("License") | has("Copyright") | has("LICENSE"), "licence")
            .when(has(" | "), "table").when(has("@") | has("+1 ("), "contact")
            .when(has("###") | has("%%%") | has("***"), "markup").otherwise("prose"))
