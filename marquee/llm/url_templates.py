"""Verdicts on web addresses from rules and from what is known about pages with similar addresses.

Each host's paths form a tree.  Segments that vary from page to page, such as
numbers and titles, become wildcards, and so do branches whose labelled pages
are no worse or better than those of their siblings.  What is left are
templates like ``/promo/*``, and a template is rejected when the share of bad
pages among its labelled ones, smoothed toward the host's share, is too high.
Everything runs as DataFrame expressions over counts per host and path shape.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

WILDCARD = "*"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Numbers, hexadecimal digests and UUIDs, with or without a file ending: known to vary without counting them.
_VARIES = r"^([0-9]+|[0-9a-fA-F]{16,}|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(\.[A-Za-z]{1,5})?$"


def _address(url: str) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")


def url_host(url: str) -> Column:
    """Host in lower case (A-Z), up to the first slash, question mark or hash sign; empty for what is no address."""
    return F.translate(F.regexp_extract(_address(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """Path with its first slash, up to the first question mark or hash sign."""
    return F.regexp_extract(_address(url), r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits; null if none does.

    A rule is a host and the start of a path, like ``example.org/shop/``, and
    fits the host's subdomains too.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        under = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append(F.when(under & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_shape(path: Column, depth: int) -> Column:
    """The first ``depth`` segments of a path, with those that are plainly numbers as wildcards."""
    segments = F.slice(F.filter(F.split(path, "/"), lambda s: s != ""), 1, depth)
    return F.transform(segments, lambda s: F.when(s.rlike(_VARIES), F.lit(WILDCARD)).otherwise(s))


def _rate(bad: Column, labelled: Column, toward: Column, strength: float) -> Column:
    return (bad + toward * strength) / (labelled + strength)


def _standing_out(cells: DataFrame, level: int, usual: float, least_pages: int, least_share: float,
                  strength: float, deviations: float) -> DataFrame:
    """Segments at ``level`` that are common below their template and differ from their siblings in bad pages."""
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "bad")]
    branches = cells.where(F.size("shape") >= level).groupBy(
        "host", "template", F.element_at("shape", level).alias("segment")).agg(*sums)
    parents = branches.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "bad")))
    own, others = F.col("bad") / F.col("labelled"), F.col("all_labelled") - F.col("labelled")
    # Without labelled siblings a branch is compared with the usual share.
    rest = _rate(F.col("all_bad") - F.col("bad"), others, F.lit(usual), strength)
    pooled = _rate(F.col("all_bad"), F.col("all_labelled"), F.lit(usual), strength)
    chance = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / (others + strength)))
    return branches.join(parents, ["host", "template"]).where(
        (F.col("segment") != WILDCARD) & (F.col("labelled") > 0)
        & (F.col("pages") >= F.greatest(F.lit(least_pages), F.col("all_pages") * least_share))
        & (F.abs(own - rest) > deviations * chance)).select("host", "template", "segment")


def path_templates(pages: DataFrame, depth: int = 8, least_pages: int = 5, least_share: float = 0.01,
                   strength: float = 10.0, deviations: float = 2.0) -> DataFrame:
    """Each ``host`` and path ``shape`` of ``pages`` with its ``template`` and the template's ``badness``.

    ``pages`` holds ``host``, ``shape`` (see :func:`path_shape`) and ``bad``,
    which is null for pages without a label.
    """
    cells = stored(pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
        .withColumn("template", F.lit("")))
    deepest, labelled, bad = cells.agg(F.max(F.size("shape")), F.sum("labelled"), F.sum("bad")).first()
    usual = bad / labelled if labelled else 0.0
    for level in range(1, min(depth, deepest or 0) + 1):
        known = _standing_out(cells, level, usual, least_pages, least_share, strength, deviations)
        named = F.concat("template", F.lit("/"), F.coalesce("found", F.lit(WILDCARD)))
        cells = stored(cells.withColumn("segment", F.get("shape", F.lit(level - 1)))
                       .join(known.withColumn("found", F.col("segment")), ["host", "template", "segment"], "left")
                       .withColumn("template", F.when(F.col("segment").isNotNull(), named).otherwise(F.col("template")))
                       .drop("segment", "found"))
    hosts = cells.groupBy("host").agg(_rate(F.sum("bad"), F.sum("labelled"), F.lit(usual), strength).alias("of_host"))
    templates = cells.groupBy("host", "template").agg(F.sum("bad").alias("b"), F.sum("labelled").alias("l"))
    badness = templates.join(hosts, "host").select(
        "host", "template", _rate(F.col("b"), F.col("l"), F.col("of_host"), strength).alias("badness"))
    return cells.select("host", "shape", "template").join(badness, ["host", "template"])


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Mapping[str, str], id_col: str = "page_id",
               url_col: str = "url", bad_col: str = "bad", reject_from: float = 0.5, depth: int = 8,
               **options) -> DataFrame:
    """``block`` or ``allow`` for every page: by the longest fitting rule, else by its path's template.

    ``labels`` holds ``id_col`` and the boolean ``bad_col`` for pages that are
    known; null labels are ignored, and one bad label makes a page bad.
    ``rules`` maps rules (see :func:`fitting_rule`) to verdicts.  Templates are
    told apart by a path's first ``depth`` segments and are blocked when their
    smoothed share of bad pages reaches ``reject_from``; without any labels
    none is.

    Returns one row per input row: ``id_col``, ``host``, ``path``, ``rule``
    (null if none fits), ``verdict``.  Null urls and texts without ``://`` have
    an empty host and path and are judged together.  Other columns are ignored.
    """
    known = labels.where(F.col(bad_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(bad_col).alias("bad"))
    judged = pages.select(F.col(id_col).alias("id"), url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    judged = judged.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("rule"),
                           path_shape(F.col("path"), depth).alias("shape"))
    rejected = path_templates(judged.join(known, "id", "left"), depth, **options).where(
        F.col("badness") >= reject_from).select("host", "shape", F.lit("block").alias("by_template"))
    by_rule = reduce(lambda other, rule: F.when(F.col("rule") == rule, F.lit(rules[rule])).otherwise(other), rules,
                     F.lit(None).cast("string"))
    return judged.join(rejected, ["host", "shape"], "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce(by_rule, F.col("by_template"), F.lit("allow")).alias("verdict"))
