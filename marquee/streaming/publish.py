"""Publishing table rows as keyed messages, in bulk or page by page from a stored cursor."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ordering import global_row_number
from marquee.sources.store import committed_labels, read_table, table_exists, write_table


def publish_table(messages: DataFrame, sink: str, mode: str = "replace") -> DataFrame:
    """Write messages to a stored message folder in one commit; returns what was stored."""
    write_table(messages, sink, mode)
    return read_table(messages.sparkSession, sink)


def read_cursor(spark: SparkSession, path: str) -> str | None:
    if not table_exists(spark, path):
        return None
    row = read_table(spark, path).first()
    return None if row is None else row[0]


def write_cursor(spark: SparkSession, path: str, cursor: str) -> None:
    write_table(spark.createDataFrame([(cursor,)], "cursor string"), path, "replace")


def _committed_from(spark: SparkSession, sink: str, cursor: str | None) -> str | None:
    """Last key of the range that was committed from ``cursor`` on, if one was."""
    ranges = [json.loads(label) for label in committed_labels(spark, sink)]
    return max((r["to"] for r in ranges if r["after"] == cursor), default=None)


def publish_pages(rows: DataFrame, key: str, encode: Callable[[DataFrame], DataFrame], sink: str,
                  cursor_path: str, page_size: int, stop_after: int | None = None, commits: int = 8) -> int:
    """Publish rows in key order, in pages of ``page_size``, after the stored cursor.

    Parallel tasks write many pages at once: a run makes at most ``commits``
    writes however many pages there are, each a range of whole pages, and the
    cursor moves to a range's largest key once the range is committed.  A
    range committed without its cursor (a stop between the two writes) is not
    sent again.  ``key`` must be unique.  Returns the number of pages
    published; ``stop_after`` ends the run after so many pages.
    """
    spark = rows.sparkSession
    cursor = read_cursor(spark, cursor_path)
    while (reached := _committed_from(spark, sink, cursor)) is not None:
        cursor = reached
        write_cursor(spark, cursor_path, cursor)
    remaining = rows if cursor is None else rows.filter(F.col(key) > F.lit(cursor))
    ranked = global_row_number(remaining, [F.col(key)], "_pos").withColumn(
        "_page", F.expr(f"(_pos - 1) div {int(page_size)}")).drop("_pos")
    if stop_after is not None:
        ranked = ranked.where(F.col("_page") < stop_after)
    pages = (ranked.agg(F.max("_page")).first()[0] or 0) + 1
    in_range = F.floor(F.col("_page") * commits / max(pages, commits)).cast("int")
    ranges = ranked.groupBy(in_range.alias("range")).agg(
        F.max(key).alias("to"), F.count_distinct("_page").alias("pages")).orderBy("range").collect()  # ``commits`` rows
    for part in ranges:
        label = json.dumps({"after": cursor, "to": part["to"]})
        write_table(encode(ranked.where(in_range == part["range"]).drop("_page")), sink, "append", label)
        cursor = part["to"]
        write_cursor(spark, cursor_path, cursor)
    return sum(part["pages"] for part in ranges)
