"""Reading a relational table or query in parallel ranges of its key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partitioning: Mapping | None = None,
              properties: Mapping[str, str] | None = None, predicates: Sequence[str] | None = None) -> DataFrame:
    """Read a table, or a ``(SELECT ...) AS name`` query, over JDBC.

    ``partitioning`` holds ``column``, ``lower``, ``upper`` and ``partitions``:
    the key range is cut into that many strides, each read by its own task,
    so no single connection moves the whole table.  Tables without a numeric
    key take ``predicates`` instead: conditions that together match every row
    once, such as ranges of a text key, each read by its own task.  With
    neither the read is one task, which suits small lookups only.
    """
    props = dict(properties or {})
    if partitioning and predicates:
        raise ValueError("give either partitioning or predicates")
    if predicates:
        return spark.read.jdbc(url, table_or_query, predicates=list(predicates), properties=props)
    if partitioning:
        return spark.read.jdbc(url, table_or_query, column=partitioning["column"],
                               lowerBound=int(partitioning["lower"]), upperBound=int(partitioning["upper"]),
                               numPartitions=int(partitioning["partitions"]), properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)
