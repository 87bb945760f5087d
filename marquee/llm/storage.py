"""Intermediate tables written to the cluster's shared checkpoint folder.

A stored table cuts lineage like a checkpoint does, survives lost executors,
and is columnar, so later steps read only the columns they use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from marquee.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
