"""Session-level settings the jobs read: checkpoint and output locations.

Jobs never choose machine-local folders.  Checkpoints go to the folder the
cluster names in ``spark.checkpoint.dir``; stored outputs of the ready-made
jobs go to ``spark.marquee.outputDir`` or, when that is unset, to a folder
under the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.marquee.outputDir"
#: Raised by hand when stream checkpoints, cursors or stored results of earlier code can no longer be read.
STATE_FORMAT = 4


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir``.  Where it is unset, a local session gets a
    folder under its warehouse directory; a cluster must name one, since its
    executors share no local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for the stored tables, models and stream sinks of the ready-made jobs, per format of that state."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        root = configured.rstrip("/")
    else:
        # The configured folder, not the per-application subfolder, so later sessions find earlier outputs.
        base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        root = base.rstrip("/") + "/marquee-output"
    return f"{root}/format-{STATE_FORMAT}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable folder for one job over one input folder, so reruns replace or resume."""
    local = "://" not in data_dir and not data_dir.startswith("file:")
    tag = hashlib.sha1((os.path.abspath(data_dir) if local else data_dir.rstrip("/")).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


def input_version(spark: SparkSession, path: str) -> str:
    """A name for the present contents of ``path``: its files' names, lengths and times, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(F.count("path"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{row[0]}:{row[1]}".encode()).hexdigest()[:12]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once and must not be recomputed
    differently (positions, sampled boundaries) or lost with an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
