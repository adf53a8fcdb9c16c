"""Session settings and run folders.

``configure`` applies the run-time SQL settings the jobs rely on to a session
someone else built. ``run_folder`` hands out a fresh folder for a job's
outputs under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Window top-k keeps a partial limit ahead of the shuffle only up to this
# many rows per group; the per-segment cap of 1,500 needs more than the
# default of 1,000.
WINDOW_GROUP_LIMIT = 10_000

# Listings repeat themselves, so in memory they take some 50 times the room of their Parquet
# files. Tasks that sort what they read get no more than this much of a table.
READ_BYTES = 16 * 2**20

# Opening a file counts as reading so many bytes. Snapshots are small and many; at Spark's 4 MiB
# a task would read four of them.
OPEN_BYTES = 64 * 2**10

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": str(WINDOW_GROUP_LIMIT),
    "spark.sql.files.maxPartitionBytes": str(READ_BYTES),
    "spark.sql.files.openCostInBytes": str(OPEN_BYTES),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings every job expects; returns the same session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    Jobs write tables, models and streaming checkpoints below it, so every
    executor sees them and they survive a lost executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/kvartal/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
