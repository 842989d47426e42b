"""A SparkSession with the settings the load relies on.

Library functions take a session from the caller; this helper is for command
line use and tests.  Settings that matter for correctness: UTC session time
(timestamps are stored and compared as UTC), ANSI mode (failed casts are
errors unless ``try_`` functions are used), adaptive execution with skew-join
handling (runtime broadcast of measured-small join sides and splitting of hot
partitions).
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "false",
    "spark.ui.enabled": "false",
}

# Generated methods above 8,000 bytes of bytecode are never compiled by the
# JVM's JIT; the nine-field parse produces one.  Above this limit Spark falls
# back to smaller per-expression methods, which run several times faster.
#
# Visits take little room in Parquet and many times as much when a task
# sorts them, so tasks read smaller parts of files than Spark's 128 MB.
#
# A load writes its rows several times; with zstd they take about a quarter less room.
TUNING = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.compression.codec": "zstd",
}
SPARK_DEFAULTS = (None, "65535", "134217728b", "snappy")

PARTITION_ROWS = 200_000  # rows that a task sorts in memory, several times over in one stage
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def tune(spark: SparkSession) -> None:
    """Apply :data:`TUNING` to a session where the setting is still Spark's default."""
    for k, v in TUNING.items():
        if spark.conf.get(k, None) in SPARK_DEFAULTS:
            spark.conf.set(k, v)


def fit_partitions(spark: SparkSession, rows: int) -> None:
    """Let shuffles of ``rows`` rows start with partitions small enough to be sorted in memory.

    Only ever raises the number; Spark joins small partitions again.
    """
    wanted = rows // PARTITION_ROWS
    if wanted > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS, str(wanted))


def build_session(master: str | None = None, app_name: str = "dimloom", **conf: str) -> SparkSession:
    """Get or create a session with :data:`DEFAULTS` and ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **TUNING, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs: the session's
    ``spark.checkpoint.dir``, which must be storage that every executor can reach.

    A local session without the setting gets a new local folder; a session on a
    cluster without it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dimloom-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under :func:`shared_dir` for one job's outputs."""
    import uuid

    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
