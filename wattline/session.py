"""Session settings and the shared work location for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time; skew-join handling splits
# oversized partitions of a hot meter.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Readings that one task sorts at a time; some 200 MB in memory, though often less than 20 MB in a compressed shuffle.
ROWS_PER_PARTITION = 1_000_000


def sorting_parts(spark: SparkSession, rows: int) -> int | None:
    """Parts in which to sort ``rows`` readings, or None if one part per core is enough.

    Adaptive execution joins small shuffle partitions by their compressed size. Readings compress so well that a joined
    partition would not fit into a task's memory and spill. A fixed number of parts is left as it is.
    """
    needed = -(-rows // ROWS_PER_PARTITION)
    return needed if needed > spark.sparkContext.defaultParallelism else None


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "wattline",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings (plus ``extra_conf``); for command-line runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="wattline-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/work/{name}-{uuid.uuid4().hex[:12]}"
