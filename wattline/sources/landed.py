"""Reading landed text files as interval lines.

``spark.read.text`` gives no line numbers, and last-write-wins needs the
position of every line in its file. Each split of a file is read in order by
one task, so a row's index inside its task plus the number of lines in the
file's earlier splits is its 0-based line number. The per-split counts are one
small row per split — bounded by the number of splits, not by the number of
lines — and are broadcast back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.session import checkpoint_dir

_PARTITION_SHIFT = 33


def read_landed_files(
    spark: SparkSession, paths: list[str] | str, prepare: Callable[[DataFrame], DataFrame] = lambda lines: lines
) -> DataFrame:
    """Interval lines of text files: ``line_id, file_name, line_no, received_at, line``.

    ``prepare`` gets the lines (``line`` and columns that it must keep) before they are stored and numbered. It may add
    columns and change ``line``, but not drop, add or reorder rows.

    ``file_name`` is the file's base name, ``received_at`` its modification
    time as local wall-clock time, ``line_no`` the 1-based position in the file
    and ``line_id`` a stable hash of file path and position.
    """
    checkpoint_dir(spark)
    raw = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .transform(prepare)
        .checkpoint(eager=True)
    )
    splits = raw.groupBy("_path", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = splits.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    numbered = raw.join(F.broadcast(offsets), ["_path", "_block"])
    line_no = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return numbered.select(
        F.xxhash64("_path", line_no).alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        F.col("_mtime").cast("timestamp_ntz").alias("received_at"),
        *[c for c in raw.columns if not c.startswith("_") and c != "file_name"],
    )
