"""Keyed tables on plain Parquet, partitioned by a date column, published in one step.

Plain Parquet has no ``MERGE``. A keyed upsert therefore merges the batch into the
stored rows of the partitions it touches and writes those partitions as a new
version, ``<table>/version=<n>/<column>=<value>/``. Readers take each partition from
the newest version that is complete. Spark creates a version's ``_SUCCESS`` marker
after all of its files are in place, so a version appears as a whole or not at all:
a run that stops before that leaves the table as it was, and a rerun writes the next version.

* The touched partitions of a date-partitioned table are one row per calendar date in
  the batch, a size bound that does not grow with the data, so they are broadcast.
* Rows are range-partitioned by ``(date, meter)`` before the write, and before the merge if its key has both, so each
  task writes one or two date partitions and files are sorted by meter, which
  lets Parquet row-group statistics skip files for single-meter lookups.
* Replaced partitions stay on disk, so readers that are under way can finish. A job that keeps running removes
  those that it wrote itself (``remove_replaced``); those of finished jobs are left to whoever runs the warehouse.

One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.session import sorting_parts

VERSION = "version="


def _children(spark: SparkSession, path: str) -> dict[str, str]:
    """Names and paths in a folder, hidden ones and markers included; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    return {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(folder)}


def _matching(spark: SparkSession, path: str, pattern: str) -> list[list[str]]:
    """Names, below the folder ``path``, of everything that matches ``pattern``; one call however much there is."""
    jvm = spark.sparkContext._jvm
    whole = jvm.org.apache.hadoop.fs.Path(f"{path}/{pattern}")
    matches = whole.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(whole)
    paths = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)) if matches else "{}"
    depth = pattern.count("/") + 1
    names = [text.split("/")[-depth:] for text in paths[1:-1].split(",")]
    return [found for found in names if found[0].startswith(VERSION)]


def current_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """Folder of each partition (``column=value``) in the newest complete version that has it."""
    complete = {version for version, _ in _matching(spark, path, f"{VERSION}*/_SUCCESS")}
    listed = sorted(_matching(spark, path, f"{VERSION}*/*=*"))
    return {partition: f"{path}/{version}/{partition}" for version, partition in listed if version in complete}


def versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all versions of the table at ``path``, oldest first, finished or not."""
    return sorted(name for (name,) in _matching(spark, path, f"{VERSION}*"))


def remove_replaced(spark: SparkSession, path: str, before_run: list[str], keep: int) -> None:
    """Delete partitions that newer ones have replaced, of versions that the calling job wrote itself.

    ``before_run`` are the table's ``versions`` when the job began; they and the newest ``keep`` versions stay as they are.
    """
    own = [name for name in versions(spark, path) if name not in before_run]
    old = own[: max(len(own) - keep, 0)]
    current = set(current_partitions(spark, path).values())
    replaced = [f"{path}/{version}/{name}" for version, name in _matching(spark, path, f"{VERSION}*/*=*") if version in old]
    emptied = [f"{path}/{version}" for version in old if not any(folder.startswith(f"{path}/{version}/") for folder in current)]
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in [*(f for f in replaced if f not in current), *emptied]:
        fs.delete(hadoop(folder), True)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made for itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a keyed table with published rows."""
    return bool(current_partitions(spark, path))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The keyed table at ``path`` with ``schema``, or an empty frame when it does not exist yet."""
    if folders := current_partitions(spark, path):
        rows = spark.read.schema(schema).option("basePath", path).parquet(*folders.values())
        return rows.select(*[f.name for f in schema.fields])
    return spark.createDataFrame([], schema)


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A plain Parquet folder that is only appended to, or an empty frame when it does not exist yet."""
    if any(name.startswith("part-") for name in _children(spark, path)):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_version(df: DataFrame, path: str, partition_col: str, cluster_cols: list[str], dealt_out: bool = False) -> None:
    """Write the partitions in ``df`` as the table's next version; rows that are ``dealt_out`` by range are not shuffled again."""
    used = [int(name.removeprefix(VERSION)) for name in versions(df.sparkSession, path)]
    order = [partition_col, *cluster_cols]
    (
        (df if dealt_out else df.repartitionByRange(*order))
        .sortWithinPartitions(*order)
        .write.partitionBy(partition_col)
        .parquet(f"{path}/{VERSION}{max(used, default=0) + 1:010d}")
    )


def upsert_partitioned(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: StructType,
    partition_col: str,
    cluster_cols: list[str],
    resolve: Callable[[DataFrame], DataFrame],
    keyed_by_day: bool = False,
    batch_rows: int | None = None,
    derived: dict[str, Column] | None = None,
    more: tuple[str, ...] = (),
) -> None:
    """Merge ``batch`` into the table at ``path``, rewriting only touched partitions.

    ``resolve`` receives the stored rows of the touched partitions unioned with
    the batch (``schema``'s columns plus a boolean ``_incoming``, true for
    batch rows) and returns one row per key with ``schema``'s columns. The
    table is created by the first call. ``keyed_by_day`` says that ``resolve`` groups by ``partition_col`` and the first
    of ``cluster_cols``, perhaps among others; one shuffle then serves the merge and the write.
    ``batch_rows``, the most rows that ``batch`` can have, then decides in how many parts.
    ``derived`` are columns that follow from others: the merge goes without them and they are computed for the write.
    ``more`` are columns of ``batch`` that only ``resolve`` needs; they are NULL for stored rows.
    """
    derived = derived or {}
    columns = [f.name for f in schema.fields if f.name not in derived]
    rows = batch.select(*columns, *more, F.lit(True).alias("_incoming"))
    if table_exists(spark, path):
        stored = read_or_empty(spark, path, schema)
        batch_rows = None if batch_rows is None else batch_rows + stored.count()
        touched = F.broadcast(batch.select(partition_col).distinct())
        affected = stored.join(touched, partition_col, "left_semi")
        rows = affected.select(*columns, F.lit(False).alias("_incoming")).unionByName(rows, allowMissingColumns=True)
    if keyed_by_day:
        day = [partition_col, cluster_cols[0]]
        parts = None if batch_rows is None else sorting_parts(spark, batch_rows)
        rows = rows.repartitionByRange(*day) if parts is None else rows.repartitionByRange(parts, *day)
    merged = resolve(rows).withColumns(derived) if derived else resolve(rows)
    write_version(merged.select(*schema.names), path, partition_col, cluster_cols, dealt_out=keyed_by_day)


def newest_per_key(key: list[str], order: Column, columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A ``resolve`` that keeps, per key, the row with the greatest ``order``."""

    def resolve(rows: DataFrame) -> DataFrame:
        values = [c for c in columns if c not in key]
        winner = F.max_by(F.struct(*values), order)
        return rows.groupBy(*key).agg(winner.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in values])

    return resolve
