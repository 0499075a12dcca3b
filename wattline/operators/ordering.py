"""Numbering rows in a global order without funnelling them through one task.

A window ``row_number()`` with no partition moves every row into a single
task. Instead the rows are range-partitioned and sorted in parallel, the
sorted partitions are checkpointed so their contents are fixed, each row gets
its index inside its partition, and a per-partition offset (one small row per
partition, broadcast) turns that into a global position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import checkpoint_dir

# monotonically_increasing_id() puts the partition index in the upper bits.
_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Add a 1-based, gap-free ``name`` column following ``order_cols`` ascending."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_pid", "_mid", "_offset")
    )
