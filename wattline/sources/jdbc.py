"""Reading the customer roster and daily weather from a relational database over JDBC.

Both views are read with Spark's JDBC source. Large views are read in
parallel by splitting a numeric column (the account id) into ranges, one
query per partition; the weather date window is a ``WHERE`` clause pushed
to the database, so only the window's rows cross the network. Text dates in
``yyyy/MM/dd`` compare correctly as text, which is what makes that pushdown
exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None,
    split_column: str | None,
    lower: int | None,
    upper: int | None,
    partitions: int | None,
):
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_column and partitions and lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader


def read_roster_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    esiid_column: str = "esiid",
    account_column: str = "account_id",
    properties: dict[str, str] | None = None,
    account_bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The roster view as ``esiid STRING, account_id BIGINT`` (clean it with ``roster_pairs``)."""
    lower, upper = account_bounds or (None, None)
    raw = _reader(spark, url, table, properties, account_column, lower, upper, partitions).load()
    return raw.select(
        F.col(esiid_column).cast("string").alias("esiid"), F.col(account_column).cast("bigint").alias("account_id")
    )


def read_weather_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    first: str,
    last: str,
    esiid_column: str = "esiid",
    account_column: str = "account_id",
    date_column: str = "date_string",
    temp_column: str = "avg_temp",
    properties: dict[str, str] | None = None,
    account_bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Weather rows between two ISO dates, inclusive, in the ``daily_weather`` shape.

    The bounds are rendered as ``yyyy/MM/dd`` text and pushed to the database
    as a range predicate on the raw date column; rows in another date spelling
    fall outside the range and are dropped, as typing them would drop them.
    """
    lo, hi = sorted([first, last])
    lower, upper = account_bounds or (None, None)
    raw = _reader(spark, url, table, properties, account_column, lower, upper, partitions).load()
    window = F.col(date_column).between(F.lit(lo.replace("-", "/")), F.lit(hi.replace("-", "/")))
    return raw.where(window).select(
        F.col(esiid_column).cast("string").alias("esiid"),
        F.col(account_column).cast("bigint").alias("account_id"),
        F.col(date_column).cast("string").alias("date_string"),
        F.col(temp_column).cast("string").alias("avg_temp"),
    )
