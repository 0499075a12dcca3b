"""Incremental loading of interval lines with Structured Streaming.

Lines arrive as files in a landing folder (any file source works; Parquet
files with the ``interval_lines`` columns are read here). Each micro-batch is
applied with ``foreachBatch`` as the same keyed upserts the batch ingest uses:

* readings: latest line per ``(esiid, start_ts)`` by arrival position, so the
  result does not depend on how lines are cut into batches, and a late
  correction — even months after its usage date — replaces the earlier value;
  nothing is dropped for lateness and no watermark is needed (the table is
  the state);
* quarantine: rejected lines upserted by ``line_id``;
* daily totals (optional): created once from the whole readings table, then
  only the meter-days each batch touched are recomputed and replaced.

A running stream removes the partitions that it wrote and later replaced, except those of its latest batches, so neither
the disk nor the time of a read grows with the number of batches.

Every write is an idempotent upsert, so a micro-batch that is replayed after
a failure, or a restart from the checkpoint, neither loses nor duplicates
rows. Counters that only grow (arrivals per landing day, late meter-days) use
Spark's streaming aggregation, whose state lives in the checkpoint, and
upsert the updated rows into their tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.operators import intervals
from wattline.operators.usage import daily_usage
from wattline.plans import jobs
from wattline.schemas import schema
from wattline.sources.stores import newest_per_key, read_or_empty, remove_replaced, table_exists, upsert_partitioned, versions
from wattline.sources.tables import INTERVAL_LINES_SCHEMA

DAILY_TOTALS_SCHEMA = schema(
    "esiid STRING, usage_date DATE, usage DECIMAL(28,6), intervals BIGINT, actual BIGINT, estimated BIGINT, other BIGINT"
)
ARRIVAL_COUNTS_SCHEMA = schema(
    "received_date DATE, lines BIGINT, accepted BIGINT, rejected BIGINT, actual BIGINT, estimated BIGINT, other BIGINT"
)
LATE_ARRIVALS_SCHEMA = schema(
    "esiid STRING, usage_date DATE, batch_id BIGINT, late_lines BIGINT, max_lag INT, last_received TIMESTAMP_NTZ"
)

KEEP_VERSIONS = 20


def read_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of interval lines from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(INTERVAL_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def update_daily_totals(spark: SparkSession, touched: DataFrame, table_path: str, totals_path: str) -> None:
    """Recompute the daily totals of the touched meter-days from the readings table and replace them."""
    days = F.broadcast(touched.select("usage_date").distinct())
    current = (
        jobs.read_readings_table(spark, table_path)
        .join(days, "usage_date", "left_semi")
        .join(touched.select("esiid", "usage_date").distinct(), ["esiid", "usage_date"], "left_semi")
    )
    upsert_partitioned(
        spark,
        daily_usage(current),
        totals_path,
        DAILY_TOTALS_SCHEMA,
        "usage_date",
        ["esiid"],
        newest_per_key(["esiid", "usage_date"], F.col("_incoming"), [f.name for f in DAILY_TOTALS_SCHEMA.fields]),
        keyed_by_day=True,
    )


def create_daily_totals(spark: SparkSession, table_path: str, totals_path: str) -> bool:
    """Create the totals table from the whole readings table if it does not exist yet."""
    if table_exists(spark, totals_path) or not table_exists(spark, table_path):
        return False
    upsert_partitioned(
        spark,
        daily_usage(jobs.read_readings_table(spark, table_path)),
        totals_path,
        DAILY_TOTALS_SCHEMA,
        "usage_date",
        ["esiid"],
        newest_per_key(["esiid", "usage_date"], F.col("_incoming"), [f.name for f in DAILY_TOTALS_SCHEMA.fields]),
        keyed_by_day=True,
    )
    return True


def apply_line_batch(
    spark: SparkSession, batch: DataFrame, table_path: str, quarantine_path: str, totals_path: str | None = None
) -> None:
    """Apply one micro-batch of lines: quarantine, readings upsert and touched daily totals."""
    with jobs.parsed_once(batch) as parsed:
        jobs.ingest_parsed(spark, parsed, table_path, quarantine_path, report=False)
        if totals_path is not None:
            touched = intervals.accepted_lines(parsed).select("esiid", "usage_date").distinct()
            update_daily_totals(spark, touched, table_path, totals_path)


def start_stream_ingest(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    totals_path: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    keep_versions: int = KEEP_VERSIONS,
) -> StreamingQuery:
    """Start loading a stream of lines into the readings table (and daily totals).

    ``available_now`` processes what has landed and stops; otherwise a
    ``processing_time`` trigger keeps the query running. Readers have ``keep_versions`` batches of time before
    partitions that were replaced meanwhile disappear.
    """
    spark = lines.sparkSession
    if totals_path is not None:
        create_daily_totals(spark, table_path, totals_path)
    tables = [path for path in (table_path, quarantine_path, totals_path) if path is not None]
    before_run = {path: versions(spark, path) for path in tables}

    def each_batch(batch: DataFrame, _epoch: int) -> None:
        apply_line_batch(spark, batch, table_path, quarantine_path, totals_path)
        for path in tables:
            remove_replaced(spark, path, before_run[path], keep_versions)

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _upsert_sink(spark: SparkSession, path: str, table_schema, key: list[str], partition_col: str):
    columns = [f.name for f in table_schema.fields]
    before_run = versions(spark, path)

    def each_batch(batch: DataFrame, _epoch: int) -> None:
        upsert_partitioned(
            batch.sparkSession,
            batch,
            path,
            table_schema,
            partition_col,
            [c for c in key if c != partition_col],
            newest_per_key(key, F.col("_incoming"), columns),
        )
        remove_replaced(spark, path, before_run, KEEP_VERSIONS)

    return each_batch


def start_arrival_counts(
    lines: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running line counts per landing day (read, accepted, rejected and by read flag).

    A streaming aggregation in update mode: each micro-batch emits the days
    whose counts changed, and those rows replace the stored ones.
    """
    parsed = intervals.parse_lines(lines)
    counts = parsed.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        *intervals.flag_count_columns(),
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_upsert_sink(lines.sparkSession, path, ARRIVAL_COUNTS_SCHEMA, ["received_date"], "received_date"))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_late_arrivals(
    lines: DataFrame, path: str, checkpoint: str, max_lag_days: int = 7, available_now: bool = True
) -> StreamingQuery:
    """Meter-days with lines landing more than ``max_lag_days`` after the usage day.

    The stream keeps no state. Each micro-batch stores its own counts under its number, so a replayed batch
    replaces them; ``read_late_arrivals`` adds them up.
    """
    accepted = intervals.accepted_lines(intervals.parse_lines(lines))
    lag = F.date_diff(F.to_date("received_at"), F.col("usage_date"))
    late = accepted.where(lag > max_lag_days).withColumn("lag_days", lag.cast("int"))
    store = _upsert_sink(lines.sparkSession, path, LATE_ARRIVALS_SCHEMA, ["esiid", "usage_date", "batch_id"], "usage_date")

    def each_batch(batch: DataFrame, number: int) -> None:
        numbered = batch.withColumn("batch_id", F.lit(number).cast("bigint"))
        store(_late_counts(numbered, F.count(F.lit(1)), "lag_days", "received_at", ["batch_id"]), number)

    writer = late.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _late_counts(rows: DataFrame, lines: Column, lag: str, received: str, more_keys: list[str]) -> DataFrame:
    return rows.groupBy("esiid", "usage_date", *more_keys).agg(
        lines.alias("late_lines"), F.max(lag).alias("max_lag"), F.max(received).alias("last_received")
    )


def read_late_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Late lines per meter-day over all micro-batches."""
    return _late_counts(read_or_empty(spark, path, LATE_ARRIVALS_SCHEMA), F.sum("late_lines"), "max_lag", "last_received", [])


# Reference SQL (DuckDB dialect) for the tests: the final state of the counters.
ARRIVAL_COUNTS_SQL = (
    "WITH "
    + intervals.PARSED_LINES_CTE
    + """
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS lines,
       count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE read_flag = 'actual') AS actual,
       count(*) FILTER (WHERE read_flag = 'estimated') AS estimated,
       count(*) FILTER (WHERE read_flag = 'other') AS other
FROM parsed_lines GROUP BY 1"""
)

LATE_ARRIVALS_SQL = (
    "WITH "
    + intervals.PARSED_LINES_CTE
    + """
SELECT esiid, usage_date, count(*) AS late_lines,
       CAST(max(date_diff('day', usage_date, CAST(received_at AS DATE))) AS INTEGER) AS max_lag,
       max(received_at) AS last_received
FROM parsed_lines
WHERE reject_reason IS NULL AND date_diff('day', usage_date, CAST(received_at AS DATE)) > 7
GROUP BY esiid, usage_date"""
)
