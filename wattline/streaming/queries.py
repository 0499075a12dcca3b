"""Reports kept up to date by streams, one function per report.

Each reads the interval lines of a table folder as a stream, processes everything that has landed and
returns the table that the stream keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.plans import jobs
from wattline.session import new_work_location
from wattline.sources.stores import read_or_empty
from wattline.sources.tables import read_table
from wattline.streaming import ingest


def _lines(spark: SparkSession, root: str) -> DataFrame:
    # A pattern, because streams take a plain path for a folder and the table may be a single file.
    return ingest.read_line_stream(spark, f"{root}/interval_lines.parque[t]")


def _ingested(spark: SparkSession, root: str) -> str:
    """Stream all lines into a readings table that starts from the legacy store; returns the tables' folder."""
    work = new_work_location(spark, "stream-ingest")
    jobs.create_readings_table(spark, read_table(spark, root, "meter_readings"), f"{work}/readings")
    ingest.start_stream_ingest(
        _lines(spark, root), f"{work}/readings", f"{work}/quarantine", f"{work}/checkpoint", totals_path=f"{work}/totals"
    ).awaitTermination()
    return work


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Current readings."""
    return jobs.read_readings_table(spark, f"{_ingested(spark, root)}/readings")


def stream_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals per meter."""
    return read_or_empty(spark, f"{_ingested(spark, root)}/totals", ingest.DAILY_TOTALS_SCHEMA)


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines."""
    return read_or_empty(spark, f"{_ingested(spark, root)}/quarantine", jobs.QUARANTINE_SCHEMA).drop("received_date")


def stream_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per landing day."""
    work = new_work_location(spark, "stream-arrivals")
    ingest.start_arrival_counts(_lines(spark, root), f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return read_or_empty(spark, f"{work}/counts", ingest.ARRIVAL_COUNTS_SCHEMA)


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Meter-days with lines that landed late."""
    work = new_work_location(spark, "stream-late")
    ingest.start_late_arrivals(_lines(spark, root), f"{work}/late", f"{work}/checkpoint").awaitTermination()
    return ingest.read_late_arrivals(spark, f"{work}/late")
