"""Shared, lazily built inputs of the jobs over one table directory.

Each property is a DataFrame plan, not a result: nothing runs until a job
writes or collects, and Catalyst prunes whatever a job does not use. Only the input's row
counts are looked up before, in the file footers, so that a task's share of the readings stays the same on larger inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import intervals, readings, roster, summary, usage
from wattline.session import sorting_parts
from wattline.sources.tables import Tables


class MeterInputs:
    """Typed views over the raw tables of a directory (``<root>/<table>.parquet``).

    With ``readings_table`` the current readings come from that stored,
    date-partitioned table (kept up to date by the ingest jobs), so reports
    scan only the dates they filter on instead of merging every line again.
    """

    def __init__(self, spark: SparkSession, root: str, readings_table: str | None = None):
        self.spark = spark
        self.root = root
        self.readings_table = readings_table
        self.tables = Tables(spark, root)

    @cached_property
    def parsed_lines(self) -> DataFrame:
        """Every interval line with typed fields or its reject reason, plus its metadata."""
        return intervals.parse_lines(self.tables.interval_lines)

    @cached_property
    def partitions(self) -> int | None:
        """Parts to merge the readings in, or None if the session's number is enough."""
        return sorting_parts(self.spark, self.tables.interval_lines.count() + self.tables.meter_readings.count())

    @cached_property
    def store_readings(self) -> DataFrame:
        """Typed legacy readings, one per meter instant."""
        return readings.read_readings_store(self.tables.meter_readings)

    @cached_property
    def readings(self) -> DataFrame:
        """Current readings: the stored table, or the legacy store with every accepted line merged in."""
        if self.readings_table is not None:
            from wattline.plans.jobs import read_readings_table

            return read_readings_table(self.spark, self.readings_table)
        return readings.current_readings(self.tables.meter_readings, self.parsed_lines, self.partitions)

    @cached_property
    def daily(self) -> DataFrame:
        return usage.daily_usage(self.readings)

    @cached_property
    def pairs(self) -> DataFrame:
        """Distinct cleaned roster pairs."""
        return roster.roster_pairs(self.tables.customer_roster)

    @cached_property
    def weather_days(self) -> DataFrame:
        """One temperature per meter-day (highest known value)."""
        return roster.read_weather(self.tables.daily_weather)

    @cached_property
    def summary_store(self) -> DataFrame:
        return summary.read_summary_store(self.tables.daily_summary)

    @cached_property
    def parsed_summary_lines(self) -> DataFrame:
        return summary.parse_summary_lines(self.tables.summary_lines)
