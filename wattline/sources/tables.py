"""Reading the named input tables of a table directory.

A table directory holds one Parquet dataset per table, named ``<table>.parquet``:
``interval_lines``, ``meter_readings``, ``daily_summary``, ``summary_lines``,
``customer_roster``, ``daily_weather`` and ``meter_allowlist``. Reads are lazy;
Catalyst pushes filters and column pruning into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas, so nothing is inferred and a missing column fails early.
INTERVAL_LINES_SCHEMA = (
    "line_id BIGINT, file_name STRING, line_no INT, received_at TIMESTAMP_NTZ, line STRING"
)
METER_READINGS_SCHEMA = (
    "esiid STRING, usage_date_time STRING, usage_date STRING, usage_start_time STRING, "
    "usage_end_time STRING, usage_kwh STRING, estimated_actual STRING"
)
DAILY_SUMMARY_SCHEMA = (
    "esiid STRING, period_date STRING, date_key STRING, usage STRING, avg_temp STRING, "
    "account_id STRING"
)
SUMMARY_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING"
CUSTOMER_ROSTER_SCHEMA = "esiid STRING, account_id BIGINT"
DAILY_WEATHER_SCHEMA = "esiid STRING, account_id BIGINT, date_string STRING, avg_temp STRING"
METER_ALLOWLIST_SCHEMA = "list_name STRING, esiid STRING"

TABLE_SCHEMAS = {
    "interval_lines": INTERVAL_LINES_SCHEMA,
    "meter_readings": METER_READINGS_SCHEMA,
    "daily_summary": DAILY_SUMMARY_SCHEMA,
    "summary_lines": SUMMARY_LINES_SCHEMA,
    "customer_roster": CUSTOMER_ROSTER_SCHEMA,
    "daily_weather": DAILY_WEATHER_SCHEMA,
    "meter_allowlist": METER_ALLOWLIST_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the table directory ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the directory ``root`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the input tables of one table directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
