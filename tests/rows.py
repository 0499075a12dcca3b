"""Small hand-built inputs in the shape of the raw tables (all values are invented)."""

from __future__ import annotations

import datetime as dt

from wattline.sources.tables import (
    CUSTOMER_ROSTER_SCHEMA,
    DAILY_SUMMARY_SCHEMA,
    DAILY_WEATHER_SCHEMA,
    INTERVAL_LINES_SCHEMA,
    METER_READINGS_SCHEMA,
)


def lines_df(spark, texts, file_name="f1.csv", received=dt.datetime(2024, 1, 2, 8, 0), first_id=1):
    rows = [(first_id + i, file_name, i + 1, received, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, INTERVAL_LINES_SCHEMA)


def empty_store(spark):
    return spark.createDataFrame([], METER_READINGS_SCHEMA)


def roster_df(spark, pairs):
    return spark.createDataFrame(pairs, CUSTOMER_ROSTER_SCHEMA)


def weather_df(spark, rows):
    return spark.createDataFrame(rows, DAILY_WEATHER_SCHEMA)


def summary_df(spark, rows):
    return spark.createDataFrame(rows, DAILY_SUMMARY_SCHEMA)
