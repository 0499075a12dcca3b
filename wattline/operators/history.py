"""Every value an interval ever had, and when it was known.

The readings table keeps the latest value only. The history keeps a version per change, with the moment
it became known and the moment the next one replaced it, so any past state can be read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.readings import GROUP_KEY, KEY

VERSION_COLUMNS = [*KEY, "version", "usage_kwh", "flag", "known_from", "known_to"]


def reading_versions(rows: DataFrame) -> DataFrame:
    """Versions of every reading, from rows in table form (stored rows without an arrival time come first).

    Of a reading's lines that arrived at one moment the last counts, and a line that repeats the energy and flag before it
    adds no version. All windows hold the rows of one quarter-hour and share one shuffle and sort.
    ``file_name`` and ``line_no`` say which line began a version.
    """
    at_once = Window.partitionBy(*GROUP_KEY, "received_at").orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    last = rows.withColumn("_place", F.row_number().over(at_once)).where(F.col("_place") == 1)
    entries = last.select(*GROUP_KEY, F.col("received_at").alias("known_from"), "usage_kwh", "flag", "file_name", "line_no")
    in_time = Window.partitionBy(*GROUP_KEY).orderBy(F.col("known_from").asc_nulls_first())
    value = F.struct("usage_kwh", "flag")
    changes = entries.withColumn("before", F.lag(value).over(in_time)).where(~F.col("before").eqNullSafe(value)).drop("before")
    return changes.select(
        *GROUP_KEY,
        F.row_number().over(in_time).alias("version"),
        "usage_kwh",
        "flag",
        "known_from",
        F.lead("known_from").over(in_time).alias("known_to"),
        "file_name",
        "line_no",
    )


def readings_as_known(versions: DataFrame, moment: str | dt.datetime) -> DataFrame:
    """The readings as they were known at a moment: one version per reading that existed then."""
    at = F.lit(str(moment)).cast("timestamp_ntz")
    begun = F.col("known_from").isNull() | (F.col("known_from") <= at)
    return versions.where(begun & (F.col("known_to").isNull() | (F.col("known_to") > at)))


# Reference SQL (DuckDB dialect) for the tests.
def _history_sql() -> str:
    from wattline.operators.readings import READINGS_CTES

    return (
        READINGS_CTES
        + """,
entries AS (
  SELECT esiid, start_ts, usage_kwh, flag, NULL AS known_from FROM store_readings
  UNION ALL
  SELECT esiid, start_ts, usage_kwh, flag, received_at FROM parsed_lines WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY esiid, start_ts, received_at ORDER BY file_name DESC, line_no DESC) = 1),
compared AS (
  SELECT *, row_number() OVER w AS place, lag(usage_kwh) OVER w AS kwh_before, lag(flag) OVER w AS flag_before
  FROM entries WINDOW w AS (PARTITION BY esiid, start_ts ORDER BY known_from NULLS FIRST))
SELECT esiid, start_ts, row_number() OVER w AS version, usage_kwh, flag, known_from, lead(known_from) OVER w AS known_to
FROM compared
WHERE place = 1 OR usage_kwh IS DISTINCT FROM kwh_before OR flag IS DISTINCT FROM flag_before
WINDOW w AS (PARTITION BY esiid, start_ts ORDER BY known_from NULLS FIRST)"""
    )


READING_HISTORY_SQL = _history_sql()
