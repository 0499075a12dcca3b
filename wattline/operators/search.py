"""Searches over the readings by meter, date, daypart and kWh, and the daypart extremes.

Every search is a ``where`` on typed columns, so against the partitioned
readings table the date predicate prunes partitions and the meter predicate is
pushed into the Parquet scan. The same call serves the keyed lookup (one meter)
and the scan (all meters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.formatting import reading_key, source_date, warehouse_date, weekday_name
from wattline.functions.parsing import KWH_TYPE
from wattline.operators.usage import kwh_or_zero

SHORT_COLUMNS = ["esiid", "start_ts", "daypart", "usage_kwh", "read_flag"]


def _day(date: str):
    return F.lit(date).cast("date")


def search_readings(
    readings: DataFrame,
    meters: list[str] | None = None,
    first_date: str | None = None,
    last_date: str | None = None,
    first_daypart: int | None = None,
    last_daypart: int | None = None,
    lowest_kwh: str | None = None,
    highest_kwh: str | None = None,
) -> DataFrame:
    """Readings that meet every given condition; ranges are inclusive and an absent one restricts nothing."""
    rows = readings if meters is None else readings.where(F.col("esiid").isin(meters))
    for column, low, high, kind in (
        ("usage_date", first_date, last_date, "date"),
        ("daypart", first_daypart, last_daypart, "int"),
        ("usage_kwh", lowest_kwh, highest_kwh, KWH_TYPE),
    ):
        if low is not None:
            rows = rows.where(F.col(column) >= F.lit(str(low)).cast(kind))
        if high is not None:
            rows = rows.where(F.col(column) <= F.lit(str(high)).cast(kind))
    return rows.select("esiid", "start_ts", "usage_date", "daypart", "end_time", "usage_kwh", "flag", "read_flag")


def search_meter_day(readings: DataFrame, esiid: str, date: str) -> DataFrame:
    """One meter's readings on one day, whatever the read flag."""
    return readings.where((F.col("esiid") == F.lit(esiid)) & (F.col("usage_date") == _day(date))).select(
        "esiid", "start_ts", "usage_date", "daypart", "end_time", "usage_kwh", "flag", "read_flag"
    )


def search_day(readings: DataFrame, date: str) -> DataFrame:
    """All meters' readings on one usage day."""
    return readings.where(F.col("usage_date") == _day(date)).select(*SHORT_COLUMNS)


def search_date_range(readings: DataFrame, first: str, last: str, esiid: str | None = None) -> DataFrame:
    """Readings between two dates, inclusive, compared as dates; optionally one meter."""
    lo, hi = sorted([first, last])
    cond = F.col("usage_date").between(_day(lo), _day(hi))
    if esiid is not None:
        cond = cond & (F.col("esiid") == F.lit(esiid))
    return readings.where(cond).select("esiid", "start_ts", "usage_date", "daypart", "usage_kwh", "read_flag")


def search_daypart(readings: DataFrame, esiid: str, date: str, part: int) -> DataFrame:
    """The reading of one meter for one date and quarter-hour daypart."""
    return search_daypart_range(readings, esiid, date, part, part)


def search_daypart_range(readings: DataFrame, esiid: str, date: str, first: int, last: int) -> DataFrame:
    """One meter's readings on a date between two dayparts, inclusive."""
    lo, hi = sorted([first, last])
    return readings.where(
        (F.col("esiid") == F.lit(esiid)) & (F.col("usage_date") == _day(date)) & F.col("daypart").between(lo, hi)
    ).select(*SHORT_COLUMNS)


def search_kwh_range(readings: DataFrame, esiid: str, date: str, low: str, high: str) -> DataFrame:
    """One meter's dayparts on a date whose kWh lies in a range, compared as exact decimals."""
    lo = F.lit(str(low)).cast(KWH_TYPE)
    hi = F.lit(str(high)).cast(KWH_TYPE)
    return readings.where(
        (F.col("esiid") == F.lit(esiid))
        & (F.col("usage_date") == _day(date))
        & (F.col("usage_kwh") >= F.least(lo, hi))
        & (F.col("usage_kwh") <= F.greatest(lo, hi))
    ).select(*SHORT_COLUMNS)


def _extreme_daypart(readings: DataFrame, highest: bool) -> DataFrame:
    known = readings.where(F.col("usage_kwh").isNotNull())
    # Ties go to the earliest daypart: order by kWh, then by the negated daypart.
    kwh = F.col("usage_kwh") if highest else -F.col("usage_kwh")
    order = F.struct(kwh.alias("k"), (-F.col("daypart")).alias("earlier"))
    prefix = "max" if highest else "min"
    return known.groupBy("esiid", "usage_date").agg(
        F.max_by("daypart", order).alias(f"{prefix}_daypart"),
        (F.max("usage_kwh") if highest else F.min("usage_kwh")).alias(f"{prefix}_kwh"),
        F.count(F.lit(1)).alias("intervals"),
    )


def min_daypart(readings: DataFrame) -> DataFrame:
    """Per meter-day, the lowest-kWh daypart (earliest on ties)."""
    return _extreme_daypart(readings, highest=False)


def max_daypart(readings: DataFrame) -> DataFrame:
    """Per meter-day, the peak daypart (earliest on ties)."""
    return _extreme_daypart(readings, highest=True)


def daily_peak_and_base(readings: DataFrame) -> DataFrame:
    """Per meter-day: total energy, peak and base dayparts, and the load factor.

    Daily totals and both extremes come from one aggregation keyed by meter
    and day, so the readings are shuffled once.
    """
    known = F.col("usage_kwh").isNotNull()
    peak_order = F.when(known, F.struct(F.col("usage_kwh").alias("k"), (-F.col("daypart")).alias("e")))
    base_order = F.when(known, F.struct((-F.col("usage_kwh")).alias("k"), (-F.col("daypart")).alias("e")))
    per_day = readings.groupBy("esiid", "usage_date").agg(
        F.sum(kwh_or_zero()).cast("decimal(28,6)").alias("usage"),
        F.max_by("daypart", peak_order).alias("max_daypart"),
        F.max("usage_kwh").alias("max_kwh"),
        F.max_by("daypart", base_order).alias("min_daypart"),
        F.min("usage_kwh").alias("min_kwh"),
        F.count_if(known).alias("known_intervals"),
    )
    load_factor = F.when(
        F.col("max_kwh") > 0,
        F.col("usage").cast("double") / (F.col("known_intervals").cast("double") * F.col("max_kwh").cast("double")),
    )
    return per_day.where(F.col("known_intervals") > 0).select(
        "esiid", "usage_date", "usage", "max_daypart", "max_kwh", "min_daypart", "min_kwh", load_factor.alias("load_factor")
    )


def project_usage(readings: DataFrame) -> DataFrame:
    """The look-back's columns: meter, date, start minute and kWh (missing kWh as 0)."""
    minute = (F.hour("start_ts") * 60 + F.minute("start_ts")).cast("int")
    return readings.select("esiid", "usage_date", minute.alias("start_minute"), kwh_or_zero().alias("usage_kwh"))


def legacy_reading_keys(readings: DataFrame) -> DataFrame:
    """Each reading's legacy store key and its dates in the source text forms."""
    return readings.select(
        "esiid",
        "start_ts",
        reading_key(F.col("start_ts")).alias("usage_date_time"),
        source_date(F.col("usage_date")).alias("source_date"),
        warehouse_date(F.col("usage_date")).alias("warehouse_date"),
        weekday_name(F.col("usage_date")).alias("weekday"),
    )


# Reference SQL (DuckDB dialect) for the tests.
def _over_readings(select: str) -> str:
    from wattline.operators.readings import READINGS_CTES

    return READINGS_CTES + "\n" + select


SEARCH_METER_DAY_SQL = _over_readings(
    """SELECT esiid, start_ts, usage_date, daypart, end_time, usage_kwh, flag, read_flag FROM readings
WHERE esiid = '70499900000000007' AND usage_date = DATE '2024-02-29'"""
)
SEARCH_DAY_SQL = _over_readings(
    "SELECT esiid, start_ts, daypart, usage_kwh, read_flag FROM readings WHERE usage_date = DATE '2024-02-29'"
)
SEARCH_DATE_RANGE_SQL = _over_readings(
    """SELECT esiid, start_ts, usage_date, daypart, usage_kwh, read_flag FROM readings
WHERE usage_date BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'"""
)
SEARCH_DAYPART_SQL = _over_readings(
    """SELECT esiid, start_ts, daypart, usage_kwh, read_flag FROM readings
WHERE esiid = '70499900000000007' AND usage_date = DATE '2024-02-29' AND daypart = 70"""
)
SEARCH_DAYPART_RANGE_SQL = _over_readings(
    """SELECT esiid, start_ts, daypart, usage_kwh, read_flag FROM readings
WHERE esiid = '70499900000000007' AND usage_date = DATE '2024-02-29' AND daypart BETWEEN 64 AND 79"""
)
SEARCH_KWH_RANGE_SQL = _over_readings(
    """SELECT esiid, start_ts, daypart, usage_kwh, read_flag FROM readings
WHERE esiid = '70499900000000007' AND usage_date = DATE '2024-02-29' AND usage_kwh BETWEEN 10 AND 20"""
)
MIN_DAYPART_SQL = _over_readings(
    """SELECT esiid, usage_date, arg_min(daypart, (usage_kwh, daypart)) AS min_daypart, min(usage_kwh) AS min_kwh,
       count(*) AS intervals
FROM readings WHERE usage_kwh IS NOT NULL GROUP BY esiid, usage_date"""
)
MAX_DAYPART_SQL = _over_readings(
    """SELECT esiid, usage_date, arg_max(daypart, (usage_kwh, -daypart)) AS max_daypart, max(usage_kwh) AS max_kwh,
       count(*) AS intervals
FROM readings WHERE usage_kwh IS NOT NULL GROUP BY esiid, usage_date"""
)
DAILY_PEAK_AND_BASE_SQL = _over_readings(
    """SELECT esiid, usage_date, usage, max_daypart, max_kwh, min_daypart, min_kwh,
       CASE WHEN max_kwh > 0 THEN CAST(usage AS DOUBLE) / (n * CAST(max_kwh AS DOUBLE)) END AS load_factor
FROM (SELECT esiid, usage_date, sum(coalesce(usage_kwh, 0)) AS usage,
             arg_max(daypart, (usage_kwh, -daypart)) FILTER (WHERE usage_kwh IS NOT NULL) AS max_daypart,
             max(usage_kwh) AS max_kwh,
             arg_min(daypart, (usage_kwh, daypart)) FILTER (WHERE usage_kwh IS NOT NULL) AS min_daypart,
             min(usage_kwh) AS min_kwh, count(usage_kwh) AS n
      FROM readings GROUP BY esiid, usage_date)
WHERE n > 0"""
)
PROJECT_USAGE_SQL = _over_readings(
    """SELECT esiid, usage_date, CAST(hour(start_ts) * 60 + minute(start_ts) AS INTEGER) AS start_minute,
       coalesce(usage_kwh, 0) AS usage_kwh FROM readings"""
)
LEGACY_READING_KEYS_SQL = _over_readings(
    """SELECT esiid, start_ts, strftime(start_ts, '%-m/%-d/%Y %-H:%M') AS usage_date_time,
       strftime(usage_date, '%-m/%-d/%Y') AS source_date, strftime(usage_date, '%Y/%m/%d') AS warehouse_date,
       strftime(usage_date, '%A') AS weekday FROM readings"""
)
