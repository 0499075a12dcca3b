"""The daily look-back: per roster meter, usage on each of ``count`` steps before an anchor.

Step ``k`` (1..count) is the day ``anchor - k * increment``; the anchor day is
never included. Increment 1 gives the previous ``count`` days, increment 7 the
same weekday over the previous ``count`` weeks.

The spine is generated per roster pair with ``explode(sequence(1, count))`` —
no join and no shuffle. Readings are filtered to the step dates before they are
summed, so when they come from a table partitioned by usage date only the
needed partitions are scanned; the daily totals are then attached to the
spine with one equi-join on ``(esiid, period_date)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.formatting import weekday_name
from wattline.functions.parsing import TEMP_TYPE, USAGE_TYPE
from wattline.operators.usage import SUM_TYPE, daily_usage


def _check(count: int, increment: int) -> None:
    if count < 1 or increment < 1:
        raise ValueError("count and increment must both be at least 1")


def _as_date(anchor: str | dt.date) -> dt.date:
    return anchor if isinstance(anchor, dt.date) else dt.date.fromisoformat(str(anchor))


def lookback_bounds(anchor: str | dt.date, count: int, increment: int = 1) -> tuple[dt.date, dt.date]:
    """The inclusive window: ``anchor - count * increment`` to ``anchor - 1`` day."""
    _check(count, increment)
    a = _as_date(anchor)
    return a - dt.timedelta(days=count * increment), a - dt.timedelta(days=1)


def step_date_filter(date_col: Column, anchor: str | dt.date, count: int, increment: int = 1) -> Column:
    """True for dates that are a look-back step; prunes date partitions of the scan."""
    first, last = lookback_bounds(anchor, count, increment)
    in_window = date_col.between(F.lit(first), F.lit(last))
    if increment == 1:
        return in_window
    a = _as_date(anchor)
    return in_window & (F.date_diff(F.lit(a), date_col) % increment == 0)


def lookback_spine(pairs: DataFrame, anchor: str | dt.date, count: int = 60, increment: int = 1) -> DataFrame:
    """Every roster pair crossed with steps 1..count: ``date_key`` and ``period_date``."""
    _check(count, increment)
    a = _as_date(anchor)
    steps = pairs.select("esiid", "account_id", F.explode(F.sequence(F.lit(1), F.lit(count))).alias("date_key"))
    return steps.select(
        "esiid",
        "account_id",
        F.col("date_key").cast("int").alias("date_key"),
        F.date_sub(F.lit(a), (F.col("date_key") * increment).cast("int")).alias("period_date"),
    )


def window_daily_usage(readings: DataFrame, anchor: str | dt.date, count: int, increment: int = 1) -> DataFrame:
    """Daily totals restricted to the look-back step dates (filter before aggregating)."""
    return daily_usage(readings.where(step_date_filter(F.col("usage_date"), anchor, count, increment)))


def join_daily_usage(spine: DataFrame, daily: DataFrame) -> DataFrame:
    """Attach each step's daily usage to the spine; 0 where the meter has no readings."""
    d = daily.select("esiid", F.col("usage_date").alias("period_date"), F.col("usage").alias("_usage"))
    joined = spine.join(d, ["esiid", "period_date"], "left")
    return joined.select(
        "esiid",
        "account_id",
        "date_key",
        "period_date",
        F.coalesce(F.col("_usage"), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE).alias("usage"),
        F.col("_usage").isNotNull().alias("has_readings"),
    )


def lookback_summary(
    readings: DataFrame, pairs: DataFrame, anchor: str | dt.date, count: int = 60, increment: int = 1
) -> DataFrame:
    """Exactly ``count`` summary rows per roster pair; usage rounded once, half-even, to 3 places."""
    spine = lookback_spine(pairs, anchor, count, increment)
    joined = join_daily_usage(spine, window_daily_usage(readings, anchor, count, increment))
    return joined.select(
        "esiid",
        "account_id",
        "date_key",
        "period_date",
        F.bround("usage", 3).cast(USAGE_TYPE).alias("usage"),
        F.lit(None).cast(TEMP_TYPE).alias("avg_temp"),
    )


def weekday_average(
    readings: DataFrame, pairs: DataFrame, anchor: str | dt.date, count: int = 4
) -> DataFrame:
    """Per roster pair, the mean rounded usage over ``count`` same-weekday steps.

    Weeks without readings count as zero: the total is divided by ``count``,
    not by the number of weeks with data.
    """
    a = _as_date(anchor)
    summary = lookback_summary(readings, pairs, a, count, 7)
    return summary.groupBy("esiid", "account_id").agg(
        (F.sum("usage").cast("double") / F.lit(float(count))).alias("avg_usage")
    ).select(
        "esiid",
        "account_id",
        F.lit(a).alias("anchor_date"),
        weekday_name(F.lit(a)).alias("weekday"),
        "avg_usage",
    )


def weather_gaps(spine: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Spine rows without a known temperature: ``no_row`` or ``unknown``."""
    temps = weather_days.select("esiid", "period_date", F.lit(True).alias("_row"), F.col("avg_temp").alias("_t"))
    joined = spine.join(temps, ["esiid", "period_date"], "left")
    return joined.where(F.col("_t").isNull()).select(
        "esiid",
        "account_id",
        "date_key",
        "period_date",
        F.when(F.col("_row").isNull(), F.lit("no_row")).otherwise(F.lit("unknown")).alias("reason"),
    )


# Reference SQL (DuckDB dialect) for the tests: anchor 2024-03-01, 60 daily steps.
def _over_inputs(select: str, inc: int = 1, count: int = 60) -> str:
    from wattline.operators.readings import READINGS_CTES
    from wattline.operators.roster import ROSTER_PAIRS_CTE, WEATHER_ROWS_CTE
    from wattline.operators.usage import DAILY_USAGE_CTE

    spine = """spine AS (
  SELECT p.esiid, p.account_id, CAST(k AS INTEGER) AS date_key, CAST(DATE '2024-03-01' - CAST(k * __INC__ AS INTEGER) AS DATE) AS period_date
  FROM pairs p, range(1, __COUNT__ + 1) t(k))"""
    spine = spine.replace("__INC__", str(inc)).replace("__COUNT__", str(count))
    return (
        READINGS_CTES + ",\n" + DAILY_USAGE_CTE + ",\n" + ROSTER_PAIRS_CTE + ",\n" + WEATHER_ROWS_CTE + ",\n" + spine + "\n" + select
    )


LOOKBACK_SPINE_SQL = _over_inputs("SELECT * FROM spine")

JOIN_DAILY_USAGE_SQL = _over_inputs(
    """SELECT s.esiid, s.account_id, s.date_key, s.period_date, coalesce(d.usage, 0) AS usage, d.usage IS NOT NULL AS has_readings
FROM spine s LEFT JOIN daily d ON d.esiid = s.esiid AND d.usage_date = s.period_date"""
)

LOOKBACK_SUMMARY_SQL = _over_inputs(
    """SELECT s.esiid, s.account_id, s.date_key, s.period_date,
       CAST(round_even(coalesce(d.usage, 0), 3) AS DECIMAL(18,3)) AS usage, CAST(NULL AS DECIMAL(5,1)) AS avg_temp
FROM spine s LEFT JOIN daily d ON d.esiid = s.esiid AND d.usage_date = s.period_date"""
)

WEEKDAY_AVERAGE_SQL = _over_inputs(
    """SELECT s.esiid, s.account_id, DATE '2024-03-01' AS anchor_date, 'Friday' AS weekday,
       CAST(sum(CAST(round_even(coalesce(d.usage, 0), 3) AS DECIMAL(18,3))) AS DOUBLE) / 4 AS avg_usage
FROM spine s LEFT JOIN daily d ON d.esiid = s.esiid AND d.usage_date = s.period_date
GROUP BY s.esiid, s.account_id""",
    inc=7,
    count=4,
)

USAGE_REPORT_SQL = _over_inputs(
    """SELECT s.esiid, s.account_id, s.date_key, s.period_date,
       CAST(round_even(coalesce(d.usage, 0), 3) AS DECIMAL(18,3)) AS usage,
       CAST(coalesce(w.avg_temp, -999) AS DECIMAL(5,1)) AS avg_temp
FROM spine s LEFT JOIN daily d ON d.esiid = s.esiid AND d.usage_date = s.period_date
LEFT JOIN weather_days w ON w.esiid = s.esiid AND w.period_date = s.period_date"""
)

WEATHER_GAPS_SQL = _over_inputs(
    """SELECT s.esiid, s.account_id, s.date_key, s.period_date,
       CASE WHEN w.esiid IS NULL THEN 'no_row' ELSE 'unknown' END AS reason
FROM spine s LEFT JOIN weather_days w ON w.esiid = s.esiid AND w.period_date = s.period_date
WHERE w.avg_temp IS NULL"""
)


def _lookback_store_sql() -> str:
    from wattline.operators.summary import SUMMARY_STORE_CTE

    return _over_inputs(
        """, run AS (
  SELECT esiid, period_date, arg_max(date_key, account_id) AS date_key, arg_max(usage, account_id) AS usage,
         CAST(NULL AS DECIMAL(5,1)) AS avg_temp, max(account_id) AS account_id
  FROM (SELECT s.esiid, s.account_id, s.date_key, s.period_date,
               CAST(round_even(coalesce(d.usage, 0), 3) AS DECIMAL(18,3)) AS usage
        FROM spine s LEFT JOIN daily d ON d.esiid = s.esiid AND d.usage_date = s.period_date)
  GROUP BY esiid, period_date),
"""
        + SUMMARY_STORE_CTE
        + """
SELECT *, 'run' AS source FROM run
UNION ALL
SELECT *, 'store' AS source FROM summary_store st
WHERE NOT EXISTS (SELECT 1 FROM run r WHERE r.esiid = st.esiid AND r.period_date = st.period_date)"""
    )


LOOKBACK_TO_SUMMARY_STORE_SQL = _lookback_store_sql()
