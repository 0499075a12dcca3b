"""Energy roll-ups over the readings: per day, month, hour, daypart, account and meter.

All of these are hash aggregations on keys that include the usage date (or the
meter alone with a map-side partial aggregate), so a single heavy meter never
lands in one task as raw rows. Window functions are used only over daily rows,
whose count per meter is bounded by the calendar, never by the number of lines
a meter sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.formatting import weekday_name
from wattline.operators.intervals import flag_count_columns

SUM_TYPE = "decimal(28,6)"


def kwh_or_zero(c: Column | None = None) -> Column:
    """A missing kWh (``usage_kwh`` by default) counts as zero energy."""
    return F.coalesce(F.col("usage_kwh") if c is None else c, F.lit(0).cast("decimal(18,6)"))


def daily_usage(readings: DataFrame) -> DataFrame:
    """Exact energy per meter and day, whatever the read flag, with reading counts."""
    return readings.groupBy("esiid", "usage_date").agg(
        F.sum(kwh_or_zero()).cast(SUM_TYPE).alias("usage"),
        F.count(F.lit(1)).alias("intervals"),
        *flag_count_columns(),
    )


def monthly_usage(readings: DataFrame) -> DataFrame:
    """Energy per meter and calendar month, with day and interval coverage."""
    return readings.groupBy("esiid", F.trunc("usage_date", "month").alias("month_start")).agg(
        F.sum(kwh_or_zero()).cast(SUM_TYPE).alias("usage"),
        F.count_distinct("usage_date").alias("days"),
        F.count(F.lit(1)).alias("intervals"),
        F.sum(F.when(F.col("read_flag") == F.lit("estimated"), kwh_or_zero()).otherwise(F.lit(0).cast("decimal(18,6)")))
        .cast(SUM_TYPE)
        .alias("estimated_kwh"),
    )


def consumption_bands(
    readings: DataFrame, on_peak: tuple[int, int] = (60, 83), shoulder: tuple[tuple[int, int], ...] = ((24, 59), (84, 87))
) -> DataFrame:
    """Energy per meter and month by time of use; dayparts in neither band are off-peak.

    By default on-peak is 15:00 to 21:00 and off-peak 22:00 to 6:00, every day of the week.
    """
    part = F.col("daypart")
    peak = part.between(*on_peak)
    middle = F.lit(False)
    for first, last in shoulder:
        middle = middle | part.between(first, last)

    def energy(band: Column, name: str) -> Column:
        return F.sum(F.when(band, kwh_or_zero()).otherwise(F.lit(0))).cast(SUM_TYPE).alias(name)

    return readings.groupBy("esiid", F.trunc("usage_date", "month").alias("month_start")).agg(
        energy(peak, "on_peak_kwh"), energy(~peak & middle, "shoulder_kwh"), energy(~peak & ~middle, "off_peak_kwh")
    )


def hourly_usage(readings: DataFrame) -> DataFrame:
    """Energy per meter, day and clock hour (daypart div 4)."""
    return readings.groupBy("esiid", "usage_date", (F.col("daypart") / 4).cast("int").alias("hour")).agg(
        F.sum(kwh_or_zero()).cast(SUM_TYPE).alias("usage"),
        F.count(F.lit(1)).cast("int").alias("intervals"),
    )


def system_load_by_daypart(readings: DataFrame) -> DataFrame:
    """The aggregate load curve: all meters' energy per day and quarter-hour."""
    return readings.groupBy("usage_date", "daypart").agg(
        F.sum(kwh_or_zero()).cast(SUM_TYPE).alias("total_kwh"),
        F.count_distinct("esiid").alias("meters"),
    )


def account_daily_usage(daily: DataFrame, roster: DataFrame) -> DataFrame:
    """Daily energy per customer account over the account's roster meters.

    The roster is joined on the meter id; adaptive execution broadcasts it when
    it is small and falls back to a shuffle join when it is not.
    """
    return (
        daily.join(roster.select("esiid", "account_id"), "esiid")
        .groupBy("account_id", "usage_date")
        .agg(F.sum("usage").cast(SUM_TYPE).alias("usage"), F.count_distinct("esiid").alias("meters"))
    )


def _by_meter_date() -> Window:
    return Window.partitionBy("esiid").orderBy(F.unix_date(F.col("usage_date")))


def rolling_7day_usage(daily: DataFrame) -> DataFrame:
    """Per meter-day, energy over that day and the six calendar days before it."""
    w = _by_meter_date().rangeBetween(-6, 0)
    return daily.select(
        "esiid",
        "usage_date",
        F.sum("usage").over(w).cast(SUM_TYPE).alias("usage_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_data"),
    )


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Per meter-day, the change from the previous calendar day (NULL if that day is absent)."""
    w = _by_meter_date()
    prev_date = F.lag("usage_date").over(w)
    prev_usage = F.lag("usage").over(w)
    with_prev = daily.select(
        "esiid",
        "usage_date",
        "usage",
        F.when(F.date_diff(F.col("usage_date"), prev_date) == 1, prev_usage).alias("previous_usage"),
    )
    return with_prev.withColumn("change", (F.col("usage") - F.col("previous_usage")).cast("decimal(29,6)"))


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Per meter and weekday, average daily energy over the days with data."""
    return (
        daily.groupBy("esiid", weekday_name(F.col("usage_date")).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("days"), F.sum("usage").alias("_total"))
        .select("esiid", "weekday", "days", (F.col("_total").cast("double") / F.col("days")).alias("avg_usage"))
    )


def peak_day_per_meter(daily: DataFrame) -> DataFrame:
    """Each meter's highest-usage day, the earliest date winning ties."""
    order = F.struct(F.col("usage"), (-F.unix_date(F.col("usage_date"))).alias("earlier"))
    return daily.groupBy("esiid").agg(
        F.max_by("usage_date", order).alias("peak_date"),
        F.max("usage").alias("peak_usage"),
        F.count(F.lit(1)).alias("days"),
    )


def top_meters_by_usage(daily: DataFrame, first: str, last: str, k: int = 10) -> DataFrame:
    """The ``k`` meters with the highest total energy between two dates, inclusive.

    ``orderBy(...).limit(k)`` plans a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no global sort of all meters happens.
    """
    lo, hi = sorted([first, last])
    totals = (
        daily.where(F.col("usage_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
        .groupBy("esiid")
        .agg(F.sum("usage").cast(SUM_TYPE).alias("total_kwh"))
    )
    top = totals.orderBy(F.col("total_kwh").desc(), F.col("esiid").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_kwh").desc(), F.col("esiid").asc()))
    return top.select(rank.cast("int").alias("rank"), "esiid", "total_kwh")


def estimated_share(readings: DataFrame) -> DataFrame:
    """Share of each meter's energy and intervals that come from estimated readings."""
    est = F.col("read_flag") == F.lit("estimated")
    totals = readings.groupBy("esiid").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_if(est).alias("estimated"),
        F.count_if(F.col("read_flag") == F.lit("other")).alias("other"),
        F.sum(kwh_or_zero()).cast(SUM_TYPE).alias("total_kwh"),
        F.sum(F.when(est, kwh_or_zero()).otherwise(F.lit(0).cast("decimal(18,6)"))).cast(SUM_TYPE).alias("estimated_kwh"),
    )
    fraction = F.when(
        F.col("total_kwh") != 0, F.col("estimated_kwh").cast("double") / F.col("total_kwh").cast("double")
    )
    return totals.withColumn("estimated_fraction", fraction)


def interval_completeness(readings: DataFrame) -> DataFrame:
    """Per meter-day, the quarter-hours present and the sorted list of missing ones."""
    per_day = readings.groupBy("esiid", "usage_date").agg(
        F.collect_set("daypart").alias("_present"),
        F.min("daypart").alias("first_daypart"),
        F.max("daypart").alias("last_daypart"),
    )
    all_parts = F.sequence(F.lit(0), F.lit(95))
    return per_day.select(
        "esiid",
        "usage_date",
        F.size("_present").cast("int").alias("present"),
        F.array_sort(F.array_except(all_parts, F.col("_present"))).alias("missing"),
        "first_daypart",
        "last_daypart",
    )


def meter_day_profile(readings: DataFrame) -> DataFrame:
    """Each meter-day as a 96-slot load shape; NULL where a quarter-hour has no kWh.

    A meter-day holds at most a few hundred readings, so the per-day list is
    bounded. If two readings start within one quarter-hour the earlier start
    fills the slot. An empty entry per slot, sorted behind its readings, stands in for
    missing ones, so one pass over the sorted list gives the whole day.
    """
    entry = F.struct("daypart", F.lit(False).alias("empty"), "start_ts", "usage_kwh")
    empty = F.array(
        *[
            F.struct(
                F.lit(p).alias("daypart"),
                F.lit(True).alias("empty"),
                F.lit(None).cast("timestamp_ntz").alias("start_ts"),
                F.lit(None).cast(readings.schema["usage_kwh"].dataType).alias("usage_kwh"),
            )
            for p in range(96)
        ]
    )
    per_day = readings.groupBy("esiid", "usage_date").agg(F.collect_list(entry).alias("_r"))
    per_day = per_day.select("esiid", "usage_date", F.explode(F.array(F.sort_array(F.concat("_r", empty)))).alias("_r"))
    first_per_slot = F.filter(
        F.col("_r"), lambda e, i: (i == 0) | (e["daypart"] != F.col("_r")[i - 1]["daypart"])
    )
    profile = F.transform(first_per_slot, lambda e: e["usage_kwh"])
    per_day = per_day.select("esiid", "usage_date", F.explode(F.array(profile)).alias("profile"))
    return per_day.select("esiid", "usage_date", "profile").withColumn(
        "present", F.size(F.filter("profile", lambda x: x.isNotNull())).cast("int")
    )


# Reference SQL (DuckDB dialect) for the tests, built on the merged readings.
def _over_readings(select: str) -> str:
    from wattline.operators.readings import READINGS_CTES

    return READINGS_CTES + ",\n" + DAILY_USAGE_CTE + "\n" + select


DAILY_USAGE_CTE = """daily AS (
  SELECT esiid, usage_date, CAST(sum(coalesce(usage_kwh, 0)) AS DECIMAL(28,6)) AS usage,
         count(*) AS intervals,
         count(*) FILTER (WHERE read_flag = 'actual') AS actual,
         count(*) FILTER (WHERE read_flag = 'estimated') AS estimated,
         count(*) FILTER (WHERE read_flag = 'other') AS other
  FROM readings GROUP BY esiid, usage_date)"""

DAILY_USAGE_SQL = _over_readings("SELECT * FROM daily")

MONTHLY_USAGE_SQL = _over_readings(
    """SELECT esiid, CAST(date_trunc('month', usage_date) AS DATE) AS month_start,
       sum(coalesce(usage_kwh, 0)) AS usage, count(DISTINCT usage_date) AS days, count(*) AS intervals,
       coalesce(sum(usage_kwh) FILTER (WHERE read_flag = 'estimated'), 0) AS estimated_kwh
FROM readings GROUP BY 1, 2"""
)

HOURLY_USAGE_SQL = _over_readings(
    """SELECT esiid, usage_date, daypart // 4 AS hour, sum(coalesce(usage_kwh, 0)) AS usage, count(*) AS intervals
FROM readings GROUP BY 1, 2, 3"""
)

SYSTEM_LOAD_BY_DAYPART_SQL = _over_readings(
    """SELECT usage_date, daypart, sum(coalesce(usage_kwh, 0)) AS total_kwh, count(DISTINCT esiid) AS meters
FROM readings GROUP BY 1, 2"""
)

ROLLING_7DAY_USAGE_SQL = _over_readings(
    """SELECT a.esiid, a.usage_date, sum(b.usage) AS usage_7d, count(*) AS days_with_data
FROM daily a JOIN daily b ON a.esiid = b.esiid AND b.usage_date BETWEEN a.usage_date - 6 AND a.usage_date
GROUP BY 1, 2"""
)

DAY_OVER_DAY_CHANGE_SQL = _over_readings(
    """SELECT a.esiid, a.usage_date, a.usage, b.usage AS previous_usage, a.usage - b.usage AS change
FROM daily a LEFT JOIN daily b ON a.esiid = b.esiid AND b.usage_date = a.usage_date - 1"""
)

WEEKDAY_PROFILE_SQL = _over_readings(
    """SELECT esiid, strftime(usage_date, '%A') AS weekday, count(*) AS days,
       CAST(sum(usage) AS DOUBLE) / count(*) AS avg_usage
FROM daily GROUP BY 1, 2"""
)

PEAK_DAY_PER_METER_SQL = _over_readings(
    """SELECT esiid, arg_max(usage_date, (usage, -date_diff('day', DATE '1970-01-01', usage_date))) AS peak_date,
       max(usage) AS peak_usage, count(*) AS days
FROM daily GROUP BY esiid"""
)

TOP_METERS_BY_USAGE_SQL = _over_readings(
    """SELECT CAST(row_number() OVER (ORDER BY total_kwh DESC, esiid) AS INTEGER) AS rank, esiid, total_kwh
FROM (SELECT esiid, sum(usage) AS total_kwh FROM daily
      WHERE usage_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' GROUP BY esiid)
QUALIFY rank <= 10"""
)

ESTIMATED_SHARE_SQL = _over_readings(
    """SELECT *, CASE WHEN total_kwh <> 0 THEN CAST(estimated_kwh AS DOUBLE) / CAST(total_kwh AS DOUBLE) END AS estimated_fraction
FROM (SELECT esiid, count(*) AS intervals,
             count(*) FILTER (WHERE read_flag = 'estimated') AS estimated,
             count(*) FILTER (WHERE read_flag = 'other') AS other,
             sum(coalesce(usage_kwh, 0)) AS total_kwh,
             coalesce(sum(usage_kwh) FILTER (WHERE read_flag = 'estimated'), 0) AS estimated_kwh
      FROM readings GROUP BY esiid)"""
)

INTERVAL_COMPLETENESS_SQL = _over_readings(
    """SELECT esiid, usage_date, count(DISTINCT daypart) AS present,
       list_sort(list_filter(range(0, 96), lambda p: NOT list_contains(list(daypart), p))) AS missing,
       min(daypart) AS first_daypart, max(daypart) AS last_daypart
FROM readings GROUP BY esiid, usage_date"""
)

METER_DAY_PROFILE_SQL = _over_readings(
    """SELECT esiid, usage_date,
       list_transform(range(0, 96), lambda p: list_filter(list(usage_kwh ORDER BY start_ts), lambda x, i: list(daypart ORDER BY start_ts)[i] = p)[1]) AS profile,
       count(DISTINCT daypart) FILTER (WHERE usage_kwh IS NOT NULL) AS present
FROM readings GROUP BY esiid, usage_date"""
)
