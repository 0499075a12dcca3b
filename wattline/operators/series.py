"""A gapless quarter-hour series per meter, with estimates from the meter's own comparable days."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.lookback import _as_date
from wattline.operators.quality import lower_median_kwh
from wattline.operators.usage import SUM_TYPE

DAYPARTS = 96
WEEKS_BACK = 4


def skipped_dayparts(first: dt.date, last: dt.date, zone: str) -> list[tuple[dt.date, int]]:
    """(date, daypart) of the quarter-hours between two dates that the clocks of a time zone skip."""
    tz, found = ZoneInfo(zone), []
    for n in range((last - first).days + 1):
        midnight = dt.datetime.combine(first + dt.timedelta(days=n), dt.time())
        if midnight.replace(tzinfo=tz).utcoffset() < (midnight + dt.timedelta(days=1)).replace(tzinfo=tz).utcoffset():
            for part in range(DAYPARTS):
                start = midnight + dt.timedelta(minutes=15 * part)
                if start.replace(tzinfo=tz).astimezone(dt.UTC).astimezone(tz).replace(tzinfo=None) != start:
                    found.append((midnight.date(), part))
    return found


def plausible_readings(readings: DataFrame, spike_factor: int = 20) -> DataFrame:
    """Readings with energy that is neither negative nor above ``spike_factor`` times the meter's lower median."""
    joined = readings.join(lower_median_kwh(readings), "esiid")
    spike = (F.col("median_kwh") > 0) & (F.col("usage_kwh") > F.col("median_kwh") * spike_factor)
    return joined.where((F.col("usage_kwh") >= 0) & ~spike).select(readings.columns)


def complete_interval_series(
    readings: DataFrame, first: str | dt.date, last: str | dt.date, zone: str = "America/Chicago", partitions: int | None = None
) -> DataFrame:
    """Every quarter-hour from a meter's first to its last good day between two dates, with how its energy was found.

    ``method`` is the first that applies: ``read`` (the sum of the good readings), ``look_back`` (the mean of the read values at the same time
    7, 14, 21 and 28 days earlier, as far as there are any), ``daypart`` (the mean of all the
    meter's read values at that time) or ``none``. Estimates use read values only. Quarter-hours that the clocks of ``zone``
    skip give a row only if they were read.

    After the sums per day all steps are windows of one meter, whose rows the calendar bounds, so one shuffle by meter serves them all.
    They see a row per day; the quarter-hours are only spread out at the end, where nothing sorts them. ``partitions``
    is for inputs that need more parts than the session sets.
    """
    first, last = _as_date(first), _as_date(last)
    good = plausible_readings(readings.select("esiid", "usage_date", "daypart", "usage_kwh"))
    read = (
        good.where(F.col("usage_date").between(F.lit(first), F.lit(last)))
        .groupBy("esiid", "usage_date", "daypart")
        .agg(F.sum("usage_kwh").cast(SUM_TYPE).alias("kwh"))
    )
    by_part = F.map_from_entries(F.collect_list(F.struct("daypart", "kwh")))
    days = read.groupBy("esiid", "usage_date").agg(by_part.alias("by_part"))
    days = days.select("esiid", "usage_date", F.transform(F.sequence(F.lit(0), F.lit(DAYPARTS - 1)), lambda p: F.try_element_at("by_part", p)).alias("kwh"))
    days = days.repartition("esiid") if partitions is None else days.repartition(partitions, "esiid")
    of_meter = Window.partitionBy("esiid")
    by_day = of_meter.orderBy("usage_date")

    def usual(part: int) -> Column:
        """The meter's mean energy at a daypart, NULL if it was never read then."""
        known = F.count(F.get("kwh", F.lit(part))).over(of_meter)
        return F.when(known > 0, F.sum(F.get("kwh", F.lit(part))).over(of_meter).cast("double") / known)

    days = days.withColumn("usual", F.array(*[usual(p) for p in range(DAYPARTS)]))
    following = F.date_sub(F.lead("usage_date").over(by_day), 1)
    spans = days.withColumn("until", F.coalesce(following, F.col("usage_date")))
    gapless = spans.select("esiid", F.explode(F.sequence("usage_date", "until")).alias("day"), "usage_date", "kwh", "usual").select(
        "esiid", F.col("day").alias("usage_date"), F.when(F.col("day") == F.col("usage_date"), F.col("kwh")).alias("kwh"), "usual"
    )
    weeks = [F.lag("kwh", 7 * k).over(by_day).alias(f"week{k}") for k in range(1, WEEKS_BACK + 1)]
    slots = gapless.select("*", *weeks).withColumn("daypart", F.explode(F.sequence(F.lit(0), F.lit(DAYPARTS - 1))))

    earlier = F.array_compact(F.array(*[F.get(f"week{k}", F.col("daypart")) for k in range(1, WEEKS_BACK + 1)]))
    total = F.aggregate(earlier, F.lit(0).cast(SUM_TYPE), lambda a, x: (a + x).cast(SUM_TYPE))
    look_back = F.when(F.size(earlier) > 0, total.cast("double") / F.size(earlier))
    cells = slots.select(
        "esiid",
        "usage_date",
        "daypart",
        F.get("kwh", F.col("daypart")).alias("read"),
        look_back.alias("look_back"),
        F.get("usual", F.col("daypart")).alias("usual"),
    )
    method = (
        F.when(F.col("read").isNotNull(), F.lit("read"))
        .when(F.col("look_back").isNotNull(), F.lit("look_back"))
        .when(F.col("usual").isNotNull(), F.lit("daypart"))
        .otherwise(F.lit("none"))
    )
    skipped = F.lit(False)
    for day, part in skipped_dayparts(first, last, zone):
        skipped = skipped | ((F.col("usage_date") == F.lit(day)) & (F.col("daypart") == part))
    return cells.where(F.col("read").isNotNull() | ~skipped).select(
        "esiid", "usage_date", "daypart", F.coalesce(F.col("read").cast("double"), "look_back", "usual").alias("usage_kwh"), method.alias("method")
    )


# Reference SQL (DuckDB dialect) for the tests: 2023-12-01 to 2024-05-31.
def _series_sql() -> str:
    from wattline.operators.quality import IMPLAUSIBLE_READINGS_SQL
    from wattline.operators.readings import READINGS_CTES

    return (
        READINGS_CTES
        + ",\nimplausible AS (SELECT esiid, start_ts FROM ("
        + IMPLAUSIBLE_READINGS_SQL
        + """)),
read AS (
  SELECT esiid, usage_date, daypart, sum(usage_kwh)::DOUBLE AS kwh FROM readings r
  WHERE usage_kwh IS NOT NULL AND usage_date BETWEEN DATE '2023-12-01' AND DATE '2024-05-31'
    AND NOT EXISTS (SELECT 1 FROM implausible i WHERE i.esiid = r.esiid AND i.start_ts = r.start_ts)
  GROUP BY ALL),
slots AS (
  SELECT esiid, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS usage_date
  FROM (SELECT esiid, min(usage_date) AS first, max(usage_date) AS last FROM read GROUP BY esiid)),
usual AS (SELECT esiid, daypart, avg(kwh) AS kwh FROM read GROUP BY ALL),
cells AS (
  SELECT s.esiid, s.usage_date, p::INTEGER AS daypart, r.kwh AS read, u.kwh AS usual,
         coalesce((w1.kwh IS NOT NULL)::INT, 0) + coalesce((w2.kwh IS NOT NULL)::INT, 0) + coalesce((w3.kwh IS NOT NULL)::INT, 0) + coalesce((w4.kwh IS NOT NULL)::INT, 0) AS n,
         coalesce(w1.kwh, 0) + coalesce(w2.kwh, 0) + coalesce(w3.kwh, 0) + coalesce(w4.kwh, 0) AS total
  FROM slots s CROSS JOIN range(0, 96) t(p)
  LEFT JOIN read r ON r.esiid = s.esiid AND r.usage_date = s.usage_date AND r.daypart = p
  LEFT JOIN read w1 ON w1.esiid = s.esiid AND w1.usage_date = s.usage_date - 7 AND w1.daypart = p
  LEFT JOIN read w2 ON w2.esiid = s.esiid AND w2.usage_date = s.usage_date - 14 AND w2.daypart = p
  LEFT JOIN read w3 ON w3.esiid = s.esiid AND w3.usage_date = s.usage_date - 21 AND w3.daypart = p
  LEFT JOIN read w4 ON w4.esiid = s.esiid AND w4.usage_date = s.usage_date - 28 AND w4.daypart = p
  LEFT JOIN usual u ON u.esiid = s.esiid AND u.daypart = p)
SELECT esiid, usage_date, daypart, coalesce(read, CASE WHEN n > 0 THEN total / n END, usual) AS usage_kwh,
       CASE WHEN read IS NOT NULL THEN 'read' WHEN n > 0 THEN 'look_back' WHEN usual IS NOT NULL THEN 'daypart' ELSE 'none' END AS method
FROM cells WHERE read IS NOT NULL OR NOT (usage_date = DATE '2024-03-10' AND daypart BETWEEN 8 AND 11)"""
    )


COMPLETE_INTERVAL_SERIES_SQL = _series_sql()
