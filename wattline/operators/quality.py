"""Data-quality reports over readings: runs of zeros or stuck values, outliers and gap filling.

Runs are found without a per-meter window over raw readings (a heavy meter
would put all its readings in one task). Instead:

1. a window per ``(esiid, usage_date)`` — at most about a hundred rows — cuts
   each day into run fragments with gaps-and-islands;
2. fragments that touch midnight are stitched across days with a second
   gaps-and-islands pass over fragments only, whose count per meter is
   bounded by its days, not by its readings.

Medians per meter are computed exactly from value counts (one row per
distinct value of a meter) rather than by collecting a meter's readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.parsing import KWH_TYPE

QUARTER_HOUR_MINUTES = 15


def _wall_minutes(ts: Column) -> Column:
    """Minutes since 1970-01-01 00:00 on the wall clock, with no time zone applied.

    Readings carry local wall-clock starts; converting them through a session
    time zone would close the hour a clock change skips.
    """
    return F.unix_date(ts.cast("date")) * 1440 + F.hour(ts) * 60 + F.minute(ts)


def consecutive_runs(readings: DataFrame, member: Column, same_value: bool, min_intervals: int) -> DataFrame:
    """Maximal runs of member readings, each starting 15 minutes after the previous reading.

    With ``same_value`` a run also requires ``usage_kwh`` equal to the
    previous reading's. Returns ``esiid, run_start, run_end, usage_kwh,
    intervals`` for runs of at least ``min_intervals`` readings.
    """
    day = Window.partitionBy("esiid", "usage_date").orderBy("start_ts")
    step = _wall_minutes(F.col("start_ts")) - _wall_minutes(F.lag("start_ts").over(day))
    rows = readings.select(
        "esiid",
        "usage_date",
        "start_ts",
        "usage_kwh",
        member.alias("_m"),
        F.lag(member).over(day).alias("_prev_m"),
        F.lag("usage_kwh").over(day).alias("_prev_kwh"),
        step.alias("_step"),
        (F.row_number().over(day) == 1).alias("_first_of_day"),
        F.lead("start_ts").over(day).isNull().alias("_last_of_day"),
    )
    continues = F.coalesce(F.col("_prev_m"), F.lit(False)) & (F.col("_step") == QUARTER_HOUR_MINUTES)
    if same_value:
        continues = continues & (F.col("usage_kwh") == F.col("_prev_kwh"))
    rows = rows.where(F.col("_m")).select("*", (~F.coalesce(continues, F.lit(False))).cast("int").alias("_new"))
    frag_id = F.sum("_new").over(day.rowsBetween(Window.unboundedPreceding, 0))
    fragments = (
        rows.select("*", frag_id.alias("_frag"))
        .groupBy("esiid", "usage_date", "_frag")
        .agg(
            F.min("start_ts").alias("frag_start"),
            F.max("start_ts").alias("frag_end"),
            F.min_by("usage_kwh", "start_ts").alias("usage_kwh"),
            F.count(F.lit(1)).alias("n"),
            F.min_by("_first_of_day", "start_ts").alias("at_day_start"),
            F.max_by("_last_of_day", "start_ts").alias("at_day_end"),
        )
    )
    # A fragment inside a day is a whole run; only those at a day's edge can continue. So a
    # meter's window holds a few rows per day, however many values its readings have.
    fragments = fragments.where(F.col("at_day_start") | F.col("at_day_end") | (F.col("n") >= min_intervals))
    by_meter = Window.partitionBy("esiid").orderBy("frag_start")
    joins_prev = (
        F.lag("at_day_end").over(by_meter)
        & F.col("at_day_start")
        & ((_wall_minutes(F.col("frag_start")) - _wall_minutes(F.lag("frag_end").over(by_meter))) == QUARTER_HOUR_MINUTES)
    )
    if same_value:
        joins_prev = joins_prev & (F.lag("usage_kwh").over(by_meter) == F.col("usage_kwh"))
    stitched = fragments.select(
        "*", (~F.coalesce(joins_prev, F.lit(False))).cast("int").alias("_new_run")
    ).select("*", F.sum("_new_run").over(by_meter.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
    runs = stitched.groupBy("esiid", "_run").agg(
        F.min("frag_start").alias("run_start"),
        F.max("frag_end").alias("run_end"),
        F.min_by("usage_kwh", "frag_start").alias("usage_kwh"),
        F.sum("n").alias("intervals"),
    )
    return runs.where(F.col("intervals") >= min_intervals).drop("_run")


def zero_usage_runs(readings: DataFrame, min_intervals: int = 8) -> DataFrame:
    """Runs of consecutive zero-energy intervals (outages, disconnections)."""
    runs = consecutive_runs(readings, F.col("usage_kwh") == 0, same_value=False, min_intervals=min_intervals)
    return runs.select("esiid", "run_start", "run_end", "intervals")


def stuck_meter_runs(readings: DataFrame, min_intervals: int = 12) -> DataFrame:
    """Runs repeating one identical non-zero value (a stuck or substituted register)."""
    member = F.col("usage_kwh").isNotNull() & (F.col("usage_kwh") != 0)
    runs = consecutive_runs(readings, member, same_value=True, min_intervals=min_intervals)
    return runs.select("esiid", "run_start", "run_end", "usage_kwh", "intervals")


def lower_median_kwh(readings: DataFrame) -> DataFrame:
    """Per meter, the value at position ceil(n/2) of its sorted non-NULL kWh values, exactly.

    Readings are first counted per ``(esiid, value)``; the running count runs
    over the distinct values of a meter only.
    """
    counts = readings.where(F.col("usage_kwh").isNotNull()).groupBy("esiid", "usage_kwh").agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy("esiid").orderBy("usage_kwh")
    ranked = counts.select(
        "esiid",
        "usage_kwh",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_c").over(Window.partitionBy("esiid")).alias("_n"),
    )
    return (
        ranked.where(F.col("_upto") >= F.ceil(F.col("_n") / 2))
        .groupBy("esiid")
        .agg(F.min("usage_kwh").alias("median_kwh"))
    )


def implausible_readings(readings: DataFrame, spike_factor: int = 20) -> DataFrame:
    """Negative readings, and readings above ``spike_factor`` times the meter's lower median."""
    known = readings.where(F.col("usage_kwh").isNotNull())
    joined = known.join(lower_median_kwh(readings), "esiid")
    spike = (F.col("median_kwh") > 0) & (F.col("usage_kwh") > F.col("median_kwh") * spike_factor)
    reason = F.when(F.col("usage_kwh") < 0, F.lit("negative")).when(spike, F.lit("spike"))
    return joined.select(
        "esiid", "start_ts", "usage_kwh", F.col("median_kwh").cast(KWH_TYPE).alias("median_kwh"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def unusual_usage_days(daily: DataFrame, min_intervals: int = 90, min_days: int = 14, z_limit: float = 3.0) -> DataFrame:
    """Full meter-days more than ``z_limit`` population standard deviations from the meter's mean."""
    full = daily.where(F.col("intervals") >= min_intervals)
    stats = full.groupBy("esiid").agg(
        F.count(F.lit(1)).alias("_days"),
        F.avg(F.col("usage").cast("double")).alias("mean_usage"),
        F.stddev_pop(F.col("usage").cast("double")).alias("std_usage"),
    )
    stats = stats.where((F.col("_days") >= min_days) & (F.col("std_usage") > 0))
    z = (F.col("usage").cast("double") - F.col("mean_usage")) / F.col("std_usage")
    return (
        full.join(stats, "esiid")
        .select("esiid", "usage_date", "usage", "mean_usage", "std_usage", z.alias("z"))
        .where(F.abs(F.col("z")) > z_limit)
    )


def fill_missing_intervals(readings: DataFrame, max_gap: int = 3) -> DataFrame:
    """Present quarter-hours plus straight-line fills of short gaps inside a day.

    A gap of ``g`` missing dayparts (1 <= g <= ``max_gap``) between present
    values ``a`` and ``b`` gets ``a + (b - a) * i / (g + 1)`` for its i-th
    daypart, rounded half-even to 6 places. The window is per meter-day.
    """
    known = readings.where(F.col("usage_kwh").isNotNull())
    day = Window.partitionBy("esiid", "usage_date").orderBy("daypart")
    nxt = known.select(
        "esiid",
        "usage_date",
        "daypart",
        "usage_kwh",
        F.lead("daypart").over(day).alias("_next_part"),
        F.lead("usage_kwh").over(day).alias("_next_kwh"),
    )
    present = nxt.select("esiid", "usage_date", "daypart", "usage_kwh", F.lit(False).alias("filled"))
    gap = F.col("_next_part") - F.col("daypart") - 1
    gaps = nxt.where((gap >= 1) & (gap <= max_gap)).select(
        "esiid", "usage_date", "daypart", "usage_kwh", "_next_kwh", gap.alias("_g"), F.explode(F.sequence(F.lit(1), gap)).alias("_i")
    )
    value = F.col("usage_kwh") + (F.col("_next_kwh") - F.col("usage_kwh")) * F.col("_i") / (F.col("_g") + 1)
    filled = gaps.select(
        "esiid",
        "usage_date",
        (F.col("daypart") + F.col("_i")).alias("daypart"),
        F.bround(value, 6).cast(KWH_TYPE).alias("usage_kwh"),
        F.lit(True).alias("filled"),
    )
    return present.unionByName(filled)


# Reference SQL (DuckDB dialect) for the tests, over the merged readings.
def _over_readings(select: str) -> str:
    from wattline.operators.readings import READINGS_CTES
    from wattline.operators.usage import DAILY_USAGE_CTE

    return READINGS_CTES + ",\n" + DAILY_USAGE_CTE + "\n" + select


def _runs_sql(member: str, same_value: bool, min_intervals: int, with_value: bool) -> str:
    same = " AND lag(usage_kwh) OVER w = usage_kwh" if same_value else ""
    value = ", min(usage_kwh) AS usage_kwh" if with_value else ""
    return _over_readings(
        f""", flagged AS (
  SELECT esiid, start_ts, usage_kwh, ({member}) AS m,
         CASE WHEN coalesce(lag({member}) OVER w, false) AND start_ts - lag(start_ts) OVER w = INTERVAL 15 MINUTE{same}
              THEN 0 ELSE 1 END AS new_run
  FROM readings WINDOW w AS (PARTITION BY esiid ORDER BY start_ts)),
grouped AS (
  SELECT *, sum(new_run) OVER (PARTITION BY esiid ORDER BY start_ts) AS g FROM flagged WHERE m)
SELECT esiid, min(start_ts) AS run_start, max(start_ts) AS run_end{value}, count(*) AS intervals
FROM grouped GROUP BY esiid, g HAVING count(*) >= {min_intervals}"""
    )


ZERO_USAGE_RUNS_SQL = _runs_sql("usage_kwh = 0", False, 8, False)
STUCK_METER_RUNS_SQL = _runs_sql("usage_kwh IS NOT NULL AND usage_kwh <> 0", True, 12, True)

IMPLAUSIBLE_READINGS_SQL = _over_readings(
    """, medians AS (
  SELECT esiid, usage_kwh AS median_kwh FROM (
    SELECT esiid, usage_kwh, row_number() OVER (PARTITION BY esiid ORDER BY usage_kwh) AS pos,
           count(*) OVER (PARTITION BY esiid) AS n
    FROM readings WHERE usage_kwh IS NOT NULL)
  WHERE pos = CAST(ceil(n / 2.0) AS BIGINT))
SELECT r.esiid, r.start_ts, r.usage_kwh, m.median_kwh,
       CASE WHEN r.usage_kwh < 0 THEN 'negative' ELSE 'spike' END AS reason
FROM readings r JOIN medians m ON m.esiid = r.esiid
WHERE r.usage_kwh < 0 OR (m.median_kwh > 0 AND r.usage_kwh > 20 * m.median_kwh)"""
)

UNUSUAL_USAGE_DAYS_SQL = _over_readings(
    """, full_days AS (SELECT * FROM daily WHERE intervals >= 90),
stats AS (
  SELECT esiid, avg(CAST(usage AS DOUBLE)) AS mean_usage, stddev_pop(CAST(usage AS DOUBLE)) AS std_usage
  FROM full_days GROUP BY esiid HAVING count(*) >= 14)
SELECT * FROM (
  SELECT f.esiid, f.usage_date, f.usage, s.mean_usage, s.std_usage,
         (CAST(f.usage AS DOUBLE) - s.mean_usage) / s.std_usage AS z
  FROM full_days f JOIN stats s ON s.esiid = f.esiid WHERE s.std_usage > 0)
WHERE abs(z) > 3"""
)

FILL_MISSING_INTERVALS_SQL = _over_readings(
    """, nxt AS (
  SELECT esiid, usage_date, daypart, usage_kwh,
         lead(daypart) OVER w AS next_part, lead(usage_kwh) OVER w AS next_kwh
  FROM readings WHERE usage_kwh IS NOT NULL
  WINDOW w AS (PARTITION BY esiid, usage_date ORDER BY daypart))
SELECT esiid, usage_date, daypart, usage_kwh, false AS filled FROM nxt
UNION ALL
SELECT esiid, usage_date, daypart + i AS daypart,
       CAST(round_even(CAST(usage_kwh AS DECIMAL(38,12)) + CAST((next_kwh - usage_kwh) * i AS DECIMAL(38,12)) / (next_part - daypart), 6) AS DECIMAL(18,6)) AS usage_kwh,
       true AS filled
FROM nxt, range(1, 4) t(i)
WHERE next_part - daypart - 1 BETWEEN 1 AND 3 AND i <= next_part - daypart - 1"""
)
