"""Customer roster, meter allowlists and daily weather, cleaned for joining.

The roster and weather arrive from relational views as text-heavy rows with
repeats and stray spaces. These operators turn them into keyed DataFrames; all
joins against readings are plain equi-joins that adaptive execution plans as
broadcast or shuffle joins from the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.parsing import parse_temperature, parse_ymd_date, trim_ascii
from wattline.operators.ordering import number_rows


def roster_pairs(roster: DataFrame) -> DataFrame:
    """Distinct ``(esiid, account_id)`` pairs: ids trimmed, incomplete rows dropped."""
    cleaned = roster.select(trim_ascii(F.col("esiid")).alias("esiid"), F.col("account_id"))
    return cleaned.where((F.col("esiid") != F.lit("")) & F.col("account_id").isNotNull()).distinct()


def read_roster(roster: DataFrame) -> DataFrame:
    """Roster pairs with how many meters each account has and how many accounts each meter has.

    The counts are joined back, so the pairs of a very large account need not meet in one task.
    """
    pairs = roster_pairs(roster)
    accounts = pairs.groupBy("account_id").agg(F.count(F.lit(1)).alias("meters_on_account"))
    meters = pairs.groupBy("esiid").agg(F.count(F.lit(1)).alias("accounts_on_meter"))
    return (
        pairs.join(accounts, "account_id")
        .join(meters, "esiid")
        .select("esiid", "account_id", "meters_on_account", "accounts_on_meter")
    )


def order_roster(roster: DataFrame) -> DataFrame:
    """Roster pairs numbered in processing order: by account, then meter text."""
    numbered = number_rows(roster_pairs(roster), ["account_id", "esiid"], "position")
    return numbered.select("position", "account_id", "esiid").orderBy("position")


def allowlist_ids(allowlist: DataFrame, list_name: str) -> DataFrame:
    """Distinct trimmed meter ids of one named allowlist (exact name match)."""
    return (
        allowlist.where(F.col("list_name") == F.lit(list_name))
        .select(trim_ascii(F.col("esiid")).alias("esiid"))
        .distinct()
    )


def select_meters(pairs: DataFrame, allowlist: DataFrame, list_name: str) -> DataFrame:
    """Roster pairs whose meter is on the named allowlist (a semi-join)."""
    return pairs.join(allowlist_ids(allowlist, list_name), "esiid", "left_semi").select("esiid", "account_id")


def typed_weather_rows(weather: DataFrame) -> DataFrame:
    """Weather rows with a valid ``yyyy/MM/dd`` date; temperature NULL when unknown."""
    typed = weather.select(
        trim_ascii(F.col("esiid")).alias("esiid"),
        F.col("account_id"),
        parse_ymd_date(F.col("date_string")).alias("period_date"),
        parse_temperature(F.col("avg_temp")).alias("avg_temp"),
    )
    return typed.where(F.col("period_date").isNotNull())


def _weather_per_day(typed: DataFrame) -> DataFrame:
    return typed.groupBy("esiid", "period_date").agg(
        F.max("avg_temp").alias("avg_temp"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("avg_temp").alias("distinct_temps"),
        F.min("avg_temp").alias("low_temp"),
    )


def read_weather(weather: DataFrame) -> DataFrame:
    """One temperature per meter-day: the highest known value, with row counts."""
    return _weather_per_day(typed_weather_rows(weather)).select(
        "esiid", "period_date", "avg_temp", "readings", "distinct_temps"
    )


def conflicting_weather(weather: DataFrame) -> DataFrame:
    """Meter-days where the weather view gives two or more different known temperatures."""
    return (
        _weather_per_day(typed_weather_rows(weather))
        .where(F.col("distinct_temps") >= 2)
        .select("esiid", "period_date", "low_temp", F.col("avg_temp").alias("high_temp"), F.col("readings").alias("rows"))
    )


def weather_for_roster(weather: DataFrame, pairs: DataFrame, first: str, last: str) -> DataFrame:
    """Weather of roster accounts between two dates, one row per meter-day.

    Rows are chosen by account, so an account's other meters come along even
    when they are not on the roster themselves. The date filter is applied
    before the semi-join so it reaches the scan.
    """
    typed = typed_weather_rows(weather).where(
        F.col("period_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    )
    accounts = pairs.select("account_id").distinct()
    return (
        typed.join(accounts, "account_id", "left_semi")
        .groupBy("esiid", "period_date")
        .agg(F.max("avg_temp").alias("avg_temp"))
    )


def meters_without_readings(pairs: DataFrame, readings: DataFrame, first: str, last: str) -> DataFrame:
    """Roster pairs whose meter has no reading between two dates (an anti-join)."""
    lo, hi = sorted([first, last])
    in_range = readings.where(F.col("usage_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))).select(
        "esiid"
    )
    return pairs.join(in_range, "esiid", "left_anti").select("esiid", "account_id")


def readings_without_roster(readings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Meters that report readings but are not on the roster, with their reading span."""
    per_meter = readings.groupBy("esiid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
    )
    return per_meter.join(pairs.select("esiid").distinct(), "esiid", "left_anti")


def usage_vs_temperature(daily: DataFrame, pairs: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Daily energy of roster meters beside the day's temperature (NULL when unknown)."""
    on_roster = daily.join(pairs.select("esiid").distinct(), "esiid", "left_semi")
    temps = weather_days.select("esiid", F.col("period_date").alias("usage_date"), "avg_temp")
    return on_roster.join(temps, ["esiid", "usage_date"], "left").select(
        "esiid", "usage_date", "usage", "avg_temp", "intervals"
    )


# Reference SQL (DuckDB dialect) for the tests.
ROSTER_PAIRS_CTE = r"""pairs AS (
  SELECT DISTINCT trim(esiid, ' ' || chr(9)) AS esiid, account_id FROM customer_roster
  WHERE account_id IS NOT NULL AND trim(esiid, ' ' || chr(9)) <> '')"""

WEATHER_ROWS_CTE = r"""weather_rows AS (
  SELECT * FROM (
    SELECT trim(esiid, ' ' || chr(9)) AS esiid, account_id,
           CASE WHEN regexp_full_match(date_string, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN CAST(try_strptime(date_string, '%Y/%m/%d') AS DATE) END AS period_date,
           CASE WHEN regexp_full_match(trim(avg_temp, ' ' || chr(9)), '-?[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(trim(avg_temp, ' ' || chr(9)) AS DECIMAL(5,1)) <> -999
                THEN TRY_CAST(trim(avg_temp, ' ' || chr(9)) AS DECIMAL(5,1)) END AS avg_temp
    FROM daily_weather)
  WHERE period_date IS NOT NULL),
weather_days AS (
  SELECT esiid, period_date, max(avg_temp) AS avg_temp, count(*) AS readings,
         count(DISTINCT avg_temp) AS distinct_temps, min(avg_temp) AS low_temp
  FROM weather_rows GROUP BY esiid, period_date)"""

READ_ROSTER_SQL = (
    "WITH "
    + ROSTER_PAIRS_CTE
    + """
SELECT esiid, account_id, count(*) OVER (PARTITION BY account_id) AS meters_on_account,
       count(*) OVER (PARTITION BY esiid) AS accounts_on_meter FROM pairs"""
)

ORDER_ROSTER_SQL = (
    "WITH "
    + ROSTER_PAIRS_CTE
    + " SELECT row_number() OVER (ORDER BY account_id, esiid) AS position, account_id, esiid FROM pairs"
)

SELECT_METERS_SQL = (
    "WITH "
    + ROSTER_PAIRS_CTE
    + """
SELECT esiid, account_id FROM pairs WHERE esiid IN (
  SELECT trim(esiid, ' ' || chr(9)) FROM meter_allowlist WHERE list_name = 'pilot_north')"""
)

READ_WEATHER_SQL = (
    "WITH " + WEATHER_ROWS_CTE + " SELECT esiid, period_date, avg_temp, readings, distinct_temps FROM weather_days"
)

CONFLICTING_WEATHER_SQL = (
    "WITH "
    + WEATHER_ROWS_CTE
    + """
SELECT esiid, period_date, low_temp, avg_temp AS high_temp, readings AS "rows"
FROM weather_days WHERE distinct_temps >= 2"""
)

WEATHER_FOR_ROSTER_SQL = (
    "WITH "
    + ROSTER_PAIRS_CTE
    + ","
    + WEATHER_ROWS_CTE
    + """
SELECT esiid, period_date, max(avg_temp) AS avg_temp FROM weather_rows
WHERE period_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
  AND account_id IN (SELECT account_id FROM pairs)
GROUP BY esiid, period_date"""
)


def _over_readings_and_roster(select: str) -> str:
    from wattline.operators.usage import DAILY_USAGE_CTE
    from wattline.operators.readings import READINGS_CTES

    return READINGS_CTES + ",\n" + DAILY_USAGE_CTE + ",\n" + ROSTER_PAIRS_CTE + ",\n" + WEATHER_ROWS_CTE + "\n" + select


METER_RANGE = "DATE '2024-01-01' AND DATE '2024-02-29'"

METERS_WITHOUT_READINGS_SQL = _over_readings_and_roster(
    f"""SELECT esiid, account_id FROM pairs
WHERE esiid NOT IN (SELECT esiid FROM readings WHERE usage_date BETWEEN {METER_RANGE})"""
)

READINGS_WITHOUT_ROSTER_SQL = _over_readings_and_roster(
    """SELECT esiid, count(*) AS readings, min(usage_date) AS first_date, max(usage_date) AS last_date
FROM readings WHERE esiid NOT IN (SELECT esiid FROM pairs) GROUP BY esiid"""
)

USAGE_VS_TEMPERATURE_SQL = _over_readings_and_roster(
    """SELECT d.esiid, d.usage_date, d.usage, w.avg_temp, d.intervals
FROM daily d LEFT JOIN weather_days w ON w.esiid = d.esiid AND w.period_date = d.usage_date
WHERE d.esiid IN (SELECT esiid FROM pairs)"""
)

ACCOUNT_DAILY_USAGE_SQL = _over_readings_and_roster(
    """SELECT p.account_id, d.usage_date, sum(d.usage) AS usage, count(DISTINCT d.esiid) AS meters
FROM daily d JOIN pairs p ON p.esiid = d.esiid GROUP BY 1, 2"""
)
