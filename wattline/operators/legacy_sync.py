"""Changes that bring the old keyed text store up to date with the current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.formatting import reading_key, source_date
from wattline.functions.parsing import parse_kwh, trim_ascii

STORE_KEY = ["esiid", "usage_date_time"]
STORE_COLUMNS = [*STORE_KEY, "usage_date", "usage_start_time", "usage_end_time", "usage_kwh", "estimated_actual"]


def store_items(readings: DataFrame, *more: str) -> DataFrame:
    """Every reading as an item of the store: seven texts in its own spelling, times with their leading space; then columns ``more``."""
    key = reading_key(F.col("start_ts"))
    time = lambda text: F.concat(F.lit(" "), text)
    kwh = F.regexp_replace(F.col("usage_kwh").cast("string"), r"(\.[0-9]{3}[0-9]*?)0*$", "$1")  # three decimals or more
    return readings.select(
        "esiid",
        key.alias("usage_date_time"),
        source_date(F.col("usage_date")).alias("usage_date"),
        time(F.substring_index(key, " ", -1)).alias("usage_start_time"),
        time(F.col("end_time")).alias("usage_end_time"),
        kwh.alias("usage_kwh"),
        F.col("flag").alias("estimated_actual"),
        *more,
    )


def store_changes(store: DataFrame, readings: DataFrame) -> DataFrame:
    """Whole items to put into the store and keys to delete from it, told apart by ``op``.

    An item is put when its key is missing or holds another energy (compared as a number) or flag (as text). A key that no
    reading has, such as a zero-padded spelling, is deleted; its other columns are NULL. Both sides are shuffled once on the store's key,
    with typed values; only the changes become texts.
    """
    stored = store.select(
        "esiid",
        F.col("usage_date_time").alias("key"),
        parse_kwh(trim_ascii(F.col("usage_kwh"))).alias("old_kwh"),
        F.col("estimated_actual").alias("old_flag"),
        F.lit(True).alias("stored"),
    )
    wanted = readings.select(
        "esiid", reading_key(F.col("start_ts")).alias("key"), "start_ts", "usage_date", "end_time", "usage_kwh", "flag", F.lit(True).alias("wanted")
    )
    both = wanted.join(stored, ["esiid", "key"], "full")
    same = F.col("usage_kwh").eqNullSafe(F.col("old_kwh")) & F.col("flag").eqNullSafe(F.col("old_flag"))
    op = F.when(F.col("wanted").isNull(), F.lit("delete")).when(F.col("stored").isNull() | ~same, F.lit("put"))
    changed = store_items(both.withColumn("op", op).where("op is not null"), "key", "op")
    return changed.withColumn("usage_date_time", F.col("key")).select(*STORE_COLUMNS, "op")


def apply_changes(store: DataFrame, changes: DataFrame) -> DataFrame:
    """The store after its changes: untouched items and the new ones."""
    kept = store.select(*STORE_COLUMNS).join(changes.select(*STORE_KEY), STORE_KEY, "left_anti")
    return kept.unionByName(changes.where("op = 'put'").select(*STORE_COLUMNS))


# Reference SQL (DuckDB dialect) for the tests.
def _sync_sql() -> str:
    from wattline.operators.readings import READINGS_CTES

    return (
        READINGS_CTES
        + r""",
wanted AS (SELECT esiid, strftime(start_ts, '%-m/%-d/%Y %-H:%M') AS usage_date_time, usage_kwh, flag FROM readings),
stored AS (
  SELECT esiid, usage_date_time, estimated_actual,
         CASE WHEN regexp_full_match(trim(usage_kwh, ' ' || chr(9)), '-?[0-9]+(\.[0-9]{0,6})?')
              THEN TRY_CAST(trim(usage_kwh, ' ' || chr(9)) AS DECIMAL(18,6)) END AS usage_kwh
  FROM meter_readings)
SELECT w.esiid, w.usage_date_time, 'put' AS op, w.usage_kwh, w.flag AS estimated_actual
FROM wanted w LEFT JOIN stored s ON s.esiid = w.esiid AND s.usage_date_time = w.usage_date_time
WHERE s.esiid IS NULL OR s.usage_kwh IS DISTINCT FROM w.usage_kwh OR s.estimated_actual IS DISTINCT FROM w.flag
UNION ALL
SELECT s.esiid, s.usage_date_time, 'delete', NULL, NULL
FROM stored s LEFT JOIN wanted w ON s.esiid = w.esiid AND s.usage_date_time = w.usage_date_time WHERE w.esiid IS NULL"""
    )


LEGACY_STORE_SYNC_SQL = _sync_sql()
