"""What a pilot saved: its meters against the most similar meters outside all pilots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.lookback import _as_date
from wattline.session import checkpoint_dir

HOURS = 24
BLOCK_METERS = 20_000


def hourly_profiles(readings: DataFrame, start: str | dt.date, days: int) -> DataFrame:
    """(esiid, before, after): a meter's mean energy in each clock hour, ``days`` days before ``start`` and as many from it on.

    The energy of an hour is four times the mean reading that starts in it. Meters that lack an hour in either period are left out.
    """
    start = _as_date(start)
    after = F.col("usage_date") >= F.lit(start)
    known = readings.where(
        F.col("usage_kwh").isNotNull() & F.col("usage_date").between(F.lit(start - dt.timedelta(days=days)), F.lit(start + dt.timedelta(days=days - 1)))
    )
    hours = known.groupBy("esiid", after.alias("after"), F.floor(F.col("daypart") / 4).cast("int").alias("hour")).agg(
        (4 * F.sum("usage_kwh").cast("double") / F.count("usage_kwh")).alias("kwh")
    )
    cells = F.array_sort(F.collect_list(F.struct("after", "hour", "kwh")))
    whole = hours.groupBy("esiid").agg(cells.alias("cells")).where(F.size("cells") == 2 * HOURS)
    kwh = F.transform("cells", lambda c: c["kwh"])
    return whole.select("esiid", F.slice(kwh, 1, HOURS).alias("before"), F.slice(kwh, HOURS + 1, HOURS).alias("after"))


def nearest_controls(pilots: DataFrame, others: DataFrame, controls: int) -> DataFrame:
    """(esiid, rank, control, before, after): the ``controls`` rows of ``others`` with the most similar profile before the start.

    Nearest first, then by id. The pilots are compared with all others block by block: each task gets a block of pilots, which
    bounds its memory, and keeps its own nearest rows of each pilot, so few rows are shuffled.
    """
    spark, found = pilots.sparkSession, None
    blocks = -(-pilots.count() // BLOCK_METERS)
    for block in range(max(blocks, 1)):
        wanted = pilots.where(F.pmod(F.xxhash64("esiid"), F.lit(max(blocks, 1))) == block).select("esiid", "before").toArrow()
        ids = wanted["esiid"].combine_chunks()
        shared = spark.sparkContext.broadcast(np.asarray(wanted["before"].combine_chunks().flatten()).reshape(-1, HOURS))

        def compare(batches: Iterator[pa.RecordBatch], ids: pa.Array = ids, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                profiles = np.asarray(batch.column("before").flatten()).reshape(-1, HOURS)
                for i, pilot in enumerate(shared.value):
                    distance = np.sqrt(((profiles - pilot) ** 2).sum(1))
                    limit = np.partition(distance, controls - 1)[controls - 1] if len(distance) > controls else np.inf
                    near = np.flatnonzero(distance <= limit)
                    part = batch.take(pa.array(near))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[i].as_py()] * len(near), pa.string()), pa.array(distance[near]), *part.columns], ["esiid", "distance", "control", "before", "after"]
                    )

        shape = "esiid string, distance double, control string, before array<double>, after array<double>"
        rows = others.select(F.col("esiid").alias("control"), "before", "after").mapInArrow(compare, shape)
        found = rows if found is None else found.unionByName(rows)
    rank = F.row_number().over(Window.partitionBy("esiid").orderBy("distance", "control"))
    return found.withColumn("rank", rank).where(F.col("rank") <= controls).drop("distance")


def pilot_savings(
    readings: DataFrame, pilot_ids: DataFrame, all_pilot_ids: DataFrame, start: str | dt.date, days: int = 60, controls: int = 5
) -> DataFrame:
    """Per pilot meter, its typical day before and after the start, what its controls lead to expect, and the saving.

    ``pilot_ids`` (esiid) are the pilot's meters and ``all_pilot_ids`` those of every pilot, which are never controls. The expected usage follows the
    change of the nearest controls, so weather and season cancel out. A saving may be negative. Meters without whole
    profiles, or without any control, are missing; ``meters_left_out`` names them.
    """
    checkpoint_dir(readings.sparkSession)
    profiles = hourly_profiles(readings, start, days).checkpoint()  # one short row per meter, used several times
    day = lambda profile: F.aggregate(profile, F.lit(0.0), lambda total, kwh: total + kwh)
    pilots = profiles.join(pilot_ids.select("esiid").distinct(), "esiid", "left_semi")
    others = profiles.join(all_pilot_ids.select("esiid").distinct(), "esiid", "left_anti").where(day("before") > 0)
    compared = (
        nearest_controls(pilots, others, controls)
        .groupBy("esiid")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "control"))).alias("near"), F.sum(day("before")).alias("then"), F.sum(day("after")).alias("now"))
    )
    found = pilots.join(compared, "esiid").select(
        "esiid", F.transform("near", lambda c: c["control"]).alias("controls"), day("before").alias("before_kwh"), day("after").alias("after_kwh"), "then", "now"
    )
    expected = F.col("before_kwh") * F.col("now") / F.col("then")
    return found.select("esiid", "controls", "before_kwh", "after_kwh", expected.alias("expected_kwh"), (expected - F.col("after_kwh")).alias("saving_kwh"))


def meters_left_out(pilot_ids: DataFrame, savings: DataFrame) -> DataFrame:
    """Pilot meters for which no saving could be measured."""
    return pilot_ids.select("esiid").distinct().join(savings, "esiid", "left_anti")


# Reference SQL (DuckDB dialect) for the tests: list pilot_north, start 2024-03-01, 60 days, 5 controls.
def _savings_sql() -> str:
    from wattline.operators.readings import READINGS_CTES

    return (
        READINGS_CTES
        + """,
hours AS (
  SELECT esiid, usage_date >= DATE '2024-03-01' AS after, daypart // 4 AS hour, 4 * sum(usage_kwh)::DOUBLE / count(*) AS kwh
  FROM readings
  WHERE usage_kwh IS NOT NULL AND usage_date BETWEEN DATE '2024-03-01' - 60 AND DATE '2024-03-01' + 59
  GROUP BY ALL),
profiles AS (
  SELECT esiid, list(kwh ORDER BY hour) FILTER (WHERE NOT after) AS before, sum(kwh) FILTER (WHERE NOT after) AS before_kwh,
         sum(kwh) FILTER (WHERE after) AS after_kwh
  FROM hours GROUP BY esiid HAVING count(*) = 48),
listed AS (SELECT DISTINCT list_name, trim(esiid, ' ' || chr(9)) AS esiid FROM meter_allowlist),
pairs AS (
  SELECT p.esiid, p.before_kwh, p.after_kwh, c.esiid AS control, c.before_kwh AS control_before, c.after_kwh AS control_after,
         row_number() OVER (PARTITION BY p.esiid ORDER BY list_distance(p.before, c.before), c.esiid) AS rank
  FROM profiles p, profiles c
  WHERE p.esiid IN (SELECT esiid FROM listed WHERE list_name = 'pilot_north')
    AND c.esiid NOT IN (SELECT esiid FROM listed) AND c.before_kwh > 0)
SELECT esiid, list(control ORDER BY rank) AS controls, before_kwh, after_kwh,
       before_kwh * sum(control_after) / sum(control_before) AS expected_kwh,
       before_kwh * sum(control_after) / sum(control_before) - after_kwh AS saving_kwh
FROM pairs WHERE rank <= 5 GROUP BY esiid, before_kwh, after_kwh"""
    )


PILOT_SAVINGS_SQL = _savings_sql()
