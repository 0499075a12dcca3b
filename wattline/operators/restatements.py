"""What late and revised readings changed: stale summary rows and already issued reports.

Readings keep arriving for weeks after the usage day. Both operators compare a usage that was
published earlier with the usage known now, and return only the days that differ.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.parsing import USAGE_TYPE
from wattline.operators.lookback import _as_date, _check
from wattline.operators.readings import arrival_order
from wattline.operators.summary import KEY
from wattline.operators.usage import SUM_TYPE, kwh_or_zero


def stale_summary_rows(summary: DataFrame, daily: DataFrame) -> DataFrame:
    """Summary rows whose usage is out of date, with the current ``usage`` and the ``previous_usage``.

    Rows without usage, and days on which the meter has no readings, are never stale.
    """
    current = daily.select("esiid", F.col("usage_date").alias("period_date"), F.bround("usage", 3).cast(USAGE_TYPE).alias("_current"))
    joined = summary.join(current, KEY).where(F.col("usage") != F.col("_current"))
    return joined.withColumn("previous_usage", F.col("usage")).withColumn("usage", F.col("_current")).drop("_current")


def report_restatements(
    rows: DataFrame, pairs: DataFrame, anchors: list[str | dt.date], count: int = 30, increment: int = 1
) -> DataFrame:
    """Days of issued usage reports whose usage differs today, per anchor and roster pair.

    A report was issued at the start of its anchor date, from the lines that had arrived before. ``rows`` has every version
    of the readings in table form: all accepted lines, and stored rows without an arrival time, which were always known.

    Each line is read once: the latest version and the latest one known at the anchor come from the same
    aggregation, which shrinks a meter's repeated history before the shuffle. Only changed meter-days meet the roster.
    """
    _check(count, increment)
    issue_dates = F.array(*[F.lit(a) for a in sorted({_as_date(a) for a in anchors})])

    def reports(anchor):
        days = F.date_diff(anchor, F.col("usage_date"))
        return days.between(1, count * increment) & (days % increment == 0)

    versions = rows.withColumn("anchor_date", F.explode(F.filter(issue_dates, reports)))
    known = F.col("received_at").isNull() | (F.col("received_at") < F.col("anchor_date").cast("timestamp_ntz"))
    value = F.struct("usage_kwh")
    intervals = versions.groupBy("anchor_date", "esiid", "usage_date", "start_ts").agg(
        F.max_by(value, arrival_order()).alias("now"), F.max_by(value, F.when(known, arrival_order())).alias("then")
    )

    def usage(version: str):
        return F.bround(F.sum(kwh_or_zero(F.col(f"{version}.usage_kwh"))).cast(SUM_TYPE), 3).cast(USAGE_TYPE)

    days = intervals.groupBy("anchor_date", "esiid", "usage_date").agg(usage("then").alias("issued_usage"), usage("now").alias("current_usage"))
    return (
        days.where("issued_usage <> current_usage")
        .join(pairs.select("esiid", "account_id"), "esiid")
        .select(
            "anchor_date",
            "esiid",
            "account_id",
            (F.date_diff("anchor_date", "usage_date") / increment).cast("int").alias("date_key"),
            F.col("usage_date").alias("period_date"),
            "issued_usage",
            "current_usage",
            (F.col("current_usage") - F.col("issued_usage")).cast("decimal(19,3)").alias("difference"),
        )
    )


# Reference SQL (DuckDB dialect) for the tests.
def _refresh_sql() -> str:
    from wattline.operators.summary import _summary_over_readings

    return _summary_over_readings(
        """SELECT esiid, period_date, date_key, CASE WHEN restated THEN current_usage ELSE usage END AS usage,
       avg_temp, account_id, CASE WHEN restated THEN usage END AS previous_usage, restated
FROM (SELECT s.*, r.current_usage, coalesce(s.usage <> r.current_usage, false) AS restated
      FROM summary_store s
      LEFT JOIN (SELECT esiid, usage_date, CAST(round_even(usage, 3) AS DECIMAL(18,3)) AS current_usage FROM daily) r
        ON r.esiid = s.esiid AND r.usage_date = s.period_date)"""
    )


REFRESH_SUMMARY_STORE_SQL = _refresh_sql()


def _restatements_sql() -> str:
    from wattline.operators.lookback import _over_inputs

    return _over_inputs(
        """, issued AS (
  SELECT anchor_date, esiid, usage_date, sum(coalesce(usage_kwh, 0)) AS usage
  FROM (SELECT a.anchor_date, v.*, row_number() OVER (
          PARTITION BY a.anchor_date, v.esiid, v.start_ts
          ORDER BY v.received_at IS NOT NULL DESC, v.received_at DESC, v.file_name DESC, v.line_no DESC) AS rn
        FROM (SELECT esiid, start_ts, usage_date, usage_kwh, received_at, file_name, line_no
              FROM parsed_lines WHERE reject_reason IS NULL
              UNION ALL SELECT esiid, start_ts, usage_date, usage_kwh, NULL, NULL, NULL FROM store_readings) v
        JOIN (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS anchor_date) a
          ON v.received_at IS NULL OR v.received_at < a.anchor_date)
  WHERE rn = 1 GROUP BY ALL),
steps AS (
  SELECT a.anchor_date, p.esiid, p.account_id, CAST(k AS INTEGER) AS date_key, CAST(a.anchor_date - CAST(k AS INTEGER) AS DATE) AS period_date
  FROM pairs p, (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS anchor_date) a, range(1, 31) t(k)),
both_usages AS (
  SELECT s.*, CAST(round_even(coalesce(i.usage, 0), 3) AS DECIMAL(18,3)) AS issued_usage,
         CAST(round_even(coalesce(d.usage, 0), 3) AS DECIMAL(18,3)) AS current_usage
  FROM steps s
  LEFT JOIN issued i ON i.anchor_date = s.anchor_date AND i.esiid = s.esiid AND i.usage_date = s.period_date
  LEFT JOIN daily d ON d.esiid = s.esiid AND d.usage_date = s.period_date)
SELECT *, current_usage - issued_usage AS difference FROM both_usages WHERE issued_usage <> current_usage"""
    )


REPORT_RESTATEMENTS_SQL = _restatements_sql()
