"""The usage report: look-back usage with temperature, rendered as the five-column export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.formatting import csv_line, format_3dp, temp_or_sentinel, temp_text, warehouse_date
from wattline.functions.parsing import TEMP_TYPE
from wattline.operators.lookback import lookback_bounds, lookback_summary
from wattline.operators.ordering import number_rows

REPORT_COLUMNS = ["esiid", "account_id", "date_key", "period_date", "usage", "avg_temp"]


def usage_report(
    readings: DataFrame,
    pairs: DataFrame,
    weather_days: DataFrame,
    anchor: str | dt.date,
    count: int = 60,
    increment: int = 1,
) -> DataFrame:
    """Per roster pair and step: rounded daily usage and the day's temperature (-999 if unknown).

    ``weather_days`` is one row per meter-day (``read_weather``). It is
    filtered to the window before the join, so weather outside the window or
    for meters outside the spine adds nothing.
    """
    first, last = lookback_bounds(anchor, count, increment)
    summary = lookback_summary(readings, pairs, anchor, count, increment).drop("avg_temp")
    temps = weather_days.where(F.col("period_date").between(F.lit(first), F.lit(last))).select(
        "esiid", "period_date", F.col("avg_temp").cast(TEMP_TYPE).alias("avg_temp")
    )
    joined = summary.join(temps, ["esiid", "period_date"], "left")
    return joined.withColumn("avg_temp", temp_or_sentinel(F.col("avg_temp"))).select(*REPORT_COLUMNS)


def usage_report_for_anchors(
    readings: DataFrame,
    pairs: DataFrame,
    weather_days: DataFrame,
    anchors: list[str | dt.date],
    count: int = 30,
    increment: int = 1,
) -> DataFrame:
    """The usage report for several anchors in one plan, with ``anchor_date`` added.

    The spine is roster pairs x anchors x steps, generated without a join; the
    readings are filtered to the union of the windows and summed once, so
    each meter-day is aggregated once however many anchors cover it. Every
    anchor's rows equal a separate report for that anchor.
    """
    from wattline.operators.lookback import _as_date, step_date_filter
    from wattline.operators.usage import SUM_TYPE, daily_usage

    dates = sorted(_as_date(a) for a in anchors)
    if not dates:
        raise ValueError("at least one anchor is needed")
    in_any = None
    for a in dates:
        cond = step_date_filter(F.col("usage_date"), a, count, increment)
        in_any = cond if in_any is None else (in_any | cond)
    daily = daily_usage(readings.where(in_any)).select(
        "esiid", F.col("usage_date").alias("period_date"), F.col("usage").alias("_usage")
    )
    spine = pairs.select(
        "esiid",
        "account_id",
        F.explode(F.array(*[F.lit(a) for a in dates])).alias("anchor_date"),
    ).select(
        "anchor_date",
        "esiid",
        "account_id",
        F.explode(F.sequence(F.lit(1), F.lit(count))).alias("date_key"),
    )
    spine = spine.withColumn("period_date", F.date_sub("anchor_date", (F.col("date_key") * increment).cast("int")))
    first = dates[0] - dt.timedelta(days=count * increment)
    temps = weather_days.where(F.col("period_date").between(F.lit(first), F.lit(dates[-1]))).select(
        "esiid", "period_date", F.col("avg_temp").cast(TEMP_TYPE).alias("avg_temp")
    )
    joined = spine.join(daily, ["esiid", "period_date"], "left").join(temps, ["esiid", "period_date"], "left")
    usage = F.bround(F.coalesce(F.col("_usage"), F.lit(0).cast(SUM_TYPE)), 3).cast("decimal(18,3)")
    return joined.select(
        "anchor_date",
        "esiid",
        "account_id",
        F.col("date_key").cast("int").alias("date_key"),
        "period_date",
        usage.alias("usage"),
        temp_or_sentinel(F.col("avg_temp")).alias("avg_temp"),
    )


def export_fields(report: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The five export fields as text, beside the identifying columns (and ``extra`` ones)."""
    return report.select(
        *(extra or []),
        "esiid",
        "account_id",
        "date_key",
        "period_date",
        F.col("date_key").cast("string").alias("date_key_text"),
        warehouse_date(F.col("period_date")).alias("period_date_text"),
        format_3dp(F.col("usage")).alias("usage_text"),
        temp_text(F.col("avg_temp")).alias("avg_temp_text"),
        F.col("account_id").cast("string").alias("account_text"),
    )


def project_export(report: DataFrame) -> DataFrame:
    """Each report row as its export line: ``date_key, yyyy/MM/dd, usage, temp, account``."""
    fields = export_fields(report)
    line = csv_line(
        [F.col(c) for c in ["date_key_text", "period_date_text", "usage_text", "avg_temp_text", "account_text"]]
    )
    return fields.select("esiid", "account_id", "date_key", line.alias("line"))


def export_row_order(report: DataFrame) -> DataFrame:
    """Row position inside each meter's export (oldest first) and the order of the files.

    ``row_in_file`` is a window per ``(esiid, account_id)`` over at most
    ``count`` rows. ``file_order`` numbers the distinct pairs by account then
    meter with a distributed numbering, not a single-task window.
    """
    w = Window.partitionBy("esiid", "account_id").orderBy("period_date")
    rows = report.select(
        "esiid", "account_id", "date_key", "period_date", F.row_number().over(w).cast("int").alias("row_in_file")
    )
    files = number_rows(report.select("account_id", "esiid").distinct(), ["account_id", "esiid"], "file_order")
    return rows.join(files.select("esiid", "account_id", F.col("file_order").cast("int")), ["esiid", "account_id"])


# Reference SQL (DuckDB dialect) for the tests, over the usage report rows.
def _over_report(select: str) -> str:
    from wattline.operators.lookback import USAGE_REPORT_SQL

    return "WITH report AS (" + USAGE_REPORT_SQL + ")\n" + select


PROJECT_EXPORT_SQL = _over_report(
    r"""SELECT esiid, account_id, date_key,
       concat_ws(', ', CAST(date_key AS VARCHAR), strftime(period_date, '%Y/%m/%d'),
                 regexp_replace(regexp_replace(CAST(usage AS VARCHAR), '0+$', ''), '\.$', ''),
                 coalesce(regexp_replace(regexp_replace(CAST(avg_temp AS VARCHAR), '0+$', ''), '\.$', ''), '-999'),
                 CAST(account_id AS VARCHAR)) AS line
FROM report"""
)

EXPORT_ROW_ORDER_SQL = _over_report(
    """SELECT esiid, account_id, date_key, period_date,
       CAST(row_number() OVER (PARTITION BY esiid, account_id ORDER BY period_date) AS INTEGER) AS row_in_file,
       CAST(dense_rank() OVER (ORDER BY account_id, esiid) AS INTEGER) AS file_order
FROM report"""
)


def export_stored_rows(summary_rows: DataFrame, pairs: DataFrame, first: str, last: str) -> DataFrame:
    """Stored summary rows of roster meters in a date range, as export text.

    Sparse rows keep empty text for their missing key, usage and account.
    """
    lo, hi = sorted([first, last])
    rows = summary_rows.where(
        F.col("period_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    ).join(pairs.select("esiid").distinct(), "esiid", "left_semi")
    return rows.select(
        "esiid",
        "account_id",
        "period_date",
        F.coalesce(F.col("date_key").cast("string"), F.lit("")).alias("date_key_text"),
        warehouse_date(F.col("period_date")).alias("period_date_text"),
        F.coalesce(format_3dp(F.col("usage")), F.lit("")).alias("usage_text"),
        temp_text(F.col("avg_temp")).alias("avg_temp_text"),
        F.coalesce(F.col("account_id").cast("string"), F.lit("")).alias("account_text"),
    )


def _export_stored_sql() -> str:
    from wattline.operators.roster import ROSTER_PAIRS_CTE
    from wattline.operators.summary import SUMMARY_STORE_CTE

    return (
        "WITH "
        + SUMMARY_STORE_CTE
        + ",\n"
        + ROSTER_PAIRS_CTE
        + r"""
SELECT esiid, strftime(period_date, '%Y/%m/%d') AS period_date,
       coalesce(CAST(date_key AS VARCHAR), '') AS date_key,
       coalesce(regexp_replace(regexp_replace(CAST(usage AS VARCHAR), '0+$', ''), '\.$', ''), '') AS usage,
       coalesce(regexp_replace(regexp_replace(CAST(avg_temp AS VARCHAR), '0+$', ''), '\.$', ''), '-999') AS avg_temp,
       coalesce(CAST(account_id AS VARCHAR), '') AS account_id
FROM summary_store
WHERE period_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND esiid IN (SELECT esiid FROM pairs)"""
    )


EXPORT_USAGE_FILES_SQL = _export_stored_sql()


def _backfill_sql() -> str:
    from wattline.operators.lookback import _over_inputs

    return _over_inputs(
        """, anchors AS (SELECT * FROM (VALUES (DATE '2024-01-01'), (DATE '2024-02-01'), (DATE '2024-03-01'),
                                         (DATE '2024-04-01'), (DATE '2024-05-01'), (DATE '2024-06-01')) v(anchor_date)),
multi AS (
  SELECT a.anchor_date, p.esiid, p.account_id, CAST(k AS INTEGER) AS date_key,
         CAST(a.anchor_date - CAST(k AS INTEGER) AS DATE) AS period_date
  FROM pairs p, anchors a, range(1, 31) t(k))
SELECT m.anchor_date, m.esiid, m.account_id, m.date_key, m.period_date,
       CAST(round_even(coalesce(d.usage, 0), 3) AS DECIMAL(18,3)) AS usage, CAST(coalesce(w.avg_temp, -999) AS DECIMAL(5,1)) AS avg_temp
FROM multi m LEFT JOIN daily d ON d.esiid = m.esiid AND d.usage_date = m.period_date
LEFT JOIN weather_days w ON w.esiid = m.esiid AND w.period_date = m.period_date"""
    )


USAGE_REPORT_BACKFILL_SQL = _backfill_sql()


def _data_file_sql() -> str:
    from wattline.operators.lookback import _over_inputs

    return _over_inputs(
        r"""SELECT row_number() OVER (ORDER BY section, account_id, esiid, period_date) AS line_no, line
FROM (SELECT 0 AS section, NULL AS account_id, NULL AS esiid, NULL AS period_date, 'DateKey, PeriodDate, Usage, AvgTemp, AccountID' AS line
      UNION ALL
      SELECT 1, s.account_id, s.esiid, s.period_date,
             concat_ws(', ', s.date_key, strftime(s.period_date, '%-m/%-d/%Y'),
                       regexp_replace(regexp_replace(CAST(CAST(round_even(coalesce(d.usage, 0), 3) AS DECIMAL(18,3)) AS VARCHAR), '0+$', ''), '\.$', ''),
                       regexp_replace(regexp_replace(CAST(CAST(coalesce(w.avg_temp, -999) AS DECIMAL(5,1)) AS VARCHAR), '0+$', ''), '\.$', ''),
                       s.account_id)
      FROM spine s LEFT JOIN daily d ON d.esiid = s.esiid AND d.usage_date = s.period_date
      LEFT JOIN weather_days w ON w.esiid = s.esiid AND w.period_date = s.period_date)""",
        count=90,
    ).replace("DATE '2024-03-01'", "DATE '2024-06-01'")


USAGE_DATA_FILE_SQL = _data_file_sql()
