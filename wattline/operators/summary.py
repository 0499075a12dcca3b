"""The daily summary store: parsing, typing, keyed replacement and weather merge.

Summary rows are keyed by ``(esiid, period_date)``. Replacing rows by key is an
anti-join of the stored rows against the new keys followed by a union, so the
store is never collapsed through a single task; both sides are shuffled once
on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.parsing import (
    TEMP_SENTINEL,
    TEMP_TYPE,
    USAGE_TYPE,
    field,
    parse_decimal,
    parse_int,
    parse_ymd_date,
    trim_ascii,
)

KEY = ["esiid", "period_date"]
SUMMARY_COLUMNS = ["esiid", "period_date", "date_key", "usage", "avg_temp", "account_id"]

SUMMARY_REJECT_REASONS = [
    "too_few_fields",
    "header",
    "bad_esiid",
    "bad_date",
    "bad_key",
    "bad_usage",
    "bad_temp",
    "bad_account",
]


def _temp_value(text: Column) -> Column:
    value = parse_decimal(text, TEMP_TYPE)
    return F.when(value != F.lit(TEMP_SENTINEL), value)


def read_summary_store(store: DataFrame) -> DataFrame:
    """Typed stored summary rows; rows whose period date does not parse are dropped.

    Absent or unparseable attributes become NULL, so sparse rows (written by a
    weather merge) keep NULL key, usage and account.
    """
    t = {c: trim_ascii(F.col(c)) for c in SUMMARY_COLUMNS}
    typed = store.select(
        t["esiid"].alias("esiid"),
        parse_ymd_date(t["period_date"]).alias("period_date"),
        parse_int(t["date_key"]).alias("date_key"),
        parse_decimal(t["usage"], USAGE_TYPE).alias("usage"),
        _temp_value(t["avg_temp"]).alias("avg_temp"),
        parse_int(t["account_id"], "bigint").alias("account_id"),
    )
    return typed.where(F.col("period_date").isNotNull())


def parse_summary_lines(lines: DataFrame) -> DataFrame:
    """Parse ``esiid,period_date,date_key,usage,avg_temp,account`` lines or give a reject reason."""
    parts = F.split(F.regexp_replace(F.col("line"), r"\r\z", ""), ",", -1)
    f = [trim_ascii(field(parts, i)) for i in range(1, 7)]
    staged = lines.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        F.size(parts).alias("_n"),
        f[0].alias("_esiid"),
        parse_ymd_date(f[1]).alias("_date"),
        parse_int(f[2]).alias("_key"),
        parse_decimal(f[3], USAGE_TYPE).alias("_usage"),
        parse_decimal(f[4], TEMP_TYPE).alias("_temp"),
        parse_int(f[5], "bigint").alias("_account"),
    )
    reason = (
        F.when(F.col("_n") < 6, F.lit("too_few_fields"))
        .when(F.upper(F.col("_esiid")) == F.lit("ESIID"), F.lit("header"))
        .when(F.col("_esiid") == F.lit(""), F.lit("bad_esiid"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(F.col("_key").isNull(), F.lit("bad_key"))
        .when(F.col("_usage").isNull(), F.lit("bad_usage"))
        .when(F.col("_temp").isNull(), F.lit("bad_temp"))
        .when(F.col("_account").isNull(), F.lit("bad_account"))
    )
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return staged.select(
        "line_id",
        F.when(ok, F.col("_esiid")).alias("esiid"),
        F.when(ok, F.col("_date")).alias("period_date"),
        F.when(ok, F.col("_key")).alias("date_key"),
        F.when(ok, F.col("_usage")).alias("usage"),
        F.when(ok & (F.col("_temp") != F.lit(TEMP_SENTINEL)), F.col("_temp")).alias("avg_temp"),
        F.when(ok, F.col("_account")).alias("account_id"),
        "reject_reason",
        "file_name",
        "line_no",
        "line",
    )


def summary_batch(parsed: DataFrame) -> DataFrame:
    """Accepted summary lines, the greatest ``(file_name, line_no)`` winning per key."""
    accepted = parsed.where(F.col("reject_reason").isNull())
    value_cols = [c for c in SUMMARY_COLUMNS if c not in KEY]
    winner = F.max_by(F.struct(*value_cols), F.struct("file_name", "line_no"))
    return accepted.groupBy(*KEY).agg(winner.alias("w")).select(*KEY, *[F.col(f"w.{c}").alias(c) for c in value_cols])


def summary_range(summary: DataFrame, esiid: str, first: str, last: str) -> DataFrame:
    """One meter's summary rows between two dates, inclusive, in either order."""
    lo, hi = sorted([first, last])
    return summary.where(
        (F.col("esiid") == F.lit(esiid))
        & F.col("period_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    )


def carry_forward(summary: DataFrame) -> DataFrame:
    """Fill NULL key, usage and account from the meter's previous row, as the legacy export did.

    The window is per meter over daily rows, so its size per task is bounded
    by the number of days a meter has, not by how many lines it sent.
    """
    w = Window.partitionBy("esiid").orderBy("period_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: F.last(c, ignorenulls=True).over(w) for c in ["date_key", "usage", "account_id"]}
    carried = F.lit(False)
    for c, v in filled.items():
        carried = carried | (F.col(c).isNull() & v.isNotNull())
    return summary.select(
        "esiid",
        "period_date",
        filled["date_key"].alias("date_key"),
        filled["usage"].alias("usage"),
        "avg_temp",
        filled["account_id"].alias("account_id"),
        carried.alias("carried"),
    )


def merge_weather(summary: DataFrame, weather_days: DataFrame, insert_missing: bool = True) -> DataFrame:
    """Set only the temperature of summary rows from known weather, keyed by meter and date.

    A weather key without a stored row inserts a sparse row (only meter, date
    and temperature) unless ``insert_missing`` is False. Unknown weather never
    overwrites. ``source`` is ``store``, ``updated`` or ``inserted``.
    """
    known = weather_days.where(F.col("avg_temp").isNotNull()).select(*KEY, F.col("avg_temp").alias("_new_temp"))
    how = "full" if insert_missing else "left"
    s = summary.select(*SUMMARY_COLUMNS).withColumn("_stored", F.lit(True))
    merged = s.join(known, KEY, how)
    source = (
        F.when(F.col("_stored").isNull(), F.lit("inserted"))
        .when(F.col("_new_temp").isNotNull(), F.lit("updated"))
        .otherwise(F.lit("store"))
    )
    return merged.select(
        "esiid",
        "period_date",
        "date_key",
        "usage",
        F.coalesce(F.col("_new_temp"), F.col("avg_temp")).cast(TEMP_TYPE).alias("avg_temp"),
        "account_id",
        source.alias("source"),
    )


def summary_reconciliation(summary: DataFrame, daily: DataFrame) -> DataFrame:
    """Stored summary days whose usage differs from usage recomputed from the readings."""
    d = daily.select("esiid", F.col("usage_date").alias("period_date"), F.col("usage").alias("_u"))
    stored = summary.where(F.col("usage").isNotNull()).select(*KEY, F.col("usage").alias("stored_usage"))
    recomputed = F.coalesce(F.bround(F.col("_u"), 3), F.lit(0)).cast(USAGE_TYPE)
    joined = stored.join(d, KEY, "left").select(*KEY, "stored_usage", recomputed.alias("recomputed"))
    return joined.where(F.col("stored_usage") != F.col("recomputed")).withColumn(
        "difference", (F.col("recomputed") - F.col("stored_usage")).cast("decimal(19,3)")
    )


# Reference SQL (DuckDB dialect) for the tests.
SUMMARY_STORE_CTE = r"""summary_store AS (
  SELECT * FROM (
    SELECT trim(esiid, ' ' || chr(9)) AS esiid,
           CASE WHEN regexp_full_match(trim(period_date, ' ' || chr(9)), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN CAST(try_strptime(trim(period_date, ' ' || chr(9)), '%Y/%m/%d') AS DATE) END AS period_date,
           CASE WHEN regexp_full_match(trim(date_key, ' ' || chr(9)), '-?[0-9]+')
                THEN TRY_CAST(trim(date_key, ' ' || chr(9)) AS INTEGER) END AS date_key,
           CASE WHEN regexp_full_match(trim(usage, ' ' || chr(9)), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(usage, ' ' || chr(9)) AS DECIMAL(18,3)) END AS usage,
           CASE WHEN regexp_full_match(trim(avg_temp, ' ' || chr(9)), '-?[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(trim(avg_temp, ' ' || chr(9)) AS DECIMAL(5,1)) <> -999
                THEN TRY_CAST(trim(avg_temp, ' ' || chr(9)) AS DECIMAL(5,1)) END AS avg_temp,
           CASE WHEN regexp_full_match(trim(account_id, ' ' || chr(9)), '-?[0-9]+')
                THEN TRY_CAST(trim(account_id, ' ' || chr(9)) AS BIGINT) END AS account_id
    FROM daily_summary)
  WHERE period_date IS NOT NULL)"""

PARSED_SUMMARY_LINES_CTE = r"""parsed_summary AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN ok THEN f1 END AS esiid, CASE WHEN ok THEN d END AS period_date,
         CASE WHEN ok THEN k END AS date_key, CASE WHEN ok THEN u END AS usage,
         CASE WHEN ok AND t <> -999 THEN t END AS avg_temp, CASE WHEN ok THEN a END AS account_id,
         reject_reason
  FROM (SELECT *, reject_reason IS NULL AS ok FROM (
    SELECT *, CASE WHEN n < 6 THEN 'too_few_fields' WHEN upper(f1) = 'ESIID' THEN 'header'
                   WHEN f1 = '' THEN 'bad_esiid' WHEN d IS NULL THEN 'bad_date' WHEN k IS NULL THEN 'bad_key'
                   WHEN u IS NULL THEN 'bad_usage' WHEN t IS NULL THEN 'bad_temp' WHEN a IS NULL THEN 'bad_account' END AS reject_reason
    FROM (
      SELECT *,
             CASE WHEN regexp_full_match(f2, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(f2, '%Y/%m/%d') AS DATE) END AS d,
             CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS k,
             CASE WHEN regexp_full_match(f4, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f4 AS DECIMAL(18,3)) END AS u,
             CASE WHEN regexp_full_match(f5, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f5 AS DECIMAL(5,1)) END AS t,
             CASE WHEN regexp_full_match(f6, '-?[0-9]+') THEN TRY_CAST(f6 AS BIGINT) END AS a
      FROM (SELECT line_id, file_name, line_no, len(p) AS n,
                   trim(p[1], ' ' || chr(9)) AS f1, trim(p[2], ' ' || chr(9)) AS f2, trim(p[3], ' ' || chr(9)) AS f3,
                   trim(p[4], ' ' || chr(9)) AS f4, trim(p[5], ' ' || chr(9)) AS f5, trim(p[6], ' ' || chr(9)) AS f6
            FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM summary_lines))))))"""

SUMMARY_BATCH_CTE = """summary_batch AS (
  SELECT esiid, period_date, date_key, usage, avg_temp, account_id FROM (
    SELECT *, row_number() OVER (PARTITION BY esiid, period_date ORDER BY file_name DESC, line_no DESC) AS rn
    FROM parsed_summary WHERE reject_reason IS NULL) WHERE rn = 1)"""

READ_SUMMARY_STORE_SQL = "WITH " + SUMMARY_STORE_CTE + " SELECT * FROM summary_store"

PARSE_SUMMARY_LINES_SQL = (
    "WITH "
    + PARSED_SUMMARY_LINES_CTE
    + " SELECT line_id, esiid, period_date, date_key, usage, avg_temp, account_id, reject_reason FROM parsed_summary"
)

UPSERT_DAILY_SUMMARY_SQL = (
    "WITH "
    + SUMMARY_STORE_CTE
    + ","
    + PARSED_SUMMARY_LINES_CTE
    + ","
    + SUMMARY_BATCH_CTE
    + """
SELECT * FROM summary_batch
UNION ALL
SELECT * FROM summary_store s
WHERE NOT EXISTS (SELECT 1 FROM summary_batch b WHERE b.esiid = s.esiid AND b.period_date = s.period_date)"""
)

SUMMARY_RANGE_SQL = (
    "WITH "
    + SUMMARY_STORE_CTE
    + """
SELECT * FROM summary_store WHERE esiid = '70499900000000007'
  AND period_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'"""
)

CARRY_FORWARD_SQL = (
    "WITH "
    + SUMMARY_STORE_CTE
    + """
SELECT esiid, period_date,
       last_value(date_key IGNORE NULLS) OVER w AS date_key,
       last_value(usage IGNORE NULLS) OVER w AS usage,
       avg_temp,
       last_value(account_id IGNORE NULLS) OVER w AS account_id,
       (date_key IS NULL AND last_value(date_key IGNORE NULLS) OVER w IS NOT NULL)
       OR (usage IS NULL AND last_value(usage IGNORE NULLS) OVER w IS NOT NULL)
       OR (account_id IS NULL AND last_value(account_id IGNORE NULLS) OVER w IS NOT NULL) AS carried
FROM summary_store
WINDOW w AS (PARTITION BY esiid ORDER BY period_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)


def _summary_over_readings(select: str) -> str:
    from wattline.operators.readings import READINGS_CTES
    from wattline.operators.usage import DAILY_USAGE_CTE

    return READINGS_CTES + ",\n" + DAILY_USAGE_CTE + ",\n" + SUMMARY_STORE_CTE + "\n" + select


SUMMARY_RECONCILIATION_SQL = _summary_over_readings(
    """SELECT * , CAST(recomputed - stored_usage AS DECIMAL(19,3)) AS difference FROM (
  SELECT s.esiid, s.period_date, s.usage AS stored_usage,
         CAST(round_even(coalesce(d.usage, 0), 3) AS DECIMAL(18,3)) AS recomputed
  FROM summary_store s LEFT JOIN daily d ON d.esiid = s.esiid AND d.usage_date = s.period_date
  WHERE s.usage IS NOT NULL)
WHERE stored_usage <> recomputed"""
)


def _merge_weather_sql() -> str:
    from wattline.operators.roster import ROSTER_PAIRS_CTE, WEATHER_ROWS_CTE

    return (
        "WITH "
        + SUMMARY_STORE_CTE
        + ",\n"
        + ROSTER_PAIRS_CTE
        + ",\n"
        + WEATHER_ROWS_CTE
        + """,
fetched AS (
  SELECT esiid, period_date, max(avg_temp) AS avg_temp FROM weather_rows
  WHERE period_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
    AND account_id IN (SELECT account_id FROM pairs)
  GROUP BY esiid, period_date HAVING max(avg_temp) IS NOT NULL)
SELECT coalesce(s.esiid, f.esiid) AS esiid, coalesce(s.period_date, f.period_date) AS period_date,
       s.date_key, s.usage, coalesce(f.avg_temp, s.avg_temp) AS avg_temp, s.account_id,
       CASE WHEN s.esiid IS NULL THEN 'inserted' WHEN f.avg_temp IS NOT NULL THEN 'updated' ELSE 'store' END AS source
FROM summary_store s FULL JOIN fetched f ON f.esiid = s.esiid AND f.period_date = s.period_date"""
    )


MERGE_WEATHER_INTO_SUMMARY_SQL = _merge_weather_sql()

IMPORT_SUMMARY_LINES_SQL = (
    "WITH "
    + SUMMARY_STORE_CTE
    + ","
    + PARSED_SUMMARY_LINES_CTE
    + ","
    + SUMMARY_BATCH_CTE
    + """
SELECT *, 'line' AS source FROM summary_batch
UNION ALL
SELECT *, 'store' AS source FROM summary_store s
WHERE NOT EXISTS (SELECT 1 FROM summary_batch b WHERE b.esiid = s.esiid AND b.period_date = s.period_date)"""
)
