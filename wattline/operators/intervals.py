"""Parsing and validating raw interval lines, and the load reports built on them.

An interval line has six comma-separated fields: meter id, date ``M/d/yyyy``,
start time ``H:mm``, end time, kWh and a read flag. Parsing is one narrow
projection over the lines (no shuffle), so it runs at scan speed inside
whole-stage code generation. Each line either parses into typed columns or
carries the first reason it is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.parsing import (
    KWH_TYPE,
    classify_flag,
    daypart,
    field,
    parse_kwh,
    parse_mdy_date,
    parse_start_minute,
    start_timestamp,
    strip_line_noise,
    trim_ascii,
)

# Reject reasons, in the order the checks run; the first failing one is kept.
REJECT_REASONS = ["too_few_fields", "bad_esiid", "bad_date", "bad_time", "bad_kwh"]

PARSED_COLUMNS = [
    "line_id",
    "esiid",
    "usage_date",
    "start_ts",
    "daypart",
    "end_time",
    "usage_kwh",
    "flag",
    "read_flag",
    "reject_reason",
]


def _fields(line: Column, skip_empty: bool) -> Column:
    parts = F.split(strip_line_noise(line), ",", -1)
    if skip_empty:
        # Tokenizer that drops empty fields: later fields shift left.
        parts = F.filter(parts, lambda t: t != F.lit(""))
    return parts


def parse_lines(lines: DataFrame, skip_empty: bool = False) -> DataFrame:
    """Split raw lines into typed fields plus ``reject_reason``, keeping the line's metadata.

    Returns every input column plus ``esiid, usage_date, start_ts, daypart,
    end_time, usage_kwh, flag, read_flag, reject_reason``. Rejected lines have
    NULL typed columns. ``skip_empty=True`` drops empty fields before taking
    positions, for files written for a tokenizer that drops empty fields.

    The line is split exactly once, inside a one-element ``explode``. A
    generator is a plan boundary: when a later filter on ``reject_reason`` is
    pushed down, Catalyst cannot inline the field rules into it, so the
    whole-line regular expressions and the split run once per line rather than
    once per field reference (junk lines run to thousands of characters).
    """
    split = lines.select("*", F.explode(F.array(_fields(F.col("line"), skip_empty))).alias("_parts"))
    parts = F.col("_parts")
    f_esiid = trim_ascii(field(parts, 1))
    f_date = trim_ascii(field(parts, 2))
    f_start = trim_ascii(field(parts, 3))
    f_end = trim_ascii(field(parts, 4))
    f_kwh = trim_ascii(field(parts, 5))
    f_flag = field(parts, 6)

    parsed = split.select(
        *lines.columns,
        F.size(parts).alias("_n_fields"),
        f_esiid.alias("_esiid"),
        parse_mdy_date(f_date).alias("_date"),
        parse_start_minute(f_start).alias("_minute"),
        f_end.alias("_end"),
        parse_kwh(f_kwh).alias("_kwh"),
        f_flag.alias("_flag"),
    )
    reason = (
        F.when(F.col("_n_fields") < 6, F.lit("too_few_fields"))
        .when(F.col("_esiid") == F.lit(""), F.lit("bad_esiid"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(F.col("_minute").isNull(), F.lit("bad_time"))
        .when(F.col("_kwh").isNull(), F.lit("bad_kwh"))
    )
    derived = [c for c in parsed.columns if c not in lines.columns]
    # A second one-row generator fixes the typed fields and the reason, so a
    # filter on the reason is evaluated against stored values, not re-derived.
    # The line's own columns pass beside the generator, so unused ones are
    # still pruned from the scan.
    parsed = parsed.select(
        *lines.columns,
        F.inline(F.array(F.struct(*[F.col(c) for c in derived], reason.alias("reject_reason")))),
    )
    ok = F.col("reject_reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return parsed.select(
        *lines.columns,
        keep(F.col("_esiid")).alias("esiid"),
        keep(F.col("_date")).alias("usage_date"),
        keep(start_timestamp(F.col("_date"), F.col("_minute"))).alias("start_ts"),
        keep(daypart(F.col("_minute"))).alias("daypart"),
        keep(F.col("_end")).alias("end_time"),
        keep(F.col("_kwh")).cast(KWH_TYPE).alias("usage_kwh"),
        keep(F.col("_flag")).alias("flag"),
        keep(classify_flag(F.col("_flag"))).alias("read_flag"),
        "reject_reason",
    )


def parse_interval_lines(lines: DataFrame, skip_empty: bool = False) -> DataFrame:
    """One row per line: ``line_id`` with the six typed fields or the reject reason."""
    return parse_lines(lines, skip_empty).select(*PARSED_COLUMNS)


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines that passed every check."""
    return parsed.where(F.col("reject_reason").isNull())


def quarantine_lines(parsed: DataFrame) -> DataFrame:
    """Every rejected line with its file, position, arrival time, raw text and reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "received_at", "line", "reject_reason"
    )


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, beside the file's total line count.

    One aggregation keyed by file name; the partial aggregate runs map-side, so
    only one small row per file and reason crosses the shuffle.
    """
    per_reason = (
        parsed.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            *[
                F.count_if(F.col("reject_reason") == F.lit(r)).alias(r)
                for r in REJECT_REASONS
            ],
        )
    )
    stacked = per_reason.select(
        "file_name",
        "total_lines",
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("reject_reason"), F.col(r).alias("lines")) for r in REJECT_REASONS])
        ).alias("r"),
    )
    return stacked.where(F.col("r.lines") > 0).select(
        "file_name", F.col("r.reject_reason").alias("reject_reason"), F.col("r.lines").alias("lines"), "total_lines"
    )


def flag_count_columns() -> list[Column]:
    """Aggregates counting actual, estimated and other read flags."""
    read_flag = F.col("read_flag")
    return [
        F.count_if(read_flag == F.lit("actual")).alias("actual"),
        F.count_if(read_flag == F.lit("estimated")).alias("estimated"),
        F.count_if(read_flag == F.lit("other")).alias("other"),
    ]


def read_flag_counts(parsed: DataFrame) -> DataFrame:
    """Accepted lines per file by read flag, before duplicates are removed."""
    return (
        accepted_lines(parsed)
        .groupBy("file_name")
        .agg(*flag_count_columns())
        .withColumn("accepted", F.col("actual") + F.col("estimated") + F.col("other"))
    )


def classify_read_flag(parsed: DataFrame) -> DataFrame:
    """Exception list: accepted lines whose flag is neither exactly ``A`` nor ``E``."""
    return accepted_lines(parsed).where(F.col("read_flag") == F.lit("other")).select(
        "line_id", "file_name", "line_no", "esiid", "start_ts", "flag"
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Exact line texts (byte for byte) that arrived two or more times, empty lines excluded.

    Grouping on the full text is one shuffle keyed by the line; identical texts
    combine map-side, so a file re-sent many times collapses before the shuffle.
    """
    return (
        lines.where(F.col("line") != F.lit(""))
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") >= 2)
    )


# Reference SQL (DuckDB dialect) over the raw ``interval_lines`` table, used by
# the tests as an independent statement of the parsing rules. ``PARSED_LINES_CTE``
# is a CTE body other reference queries build on.
PARSED_LINES_CTE = r"""
parsed_lines AS (
  SELECT line_id, file_name, line_no, received_at, line,
         CASE WHEN ok THEN esiid_f END AS esiid,
         CASE WHEN ok THEN d END AS usage_date,
         CASE WHEN ok THEN CAST(d AS TIMESTAMP) + to_minutes(mins) END AS start_ts,
         CASE WHEN ok THEN CAST(floor(mins / 15) AS INTEGER) END AS daypart,
         CASE WHEN ok THEN end_f END AS end_time,
         CASE WHEN ok THEN kwh END AS usage_kwh,
         CASE WHEN ok THEN flag_f END AS flag,
         CASE WHEN ok THEN CASE flag_f WHEN 'A' THEN 'actual' WHEN 'E' THEN 'estimated' ELSE 'other' END END AS read_flag,
         reject_reason
  FROM (
    SELECT *, reject_reason IS NULL AS ok
    FROM (
      SELECT *,
             CASE WHEN n < 6 THEN 'too_few_fields'
                  WHEN esiid_f = '' THEN 'bad_esiid'
                  WHEN d IS NULL THEN 'bad_date'
                  WHEN mins IS NULL THEN 'bad_time'
                  WHEN kwh IS NULL THEN 'bad_kwh' END AS reject_reason
      FROM (
        SELECT *,
               CASE WHEN regexp_full_match(date_f, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(date_f, '%m/%d/%Y') AS DATE) END AS d,
               CASE WHEN regexp_full_match(start_f, '[0-9]{1,2}:[0-9]{2}')
                     AND TRY_CAST(split_part(start_f, ':', 1) AS INTEGER) <= 23
                     AND TRY_CAST(split_part(start_f, ':', 2) AS INTEGER) <= 59
                    THEN CAST(split_part(start_f, ':', 1) AS INTEGER) * 60
                         + CAST(split_part(start_f, ':', 2) AS INTEGER) END AS mins,
               CASE WHEN regexp_full_match(kwh_f, '-?[0-9]+(\.[0-9]{0,6})?')
                    THEN TRY_CAST(kwh_f AS DECIMAL(18,6)) END AS kwh
        FROM (
          SELECT l.*, len(p) AS n,
                 trim(p[1], ' ' || chr(9)) AS esiid_f,
                 trim(p[2], ' ' || chr(9)) AS date_f,
                 trim(p[3], ' ' || chr(9)) AS start_f,
                 trim(p[4], ' ' || chr(9)) AS end_f,
                 trim(p[5], ' ' || chr(9)) AS kwh_f,
                 p[6] AS flag_f
          FROM (SELECT *, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ',') AS p
                FROM interval_lines) l))))
)"""

PARSE_INTERVAL_LINES_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """
SELECT line_id, esiid, usage_date, start_ts, daypart, end_time, usage_kwh, flag, read_flag, reject_reason
FROM parsed_lines"""
)

QUARANTINE_LINES_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """
SELECT line_id, file_name, line_no, received_at, line, reject_reason
FROM parsed_lines WHERE reject_reason IS NOT NULL"""
)

REJECT_REASON_COUNTS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """
SELECT file_name, reject_reason, lines, total_lines
FROM (SELECT file_name, reject_reason, count(*) AS lines,
             sum(count(*)) OVER (PARTITION BY file_name) AS total_lines
      FROM parsed_lines GROUP BY file_name, reject_reason)
WHERE reject_reason IS NOT NULL"""
)

READ_FLAG_COUNTS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """
SELECT file_name,
       count(*) FILTER (WHERE read_flag = 'actual') AS actual,
       count(*) FILTER (WHERE read_flag = 'estimated') AS estimated,
       count(*) FILTER (WHERE read_flag = 'other') AS other,
       count(*) AS accepted
FROM parsed_lines WHERE reject_reason IS NULL GROUP BY file_name"""
)

CLASSIFY_READ_FLAG_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """
SELECT line_id, file_name, line_no, esiid, start_ts, flag
FROM parsed_lines WHERE reject_reason IS NULL AND read_flag = 'other'"""
)

REPEATED_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM interval_lines WHERE line <> '' GROUP BY line HAVING count(*) >= 2"""
