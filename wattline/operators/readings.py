"""The keyed readings table: typing the legacy store and last-write-wins merges.

A reading is one meter's energy for one quarter-hour, keyed by
``(esiid, start_ts)``. The table keeps, beside the reading's own columns, the
arrival position of the line that wrote it (``received_at``, ``file_name``,
``line_no``), so merges compare arrival positions instead of relying on the
order batches are applied: loading the same lines twice, or in several
batches, gives the same table. Rows carried over from the legacy store have no
arrival position and lose to any accepted line.

Merges shuffle narrow rows once, by meter and usage date, and then keep the first row of each
``(esiid, start_ts)`` in arrival order. Columns that a report does not use are pruned
before the shuffle, and everything that a report sums per meter-day needs no second one. A meter with a
long history still spreads over all partitions because each of its days is dealt out by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.formatting import reading_key
from wattline.functions.parsing import (
    classify_flag,
    daypart,
    parse_kwh,
    parse_mdy_date,
    parse_start_minute,
    start_timestamp,
    trim_ascii,
)
from wattline.operators.intervals import PARSED_LINES_CTE, accepted_lines

KEY = ["esiid", "start_ts"]
# The usage date is a function of the start, so grouping by it as well changes
# nothing, but lets Catalyst push date (and meter) filters below the merge.
GROUP_KEY = ["esiid", "usage_date", "start_ts"]
DAY_KEY = ["esiid", "usage_date"]

READING_COLUMNS = [
    "esiid",
    "start_ts",
    "usage_date",
    "daypart",
    "end_time",
    "usage_kwh",
    "flag",
    "read_flag",
    "source",
]

# Arrival position of the line that last wrote a row; NULL for legacy rows.
ARRIVAL_COLUMNS = ["received_at", "file_name", "line_no"]

TABLE_COLUMNS = READING_COLUMNS + ARRIVAL_COLUMNS

# Sort text of a legacy row's key: NULL for the canonical spelling, which is preferred; lines have none.
SPELLING = "_spelling"


def arrival_order() -> Column:
    """Sort key of a row: any line beats a legacy row, then later arrival wins."""
    return F.struct(
        F.col("received_at").isNotNull().alias("from_line"),
        F.col("received_at"),
        F.col("file_name"),
        F.col("line_no"),
    )


def newest_first() -> list[Column]:
    """Sort columns that put the row with the greatest ``arrival_order`` first."""
    return [F.col("received_at").isNotNull().desc(), *[F.col(c).desc() for c in ARRIVAL_COLUMNS]]


def derived_columns() -> dict[str, Column]:
    """Columns of a reading that follow from its others, so that shuffles can leave them out."""
    minute = F.hour("start_ts") * 60 + F.minute("start_ts")
    return {"daypart": daypart(minute), "read_flag": classify_flag(F.col("flag"))}


def first_per_reading(rows: DataFrame, order: list[Column], by_date: bool = False) -> DataFrame:
    """The first row, in ``order``, of every ``(esiid, start_ts)``; ``by_date`` leaves the rows sorted by date, meter and start."""
    key = sorted(GROUP_KEY, key=lambda c: c != "usage_date") if by_date else GROUP_KEY
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def deal_out(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows shuffled by meter-day, into ``partitions`` parts or as many as the session sets."""
    return rows.repartition(*DAY_KEY) if partitions is None else rows.repartition(partitions, *DAY_KEY)


def typed_store_rows(store: DataFrame) -> DataFrame:
    """Legacy text readings typed with the interval-line field rules, before collapsing.

    Rows with an empty meter id, a bad date or a bad start time are dropped; a
    missing or non-numeric kWh becomes NULL and the row stays.
    """
    # A one-row generator is a plan boundary: each field is trimmed and parsed once, not for every column and filter that uses it.
    fields = store.select(
        "usage_date_time",
        "estimated_actual",
        F.inline(
            F.array(
                F.struct(
                    trim_ascii(F.col("esiid")).alias("esiid"),
                    parse_mdy_date(trim_ascii(F.col("usage_date"))).alias("usage_date"),
                    parse_start_minute(trim_ascii(F.col("usage_start_time"))).alias("_minute"),
                )
            )
        ),
        F.col("usage_end_time"),
        F.col("usage_kwh"),
    )
    minute = F.col("_minute")
    return fields.where((F.col("esiid") != F.lit("")) & F.col("usage_date").isNotNull() & minute.isNotNull()).select(
        "esiid",
        start_timestamp(F.col("usage_date"), minute).alias("start_ts"),
        "usage_date",
        daypart(minute).alias("daypart"),
        trim_ascii(F.col("usage_end_time")).alias("end_time"),
        parse_kwh(trim_ascii(F.col("usage_kwh"))).alias("usage_kwh"),
        F.col("estimated_actual").alias("flag"),
        classify_flag(F.col("estimated_actual")).alias("read_flag"),
        "usage_date_time",
    )


def _respelled() -> Column:
    canonical = F.col("usage_date_time") == reading_key(F.col("start_ts"))
    return F.coalesce(~canonical, F.lit(True))


def _store_preference() -> Column:
    """Smallest wins: the canonical key text first, then the smallest key text."""
    return F.struct(_respelled().alias("respelled"), F.col("usage_date_time"))


def read_readings_store(store: DataFrame, partitions: int | None = None) -> DataFrame:
    """Typed legacy readings, one row per ``(esiid, start_ts)``, respelled keys collapsed."""
    typed = deal_out(typed_store_rows(store), partitions)
    kept = first_per_reading(typed, [_respelled().asc(), F.col("usage_date_time").asc()])
    return kept.withColumn("source", F.lit("store")).select(
        *KEY, "usage_date", *[c for c in READING_COLUMNS if c not in GROUP_KEY]
    )


def respelled_store_keys(store: DataFrame) -> DataFrame:
    """Meter instants held by two or more stored rows under different key texts."""
    typed = typed_store_rows(store)
    return (
        typed.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            (
                F.count_distinct("usage_kwh")
                + F.max(F.when(F.col("usage_kwh").isNull(), 1).otherwise(0))
            ).alias("values"),
            F.min_by("usage_date_time", _store_preference()).alias("kept_key"),
        )
        .where(F.col("spellings") >= 2)
    )


def store_table_rows(store_readings: DataFrame, *more: str) -> DataFrame:
    """Typed legacy readings in the table's row form (no arrival position), with the columns ``more`` added."""
    return store_readings.select(
        *READING_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        *more,
    )


def spelled_store_rows(store: DataFrame) -> DataFrame:
    """Legacy text readings in the table's row form, before respelled keys are collapsed, with ``SPELLING``."""
    spelling = F.when(_respelled(), F.coalesce(F.concat(F.lit("="), F.col("usage_date_time")), F.lit("")))
    return store_table_rows(typed_store_rows(store).withColumns({"source": F.lit("store"), SPELLING: spelling}), SPELLING)


def line_table_rows(parsed: DataFrame) -> DataFrame:
    """Accepted parsed lines in the table's row form."""
    return accepted_lines(parsed).select(
        *[c for c in READING_COLUMNS if c != "source"],
        F.lit("line").alias("source"),
        *ARRIVAL_COLUMNS,
    )


def latest_per_key(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Keep the row with the latest arrival position per ``(esiid, start_ts)``."""
    kept = first_per_reading(deal_out(rows, partitions), newest_first())
    return kept.select(*KEY, "usage_date", *[c for c in TABLE_COLUMNS if c not in GROUP_KEY])


def merge_readings(table_rows: DataFrame, parsed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Upsert accepted lines into table rows; the latest line per key wins.

    ``table_rows`` are rows already in table form (a stored table or typed
    legacy readings); rejected lines change nothing.
    """
    return latest_per_key(table_rows.select(*TABLE_COLUMNS).unionByName(line_table_rows(parsed)), partitions)


def upsert_readings(store_readings: DataFrame, parsed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Readings after merging accepted lines into the typed legacy readings.

    One row per ``(esiid, start_ts)``; ``source`` is ``line`` when a line won
    and ``store`` when the stored row was kept. ``partitions`` is for inputs that need more parts than the session sets.
    """
    return merge_readings(store_table_rows(store_readings), parsed, partitions).select(*READING_COLUMNS)


def current_readings(store: DataFrame, parsed: DataFrame, partitions: int | None = None) -> DataFrame:
    """``upsert_readings`` straight from the legacy text store, which then needs no shuffle of its own.

    The preferred spelling of a stored key is a further sort column of the one merge: the canonical text, then the smallest.
    """
    rows = spelled_store_rows(store).unionByName(line_table_rows(parsed), allowMissingColumns=True)
    derived = derived_columns()
    kept = first_per_reading(deal_out(rows.drop(*derived), partitions), [*newest_first(), F.col(SPELLING).asc()])
    return kept.withColumns(derived).select(*READING_COLUMNS)


def load_row_counts(parsed: DataFrame) -> DataFrame:
    """The load report per file: lines read, accepted, rejected, kept and superseded.

    ``kept`` counts a file's accepted lines that are the latest for their key
    across all files. The winning file of each key is found with one keyed
    aggregation and then counted per file, so no line-level join is needed.
    """
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    winners = (
        accepted_lines(parsed)
        .groupBy(*KEY)
        .agg(F.max_by("file_name", arrival_order()).alias("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    return (
        per_file.join(winners, "file_name", "left")
        .select(
            "file_name",
            "lines_read",
            "accepted",
            "rejected",
            F.coalesce(F.col("kept"), F.lit(0)).alias("kept"),
            (F.col("accepted") - F.coalesce(F.col("kept"), F.lit(0))).alias("superseded"),
            "first_received",
            "last_received",
        )
    )


def late_corrections(parsed: DataFrame) -> DataFrame:
    """Meter intervals whose value or flag was revised by a later line.

    One keyed aggregation: the first and final versions come from ``min_by``
    and ``max_by`` on the arrival position.
    """
    order = arrival_order()
    return (
        accepted_lines(parsed)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by(F.struct("usage_kwh", "flag", "received_at"), order).alias("first"),
            F.max_by(F.struct("usage_kwh", "flag", "received_at", "usage_date"), order).alias("final"),
            (F.min("usage_kwh") != F.max("usage_kwh")).alias("kwh_changed"),
            (F.min("flag") != F.max("flag")).alias("flag_changed"),
        )
        .where((F.col("versions") >= 2) & (F.col("kwh_changed") | F.col("flag_changed")))
        .select(
            *KEY,
            "versions",
            F.col("first.usage_kwh").alias("first_kwh"),
            F.col("first.flag").alias("first_flag"),
            F.col("final.usage_kwh").alias("final_kwh"),
            F.col("final.flag").alias("final_flag"),
            F.col("first.received_at").alias("first_received"),
            F.col("final.received_at").alias("final_received"),
            F.date_diff(F.to_date(F.col("final.received_at")), F.col("final.usage_date")).cast("int").alias("lag_days"),
        )
    )


# Reference SQL (DuckDB dialect) for the tests. ``STORE_ROWS_CTE`` types the
# legacy store; ``READINGS_CTES`` adds the parsed lines and the merged
# readings (``readings``) that most reports start from.
STORE_ROWS_CTE = r"""
store_rows AS (
  SELECT * FROM (
    SELECT esiid_f AS esiid,
           CAST(d AS TIMESTAMP) + to_minutes(mins) AS start_ts,
           d AS usage_date,
           CAST(floor(mins / 15) AS INTEGER) AS daypart,
           trim(usage_end_time, ' ' || chr(9)) AS end_time,
           CASE WHEN regexp_full_match(kwh_f, '-?[0-9]+(\.[0-9]{0,6})?')
                THEN TRY_CAST(kwh_f AS DECIMAL(18,6)) END AS usage_kwh,
           estimated_actual AS flag,
           CASE WHEN estimated_actual = 'A' THEN 'actual' WHEN estimated_actual = 'E' THEN 'estimated'
                ELSE 'other' END AS read_flag,
           usage_date_time
    FROM (
      SELECT *,
             CASE WHEN regexp_full_match(date_f, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(date_f, '%m/%d/%Y') AS DATE) END AS d,
             CASE WHEN regexp_full_match(start_f, '[0-9]{1,2}:[0-9]{2}')
                   AND TRY_CAST(split_part(start_f, ':', 1) AS INTEGER) <= 23
                   AND TRY_CAST(split_part(start_f, ':', 2) AS INTEGER) <= 59
                  THEN TRY_CAST(split_part(start_f, ':', 1) AS INTEGER) * 60
                       + TRY_CAST(split_part(start_f, ':', 2) AS INTEGER) END AS mins
      FROM (SELECT *, trim(esiid, ' ' || chr(9)) AS esiid_f,
                   trim(usage_date, ' ' || chr(9)) AS date_f,
                   trim(usage_start_time, ' ' || chr(9)) AS start_f,
                   trim(usage_kwh, ' ' || chr(9)) AS kwh_f
            FROM meter_readings)))
  WHERE esiid <> '' AND usage_date IS NOT NULL AND start_ts IS NOT NULL
),
store_readings AS (
  SELECT esiid, start_ts, usage_date, daypart, end_time, usage_kwh, flag, read_flag, 'store' AS source
  FROM (SELECT *, row_number() OVER (
          PARTITION BY esiid, start_ts
          ORDER BY (usage_date_time = strftime(start_ts, '%-m/%-d/%Y %-H:%M')) IS NOT TRUE, usage_date_time) AS rn
        FROM store_rows)
  WHERE rn = 1
)"""

READINGS_CTES = (
    "WITH "
    + PARSED_LINES_CTE
    + ","
    + STORE_ROWS_CTE
    + """,
readings AS (
  SELECT esiid, start_ts, usage_date, daypart, end_time, usage_kwh, flag, read_flag, source
  FROM (SELECT *, row_number() OVER (
          PARTITION BY esiid, start_ts
          ORDER BY pri DESC, received_at DESC, file_name DESC, line_no DESC) AS rn
        FROM (SELECT esiid, start_ts, usage_date, daypart, end_time, usage_kwh, flag, read_flag,
                     'line' AS source, 1 AS pri, received_at, file_name, line_no
              FROM parsed_lines WHERE reject_reason IS NULL
              UNION ALL
              SELECT *, 0, NULL, NULL, NULL FROM store_readings))
  WHERE rn = 1
)"""
)

READ_READINGS_STORE_SQL = "WITH " + STORE_ROWS_CTE + " SELECT * FROM store_readings"

RESPELLED_STORE_KEYS_SQL = (
    "WITH "
    + STORE_ROWS_CTE
    + """
SELECT esiid, start_ts, count(*) AS spellings,
       count(DISTINCT usage_kwh) + max(CASE WHEN usage_kwh IS NULL THEN 1 ELSE 0 END) AS "values",
       arg_min(usage_date_time, ((usage_date_time = strftime(start_ts, '%-m/%-d/%Y %-H:%M')) IS NOT TRUE, usage_date_time)) AS kept_key
FROM store_rows GROUP BY esiid, start_ts HAVING count(*) >= 2"""
)

UPSERT_READINGS_SQL = READINGS_CTES + " SELECT * FROM readings"

LOAD_ROW_COUNTS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """,
ranked AS (
  SELECT file_name, row_number() OVER (PARTITION BY esiid, start_ts
                                       ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
  FROM parsed_lines WHERE reject_reason IS NULL)
SELECT p.file_name, count(*) AS lines_read,
       count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       coalesce(max(k.kept), 0) AS kept,
       count(*) FILTER (WHERE reject_reason IS NULL) - coalesce(max(k.kept), 0) AS superseded,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM parsed_lines p
LEFT JOIN (SELECT file_name, count(*) AS kept FROM ranked WHERE rn = 1 GROUP BY file_name) k
  ON k.file_name = p.file_name
GROUP BY p.file_name"""
)

LATE_CORRECTIONS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """
SELECT esiid, start_ts, count(*) AS versions,
       arg_min(usage_kwh, (received_at, file_name, line_no)) AS first_kwh,
       arg_min(flag, (received_at, file_name, line_no)) AS first_flag,
       arg_max(usage_kwh, (received_at, file_name, line_no)) AS final_kwh,
       arg_max(flag, (received_at, file_name, line_no)) AS final_flag,
       min(received_at) AS first_received,
       arg_max(received_at, (received_at, file_name, line_no)) AS final_received,
       CAST(date_diff('day', min(usage_date), CAST(arg_max(received_at, (received_at, file_name, line_no)) AS DATE)) AS INTEGER) AS lag_days
FROM parsed_lines WHERE reject_reason IS NULL
GROUP BY esiid, start_ts
HAVING count(*) >= 2 AND count(DISTINCT (usage_kwh, flag)) >= 2"""
)
