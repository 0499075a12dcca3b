"""Batch jobs that write tables: ingest, summary store, weekday averages and exports.

Each job takes its inputs as DataFrames or paths plus the output locations,
does its work as Spark plans, writes through the keyed Parquet store, and
returns a small result (counts) or nothing. Jobs are safe to stop and rerun: every
table write publishes a whole new version at once or changes nothing, so repeating
a job, or resuming after a stop at any point, converges to the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from wattline.schemas import schema

from wattline.functions.parsing import TEMP_SENTINEL, TEMP_TYPE
from wattline.operators import intervals, readings, summary
from wattline.operators.history import VERSION_COLUMNS, reading_versions, readings_as_known
from wattline.operators.intervals import flag_count_columns
from wattline.operators.legacy_sync import apply_changes, store_changes
from wattline.operators.lookback import lookback_summary
from wattline.operators.report import export_fields, usage_report, usage_report_for_anchors
from wattline.operators.restatements import stale_summary_rows
from wattline.operators.usage import daily_usage
from wattline.session import checkpoint_dir, new_work_location
from wattline.sources.export import read_usage_csv, write_usage_csv
from wattline.sources.landed import read_landed_files
from wattline.sources.stores import newest_per_key, read_log, read_or_empty, remove_folder, table_exists, upsert_partitioned

READINGS_TABLE_SCHEMA = schema(
    "esiid STRING, start_ts TIMESTAMP_NTZ, usage_date DATE, daypart INT, end_time STRING, "
    "usage_kwh DECIMAL(18,6), flag STRING, read_flag STRING, source STRING, "
    "received_at TIMESTAMP_NTZ, file_name STRING, line_no INT"
)
QUARANTINE_SCHEMA = schema(
    "line_id BIGINT, file_name STRING, line_no INT, received_at TIMESTAMP_NTZ, line STRING, "
    "reject_reason STRING, received_date DATE"
)
SUMMARY_TABLE_SCHEMA = schema(
    "esiid STRING, period_date DATE, date_key INT, usage DECIMAL(18,3), avg_temp DECIMAL(5,1), "
    "account_id BIGINT, source STRING"
)
SUMMARY_QUARANTINE_SCHEMA = schema(
    "line_id BIGINT, file_name STRING, line_no INT, line STRING, reject_reason STRING, file_group STRING"
)
WEEKDAY_AVERAGE_SCHEMA = schema(
    "esiid STRING, account_id BIGINT, anchor_date DATE, weekday STRING, avg_usage DOUBLE"
)
HISTORY_SCHEMA = schema(
    "esiid STRING, usage_date DATE, start_ts TIMESTAMP_NTZ, number INT, usage_kwh DECIMAL(18,6), flag STRING, "
    "known_from TIMESTAMP_NTZ, known_to TIMESTAMP_NTZ, file_name STRING, line_no INT"
)
LEDGER_SCHEMA = schema("file_name STRING, first_received TIMESTAMP_NTZ, lines BIGINT, loaded_at TIMESTAMP")


@dataclass(frozen=True)
class LoadReport:
    """Line counts of one interval load."""

    lines_read: int
    accepted: int
    rejected: int
    actual: int
    estimated: int
    other: int


# -- readings table ---------------------------------------------------------------


def read_readings_table(spark: SparkSession, path: str) -> DataFrame:
    """The readings table with the reading columns (arrival columns dropped)."""
    return read_or_empty(spark, path, READINGS_TABLE_SCHEMA).select(*readings.READING_COLUMNS)


def create_readings_table(spark: SparkSession, legacy_store: DataFrame, path: str) -> bool:
    """Create the readings table from the legacy text store if it does not exist yet."""
    if table_exists(spark, path):
        return False
    _upsert_readings(spark, readings.spelled_store_rows(legacy_store), path, legacy_store.count())
    return True


def _upsert_readings(spark: SparkSession, rows: DataFrame, path: str, most_rows: int) -> None:
    """Merge rows in table form into the readings table: per meter instant, the latest-arriving line wins.

    Rows of the legacy store bring the spelling of their key, which decides between them.
    """
    more = (readings.SPELLING,) if readings.SPELLING in rows.columns else ()
    order = [*readings.newest_first(), *[F.col(c).asc() for c in more]]
    upsert_partitioned(
        spark,
        rows,
        path,
        READINGS_TABLE_SCHEMA,
        "usage_date",
        ["esiid", "start_ts"],
        lambda both: readings.first_per_reading(both, order, by_date=True),
        keyed_by_day=True,
        batch_rows=most_rows,
        derived=readings.derived_columns(),
        more=more,
    )


def load_reading_history(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add rows in table form to the history of readings at ``path``, which the first load creates.

    New values add versions and close those they replace; lines that were loaded before add nothing. Loads must come in
    order of arrival, each with all lines received up to some moment. Only the usage dates of ``rows`` are rewritten.
    """

    def resolve(versions: DataFrame) -> DataFrame:
        entries = versions.withColumnRenamed("known_from", "received_at")
        return reading_versions(readings.deal_out(entries)).withColumnRenamed("version", "number")  # the table's folders use the name

    entries = rows.withColumnRenamed("received_at", "known_from").select(
        *[c for c in HISTORY_SCHEMA.names if c not in ("number", "known_to")],
        F.lit(None).cast("int").alias("number"),
        F.lit(None).cast("timestamp_ntz").alias("known_to"),
    )
    upsert_partitioned(spark, entries, path, HISTORY_SCHEMA, "usage_date", ["esiid", "start_ts"], resolve)


def read_reading_history(spark: SparkSession, path: str, moment: str | dt.datetime | None = None) -> DataFrame:
    """All versions of the readings, or with ``moment`` the readings as they were known then."""
    versions = read_or_empty(spark, path, HISTORY_SCHEMA).withColumnRenamed("number", "version").select("usage_date", *VERSION_COLUMNS)
    return versions if moment is None else readings_as_known(versions, moment)


def sync_legacy_store(spark: SparkSession, store: DataFrame, readings_df: DataFrame, path: str) -> DataFrame:
    """Write the changes that the old text store needs to a new folder, prove that they suffice, and return them.

    Puts are whole items with the store's seven texts. The changes are applied to a copy of the store's rows; if anything
    still differed after that, the job would fail. Both steps read the readings from the executors' disks, so they are merged once.
    """
    current = readings_df.select("esiid", "start_ts", "usage_date", "end_time", "usage_kwh", "flag").persist(StorageLevel.DISK_ONLY)
    try:
        store_changes(store, current).write.parquet(path)
        changes = spark.read.parquet(path)
        if not store_changes(apply_changes(store, changes), current).isEmpty():
            raise ValueError("the store would still differ from the readings after these changes")
    finally:
        current.unpersist()
    return changes


def write_quarantine(spark: SparkSession, parsed: DataFrame, path: str) -> None:
    """Upsert rejected lines, keyed by ``line_id``, partitioned by the day they landed."""
    rejected = intervals.quarantine_lines(parsed).withColumn("received_date", F.to_date("received_at"))
    upsert_partitioned(
        spark,
        rejected,
        path,
        QUARANTINE_SCHEMA,
        "received_date",
        ["line_id"],
        newest_per_key(["line_id"], F.col("_incoming"), [f.name for f in QUARANTINE_SCHEMA.fields]),
    )


def ingest_lines(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    report: bool = True,
    legacy_store: DataFrame | None = None,
) -> LoadReport | None:
    """Load interval lines into the readings table; rejected lines go to quarantine.

    Per ``(esiid, start_ts)`` the latest accepted line wins (by ``received_at``,
    then file name, then line number) and replaces any stored row; stored rows
    of other keys are kept. ``report=False`` skips the counts. When the
    table does not exist yet and ``legacy_store`` is given, the legacy rows are
    merged in the same write, so the first load creates the table in one pass.
    """
    with parsed_once(lines) as parsed:
        return ingest_parsed(spark, parsed, table_path, quarantine_path, report, legacy_store)


def parse_for_load(lines: DataFrame) -> DataFrame:
    """Parsed lines that keep their raw text only where they are rejected."""
    return intervals.parse_lines(lines).withColumn("line", F.when(F.col("reject_reason").isNotNull(), F.col("line")))


@contextmanager
def parsed_once(lines: DataFrame) -> Iterator[DataFrame]:
    """``parse_for_load``, kept as Parquet files while the block runs, so that every step in it reads only the columns it needs."""
    spark = lines.sparkSession
    parsed = parse_for_load(lines)
    path = new_work_location(spark, "parsed-lines")
    try:
        parsed.write.parquet(path)
        yield spark.read.schema(parsed.schema).parquet(path)
    finally:
        remove_folder(spark, path)


def ingest_parsed(
    spark: SparkSession,
    parsed: DataFrame,
    table_path: str,
    quarantine_path: str,
    report: bool = True,
    legacy_store: DataFrame | None = None,
) -> LoadReport | None:
    """``ingest_lines`` for lines that are parsed already."""
    write_quarantine(spark, parsed, quarantine_path)
    rows, most_rows = readings.line_table_rows(parsed), parsed.count()
    if legacy_store is not None and not table_exists(spark, table_path):
        rows = readings.spelled_store_rows(legacy_store).unionByName(rows, allowMissingColumns=True)
        most_rows += legacy_store.count()
    _upsert_readings(spark, rows, table_path, most_rows)
    if not report:
        return None
    counts = parsed.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        *flag_count_columns(),
    ).first()
    return LoadReport(**counts.asDict())


def ingest_files(spark: SparkSession, paths: list[str] | str, table_path: str, quarantine_path: str) -> LoadReport:
    """Load landed interval files (text, six positional fields) into the readings table."""
    return ingest_parsed(spark, read_landed_files(spark, paths, parse_for_load), table_path, quarantine_path)


def pending_files(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per landed file not yet in the ledger, with its arrival time and size."""
    files = lines.groupBy("file_name").agg(
        F.min("received_at").alias("first_received"), F.count(F.lit(1)).alias("lines")
    )
    return files.join(ledger.select("file_name"), "file_name", "left_anti")


def ingest_new_files(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    ledger_path: str,
    max_files: int | None = None,
) -> LoadReport | None:
    """Load the files that the ledger does not list yet, then record them.

    The ledger is written only after the readings write has committed, in one
    append, so a stopped run leaves either no ledger entry (and the rerun
    reloads those files, which changes nothing because the merge compares
    arrival positions) or a complete one. ``max_files`` bounds one run to the
    earliest pending files by arrival time, then file name.
    """
    ledger = read_log(spark, ledger_path, LEDGER_SCHEMA)
    pending = pending_files(lines, ledger)
    if max_files is not None:
        pending = pending.orderBy("first_received", "file_name").limit(max_files)
    pending = pending.checkpoint(eager=True)
    if pending.isEmpty():
        return None
    # One short row per file: sending the names to every task spares a shuffle of all lines.
    batch = lines.join(F.broadcast(pending.select("file_name")), "file_name", "left_semi")
    report = ingest_lines(spark, batch, table_path, quarantine_path)
    pending.withColumn("loaded_at", F.current_timestamp()).select(*[f.name for f in LEDGER_SCHEMA.fields]).write.mode(
        "append"
    ).parquet(ledger_path)
    return report


# -- daily summary store ------------------------------------------------------------


def read_summary_table(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, SUMMARY_TABLE_SCHEMA)


def create_summary_table(spark: SparkSession, legacy_summary: DataFrame, path: str) -> bool:
    """Create the summary table from the legacy text store if it does not exist yet."""
    if table_exists(spark, path):
        return False
    rows = summary.read_summary_store(legacy_summary).withColumn("source", F.lit("store"))
    replace_summary_rows(spark, rows, path)
    return True


def replace_summary_rows(
    spark: SparkSession, rows: DataFrame, path: str, legacy_summary: DataFrame | None = None
) -> None:
    """Replace whole summary rows by ``(esiid, period_date)``; other stored rows stay.

    When the table does not exist yet and ``legacy_summary`` is given, the
    legacy rows are written in the same pass, ranked below the new rows.
    """
    if legacy_summary is not None and not table_exists(spark, path):
        legacy = summary.read_summary_store(legacy_summary).withColumn("source", F.lit("store"))
        rows = legacy.unionByName(rows.select(*legacy.columns))
    order = F.struct(F.col("_incoming"), F.col("source") != F.lit("store"))
    upsert_partitioned(
        spark,
        rows,
        path,
        SUMMARY_TABLE_SCHEMA,
        "period_date",
        ["esiid"],
        newest_per_key(summary.KEY, order, [f.name for f in SUMMARY_TABLE_SCHEMA.fields]),
    )


def import_summary_lines(
    spark: SparkSession,
    lines: DataFrame,
    path: str,
    quarantine_path: str,
    legacy_summary: DataFrame | None = None,
) -> None:
    """Bulk-import summary CSV lines: quarantine bad lines, skip headers, replace rows by key."""
    checkpoint_dir(spark)
    parsed = summary.parse_summary_lines(lines).checkpoint()
    bad = parsed.where(F.col("reject_reason").isNotNull() & (F.col("reject_reason") != F.lit("header")))
    quarantined = bad.select(
        "line_id", "file_name", "line_no", "line", "reject_reason", F.pmod(F.xxhash64("file_name"), F.lit(16)).cast("string").alias("file_group")
    )
    upsert_partitioned(
        spark,
        quarantined,
        quarantine_path,
        SUMMARY_QUARANTINE_SCHEMA,
        "file_group",
        ["line_id"],
        newest_per_key(["line_id"], F.col("_incoming"), [f.name for f in SUMMARY_QUARANTINE_SCHEMA.fields]),
    )
    batch = summary.summary_batch(parsed).withColumn("source", F.lit("line"))
    replace_summary_rows(spark, batch, path, legacy_summary)


def merge_weather_into_table(spark: SparkSession, weather_days: DataFrame, path: str) -> None:
    """Set the temperature of stored rows from known weather; insert sparse rows for the rest.

    Only ``avg_temp`` (and ``source``) of matched rows change. A rerun with the
    same weather leaves the table as it is.
    """
    known = weather_days.where(F.col("avg_temp").isNotNull()).select(
        "esiid",
        "period_date",
        F.lit(None).cast("int").alias("date_key"),
        F.lit(None).cast("decimal(18,3)").alias("usage"),
        F.col("avg_temp").cast(TEMP_TYPE).alias("avg_temp"),
        F.lit(None).cast("bigint").alias("account_id"),
        F.lit("inserted").alias("source"),
    )

    def resolve(rows: DataFrame) -> DataFrame:
        stored_only = ~F.col("_incoming")
        merged = rows.groupBy(*summary.KEY).agg(
            F.max_by(
                F.struct("date_key", "usage", "avg_temp", "account_id", "source"), F.when(stored_only, F.lit(1))
            ).alias("s"),
            F.max(F.when(F.col("_incoming"), F.col("avg_temp"))).alias("new_temp"),
        )
        unchanged_update = (F.col("s.avg_temp") == F.col("new_temp")) & F.col("s.source").isin("updated", "inserted")
        source = (
            F.when(F.col("s").isNull(), F.lit("inserted"))
            .when(F.col("new_temp").isNull(), F.col("s.source"))
            .when(unchanged_update, F.col("s.source"))
            .otherwise(F.lit("updated"))
        )
        return merged.select(
            *summary.KEY,
            F.col("s.date_key").alias("date_key"),
            F.col("s.usage").alias("usage"),
            F.coalesce(F.col("new_temp"), F.col("s.avg_temp")).alias("avg_temp"),
            F.col("s.account_id").alias("account_id"),
            source.alias("source"),
        )

    upsert_partitioned(spark, known, path, SUMMARY_TABLE_SCHEMA, "period_date", ["esiid"], resolve)


def lookback_into_table(
    spark: SparkSession,
    readings_df: DataFrame,
    pairs: DataFrame,
    path: str,
    anchor: str | dt.date,
    count: int = 60,
    increment: int = 1,
    legacy_summary: DataFrame | None = None,
) -> None:
    """Run the look-back for all roster meters and replace the summary rows it produces.

    A meter on two accounts keeps the row of the larger account id.
    """
    rows = lookback_summary(readings_df, pairs, anchor, count, increment)
    per_meter = rows.groupBy(*summary.KEY).agg(
        F.max_by(F.struct("date_key", "usage", "avg_temp", "account_id"), F.col("account_id")).alias("r")
    )
    batch = per_meter.select(*summary.KEY, "r.*").withColumn("source", F.lit("run"))
    replace_summary_rows(spark, batch, path, legacy_summary)


def refresh_summary_table(spark: SparkSession, readings_df: DataFrame, path: str) -> DataFrame:
    """Bring the usage of stored summary rows up to date with the readings; returns the restated rows.

    Only stale rows are written, with their other values as stored, so only dates with changes are rewritten; no row is added.
    The readings are summed for stored dates only, which prunes the partitions of a readings table. The returned rows have
    the new ``usage`` and the ``previous_usage``; a rerun returns none.
    """
    checkpoint_dir(spark)
    stored = read_summary_table(spark, path)
    dates = stored.select(F.col("period_date").alias("usage_date")).distinct()  # one row per calendar date
    daily = daily_usage(readings_df.join(F.broadcast(dates), "usage_date", "left_semi"))
    stale = stale_summary_rows(stored, daily).checkpoint()
    if not stale.isEmpty():
        replace_summary_rows(spark, stale.withColumn("source", F.lit("refresh")), path)
    return stale


# -- weekday averages ------------------------------------------------------------


def store_weekday_average(spark: SparkSession, averages: DataFrame, path: str) -> None:
    """Upsert weekday averages keyed by meter, account and anchor date (created if absent)."""
    key = ["esiid", "account_id", "anchor_date"]
    upsert_partitioned(
        spark,
        averages,
        path,
        WEEKDAY_AVERAGE_SCHEMA,
        "anchor_date",
        ["esiid", "account_id"],
        newest_per_key(key, F.col("_incoming"), [f.name for f in WEEKDAY_AVERAGE_SCHEMA.fields]),
    )


# -- usage report ---------------------------------------------------------------


def run_usage_report(
    spark: SparkSession,
    readings_df: DataFrame,
    pairs: DataFrame,
    weather_days: DataFrame,
    anchor: str | dt.date,
    export_path: str,
    count: int = 60,
    increment: int = 1,
    summary_path: str | None = None,
    legacy_summary: DataFrame | None = None,
    **export_options,
) -> DataFrame:
    """Compute the usage report, write the CSV export and optionally upsert the summary store.

    ``export_options`` go to ``write_usage_csv``: files per meter, header names, date pattern.
    The store keeps an unknown temperature as NULL.

    The report is checkpointed once so the export and the store upsert do
    not recompute it; the returned DataFrame reads the checkpoint.
    """
    checkpoint_dir(spark)
    report = usage_report(readings_df, pairs, weather_days, anchor, count, increment).checkpoint(eager=True)
    write_usage_csv(export_fields(report), export_path, **{"per_meter": False} | export_options)
    if summary_path is not None:
        known = report.withColumn("avg_temp", F.nullif("avg_temp", F.lit(TEMP_SENTINEL).cast(TEMP_TYPE)))
        per_meter = known.groupBy(*summary.KEY).agg(
            F.max_by(F.struct("date_key", "usage", "avg_temp", "account_id"), F.col("account_id")).alias("r")
        )
        rows = per_meter.select(*summary.KEY, "r.*").withColumn("source", F.lit("run"))
        replace_summary_rows(spark, rows, summary_path, legacy_summary)
    return report


def run_selected_report(
    spark: SparkSession, readings_df: DataFrame, selected: DataFrame, weather_days: DataFrame, anchor: str | dt.date,
    export_path: str, count: int = 60, increment: int = 1, **options,
) -> DataFrame:
    """``run_usage_report`` for selected roster pairs; fails if a pair is not reported in full."""
    selected = selected.checkpoint(eager=True)
    rows = run_usage_report(spark, readings_df, selected, weather_days, anchor, export_path, count, increment, **options)
    expected, found = selected.count() * count, rows.count()
    if found != expected:
        raise ValueError(f"the report has {found} rows where the selected meters need {expected}")
    return rows


def write_export_manifest(spark: SparkSession, export_path: str, stored: DataFrame, path: str) -> DataFrame:
    """Write and return one row per meter of an export with a folder per meter, reconciled with ``stored``.

    Accounts, rows and dates come from the written files. A meter of ``stored`` (esiid) without a file
    has 0 rows and is not reconciled. ``path`` must be a new folder.
    """
    account = F.expr("try_cast(AccountID AS BIGINT)")
    day = F.to_date("PeriodDate", "yyyy/MM/dd")
    files = (
        read_usage_csv(spark, export_path, by_account=False)
        .groupBy(F.col("meter").alias("esiid"))
        .agg(
            F.sort_array(F.collect_set(account)).alias("account_ids"),
            F.count(F.lit(1)).alias("rows"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
    )
    expected = stored.groupBy("esiid").agg(F.count(F.lit(1)).alias("stored_rows"))
    rows, stored_rows = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("rows", "stored_rows"))
    files.join(expected, "esiid", "full").select(
        "esiid",
        F.coalesce("account_ids", F.array().cast("array<bigint>")).alias("account_ids"),
        rows.alias("rows"),
        "first_date",
        "last_date",
        stored_rows.alias("stored_rows"),
        (rows == stored_rows).alias("reconciled"),
    ).write.parquet(path)
    return spark.read.parquet(path)


def run_usage_report_backfill(
    spark: SparkSession,
    readings_df: DataFrame,
    pairs: DataFrame,
    weather_days: DataFrame,
    anchors: list[str | dt.date],
    export_path: str,
    count: int = 30,
    increment: int = 1,
    **export_options,
) -> DataFrame:
    """Reports for many anchors in one run; one export folder per anchor date.

    A rerun replaces only the folders of the anchors it covers.
    """
    checkpoint_dir(spark)
    report = usage_report_for_anchors(readings_df, pairs, weather_days, anchors, count, increment).checkpoint(eager=True)
    anchored = report.withColumn("anchor", F.date_format("anchor_date", "yyyy-MM-dd"))
    write_usage_csv(export_fields(anchored, extra=["anchor"]), export_path, ["anchor"], **{"per_meter": False} | export_options)
    return report
