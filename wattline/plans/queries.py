"""Read-only queries over a table directory, one function per report.

Every function takes ``(spark, root)`` — ``root`` is a directory holding the
input tables as ``<table>.parquet`` — plus keyword parameters with the usual
defaults, and returns a lazy DataFrame with the report's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import (
    approx,
    demand,
    history,
    intervals,
    lookback,
    pilots,
    profiles,
    quality,
    readings,
    report,
    restatements,
    roster,
    search,
    series,
    summary,
    usage,
)
from wattline.functions.formatting import SOURCE_DATE_FORMAT
from wattline.functions.parsing import parse_kwh, trim_ascii
from wattline.plans import jobs
from wattline.plans.inputs import MeterInputs
from wattline.session import new_work_location
from wattline.sources.export import write_usage_csv, write_usage_lines
from wattline.sources.stores import read_or_empty

# Default report parameters.
ANCHOR = "2024-03-01"
LOOKBACK_DAYS = 60
RANGE_FIRST = "2024-01-01"
RANGE_LAST = "2024-02-29"
SEARCH_METER = "70499900000000007"
SEARCH_DATE = "2024-02-29"


# -- interval lines -------------------------------------------------------


def parse_interval_lines(spark: SparkSession, root: str) -> DataFrame:
    return intervals.parse_interval_lines(MeterInputs(spark, root).tables.interval_lines)


def quarantine_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines, written to their own table and read back."""
    table = f"{new_work_location(spark, 'quarantine')}/quarantine"
    with jobs.parsed_once(MeterInputs(spark, root).tables.interval_lines) as parsed:
        jobs.write_quarantine(spark, parsed, table)
    return read_or_empty(spark, table, jobs.QUARANTINE_SCHEMA).drop("received_date")


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return intervals.reject_reason_counts(MeterInputs(spark, root).parsed_lines)


def read_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    return intervals.read_flag_counts(MeterInputs(spark, root).parsed_lines)


def classify_read_flag(spark: SparkSession, root: str) -> DataFrame:
    return intervals.classify_read_flag(MeterInputs(spark, root).parsed_lines)


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return readings.load_row_counts(MeterInputs(spark, root).parsed_lines)


def late_corrections(spark: SparkSession, root: str) -> DataFrame:
    return readings.late_corrections(MeterInputs(spark, root).parsed_lines)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    return intervals.repeated_lines(MeterInputs(spark, root).tables.interval_lines)


# -- readings ---------------------------------------------------------------


def read_readings_store(spark: SparkSession, root: str) -> DataFrame:
    return MeterInputs(spark, root).store_readings


def respelled_store_keys(spark: SparkSession, root: str) -> DataFrame:
    return readings.respelled_store_keys(MeterInputs(spark, root).tables.meter_readings)


def legacy_reading_keys(spark: SparkSession, root: str) -> DataFrame:
    return search.legacy_reading_keys(MeterInputs(spark, root).readings)


def project_usage(spark: SparkSession, root: str) -> DataFrame:
    return search.project_usage(MeterInputs(spark, root).readings)


def search_meter_day(spark: SparkSession, root: str, esiid: str = SEARCH_METER, date: str = SEARCH_DATE) -> DataFrame:
    return search.search_meter_day(MeterInputs(spark, root).readings, esiid, date)


def search_day(spark: SparkSession, root: str, date: str = SEARCH_DATE) -> DataFrame:
    return search.search_day(MeterInputs(spark, root).readings, date)


def search_date_range(
    spark: SparkSession, root: str, first: str = "2024-02-26", last: str = "2024-03-03", esiid: str | None = None
) -> DataFrame:
    return search.search_date_range(MeterInputs(spark, root).readings, first, last, esiid)


def search_daypart(
    spark: SparkSession, root: str, esiid: str = SEARCH_METER, date: str = SEARCH_DATE, part: int = 70
) -> DataFrame:
    return search.search_daypart(MeterInputs(spark, root).readings, esiid, date, part)


def search_daypart_range(
    spark: SparkSession, root: str, esiid: str = SEARCH_METER, date: str = SEARCH_DATE, first: int = 64, last: int = 79
) -> DataFrame:
    return search.search_daypart_range(MeterInputs(spark, root).readings, esiid, date, first, last)


def search_kwh_range(
    spark: SparkSession, root: str, esiid: str = SEARCH_METER, date: str = SEARCH_DATE, low: str = "10", high: str = "20"
) -> DataFrame:
    return search.search_kwh_range(MeterInputs(spark, root).readings, esiid, date, low, high)


def min_daypart(spark: SparkSession, root: str) -> DataFrame:
    return search.min_daypart(MeterInputs(spark, root).readings)


def max_daypart(spark: SparkSession, root: str) -> DataFrame:
    return search.max_daypart(MeterInputs(spark, root).readings)


def daily_peak_and_base(spark: SparkSession, root: str) -> DataFrame:
    return search.daily_peak_and_base(MeterInputs(spark, root).readings)


# -- usage roll-ups -----------------------------------------------------------


def daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return MeterInputs(spark, root).daily


def monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    return usage.monthly_usage(MeterInputs(spark, root).readings)


def hourly_usage(spark: SparkSession, root: str) -> DataFrame:
    return usage.hourly_usage(MeterInputs(spark, root).readings)


def system_load_by_daypart(spark: SparkSession, root: str) -> DataFrame:
    return usage.system_load_by_daypart(MeterInputs(spark, root).readings)


def account_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    m = MeterInputs(spark, root)
    return usage.account_daily_usage(m.daily, m.pairs)


def rolling_7day_usage(spark: SparkSession, root: str) -> DataFrame:
    return usage.rolling_7day_usage(MeterInputs(spark, root).daily)


def day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    return usage.day_over_day_change(MeterInputs(spark, root).daily)


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return usage.weekday_profile(MeterInputs(spark, root).daily)


def peak_day_per_meter(spark: SparkSession, root: str) -> DataFrame:
    return usage.peak_day_per_meter(MeterInputs(spark, root).daily)


def top_meters_by_usage(
    spark: SparkSession, root: str, first: str = RANGE_FIRST, last: str = RANGE_LAST, k: int = 10
) -> DataFrame:
    return usage.top_meters_by_usage(MeterInputs(spark, root).daily, first, last, k)


def estimated_share(spark: SparkSession, root: str) -> DataFrame:
    return usage.estimated_share(MeterInputs(spark, root).readings)


def interval_completeness(spark: SparkSession, root: str) -> DataFrame:
    return usage.interval_completeness(MeterInputs(spark, root).readings)


def meter_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return usage.meter_day_profile(MeterInputs(spark, root).readings)


# -- data quality and analysis ------------------------------------------------------


def zero_usage_runs(spark: SparkSession, root: str, min_intervals: int = 8) -> DataFrame:
    return quality.zero_usage_runs(MeterInputs(spark, root).readings, min_intervals)


def stuck_meter_runs(spark: SparkSession, root: str, min_intervals: int = 12) -> DataFrame:
    return quality.stuck_meter_runs(MeterInputs(spark, root).readings, min_intervals)


def implausible_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.implausible_readings(MeterInputs(spark, root).readings)


def unusual_usage_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.unusual_usage_days(MeterInputs(spark, root).daily)


def fill_missing_intervals(spark: SparkSession, root: str, max_gap: int = 3) -> DataFrame:
    return quality.fill_missing_intervals(MeterInputs(spark, root).readings, max_gap)


def load_profile_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return profiles.load_profile_clusters(usage.meter_day_profile(MeterInputs(spark, root).readings), k)


def usage_forecast(spark: SparkSession, root: str) -> DataFrame:
    m = MeterInputs(spark, root)
    return profiles.usage_forecast(m.daily, m.pairs, m.weather_days)


def usage_change_points(spark: SparkSession, root: str) -> DataFrame:
    return profiles.usage_change_points(profiles.complete_days(MeterInputs(spark, root).daily))


def approx_distinct_meters_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_meters_per_day(MeterInputs(spark, root).parsed_lines)


def approx_daily_usage_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_usage_quantiles(MeterInputs(spark, root).daily)


def approx_heavy_meters(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_meters(MeterInputs(spark, root).parsed_lines)


# -- roster and weather -----------------------------------------------------------


def read_roster(spark: SparkSession, root: str) -> DataFrame:
    return roster.read_roster(MeterInputs(spark, root).tables.customer_roster)


def order_roster(spark: SparkSession, root: str) -> DataFrame:
    return roster.order_roster(MeterInputs(spark, root).tables.customer_roster)


def select_meters(spark: SparkSession, root: str, list_name: str = "pilot_north") -> DataFrame:
    m = MeterInputs(spark, root)
    return roster.select_meters(m.pairs, m.tables.meter_allowlist, list_name)


def read_weather(spark: SparkSession, root: str) -> DataFrame:
    return MeterInputs(spark, root).weather_days


def conflicting_weather(spark: SparkSession, root: str) -> DataFrame:
    return roster.conflicting_weather(MeterInputs(spark, root).tables.daily_weather)


def weather_for_roster(
    spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS, increment: int = 1
) -> DataFrame:
    m = MeterInputs(spark, root)
    first, last = lookback.lookback_bounds(anchor, count, increment)
    return roster.weather_for_roster(m.tables.daily_weather, m.pairs, str(first), str(last))


def meters_without_readings(
    spark: SparkSession, root: str, first: str = RANGE_FIRST, last: str = RANGE_LAST
) -> DataFrame:
    m = MeterInputs(spark, root)
    return roster.meters_without_readings(m.pairs, m.readings, first, last)


def readings_without_roster(spark: SparkSession, root: str) -> DataFrame:
    m = MeterInputs(spark, root)
    return roster.readings_without_roster(m.readings, m.pairs)


def usage_vs_temperature(spark: SparkSession, root: str) -> DataFrame:
    m = MeterInputs(spark, root)
    return roster.usage_vs_temperature(m.daily, m.pairs, m.weather_days)


def weather_gaps(
    spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS, increment: int = 1
) -> DataFrame:
    m = MeterInputs(spark, root)
    spine = lookback.lookback_spine(m.pairs, anchor, count, increment)
    return lookback.weather_gaps(spine, m.weather_days)


# -- look-back and report ---------------------------------------------------------


def lookback_spine(
    spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS, increment: int = 1
) -> DataFrame:
    return lookback.lookback_spine(MeterInputs(spark, root).pairs, anchor, count, increment)


def join_daily_usage(
    spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS, increment: int = 1
) -> DataFrame:
    m = MeterInputs(spark, root)
    spine = lookback.lookback_spine(m.pairs, anchor, count, increment)
    return lookback.join_daily_usage(spine, lookback.window_daily_usage(m.readings, anchor, count, increment))


def lookback_summary(
    spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS, increment: int = 1
) -> DataFrame:
    m = MeterInputs(spark, root)
    return lookback.lookback_summary(m.readings, m.pairs, anchor, count, increment)


def weekday_average(spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = 4) -> DataFrame:
    m = MeterInputs(spark, root)
    return lookback.weekday_average(m.readings, m.pairs, anchor, count)


def usage_report_rows(
    spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS, increment: int = 1
) -> DataFrame:
    """The usage report rows as a plan, without writing anything."""
    m = MeterInputs(spark, root)
    return report.usage_report(m.readings, m.pairs, m.weather_days, anchor, count, increment)


def project_export(spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS) -> DataFrame:
    return report.project_export(usage_report_rows(spark, root, anchor, count))


def export_row_order(spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS) -> DataFrame:
    return report.export_row_order(usage_report_rows(spark, root, anchor, count))


# -- daily summary store ---------------------------------------------------------


def read_summary_store(spark: SparkSession, root: str) -> DataFrame:
    return MeterInputs(spark, root).summary_store


def parse_summary_lines(spark: SparkSession, root: str) -> DataFrame:
    return MeterInputs(spark, root).parsed_summary_lines.drop("file_name", "line_no", "line")


def summary_range(
    spark: SparkSession, root: str, esiid: str = SEARCH_METER, first: str = RANGE_FIRST, last: str = RANGE_LAST
) -> DataFrame:
    return summary.summary_range(MeterInputs(spark, root).summary_store, esiid, first, last)


def carry_forward(spark: SparkSession, root: str) -> DataFrame:
    return summary.carry_forward(MeterInputs(spark, root).summary_store)


def summary_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = MeterInputs(spark, root)
    return summary.summary_reconciliation(m.summary_store, m.daily)


def merged_weather_summary(
    spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS, increment: int = 1
) -> DataFrame:
    """The summary store after the weather merge, without writing it."""
    m = MeterInputs(spark, root)
    first, last = lookback.lookback_bounds(anchor, count, increment)
    fetched = roster.weather_for_roster(m.tables.daily_weather, m.pairs, str(first), str(last))
    return summary.merge_weather(m.summary_store, fetched)


# -- jobs that write tables ---------------------------------------------------------
#
# Each of these runs a writing job in a fresh folder under the session's
# checkpoint folder (the shared location for intermediate tables) and returns
# the table it wrote, read back.

REPORT_COLUMNS = ["esiid", "account_id", "date_key", "period_date", "usage", "avg_temp"]


def _readings_table(spark: SparkSession, m: MeterInputs, work: str) -> str:
    table = f"{work}/readings"
    jobs.create_readings_table(spark, m.tables.meter_readings, table)
    return table


def ingest_interval_files(spark: SparkSession, root: str) -> DataFrame:
    """Load every interval line into a readings table created from the legacy store."""
    m = MeterInputs(spark, root)
    work = new_work_location(spark, "ingest")
    table = f"{work}/readings"
    jobs.ingest_lines(
        spark, m.tables.interval_lines, table, f"{work}/quarantine", legacy_store=m.tables.meter_readings
    )
    return jobs.read_readings_table(spark, table)


def upsert_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table after merging all accepted lines into the legacy readings."""
    return ingest_interval_files(spark, root)


def incremental_file_ingest(spark: SparkSession, root: str, runs_before_catch_up: int = 2) -> DataFrame:
    """Ledger-driven loads: a few bounded runs, a catch-up run, then a run with nothing to do."""
    m = MeterInputs(spark, root)
    work = new_work_location(spark, "incremental")
    table = _readings_table(spark, m, work)
    files = m.tables.interval_lines.select("file_name").distinct().count()
    step = max(1, files // (runs_before_catch_up + 1))
    for _ in range(runs_before_catch_up):
        jobs.ingest_new_files(spark, m.tables.interval_lines, table, f"{work}/quarantine", f"{work}/ledger", step)
    jobs.ingest_new_files(spark, m.tables.interval_lines, table, f"{work}/quarantine", f"{work}/ledger")
    jobs.ingest_new_files(spark, m.tables.interval_lines, table, f"{work}/quarantine", f"{work}/ledger")
    return jobs.read_readings_table(spark, table)


def reading_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value each interval ever had, from a history table loaded from the legacy store and all lines."""
    m = MeterInputs(spark, root)
    table = f"{new_work_location(spark, 'history')}/history"
    rows = readings.store_table_rows(m.store_readings).unionByName(readings.line_table_rows(m.parsed_lines))
    jobs.load_reading_history(spark, rows, table)
    return jobs.read_reading_history(spark, table).select(*history.VERSION_COLUMNS)


def legacy_store_sync(spark: SparkSession, root: str) -> DataFrame:
    """Writes and deletions that bring the old keyed readings store up to date."""
    m = MeterInputs(spark, root)
    path = f"{new_work_location(spark, 'store-sync')}/changes"
    changes = jobs.sync_legacy_store(spark, m.tables.meter_readings, m.readings, path)
    return changes.select("esiid", "usage_date_time", "op", parse_kwh(F.col("usage_kwh")).alias("usage_kwh"), "estimated_actual")


def _summary_table(spark: SparkSession, m: MeterInputs, work: str) -> str:
    table = f"{work}/summary"
    jobs.create_summary_table(spark, m.tables.daily_summary, table)
    return table


def import_summary_lines(spark: SparkSession, root: str) -> DataFrame:
    """The summary store after a bulk import of summary CSV lines."""
    m = MeterInputs(spark, root)
    work = new_work_location(spark, "summary-import")
    table = f"{work}/summary"
    jobs.import_summary_lines(
        spark, m.tables.summary_lines, table, f"{work}/summary-quarantine", legacy_summary=m.tables.daily_summary
    )
    return jobs.read_summary_table(spark, table)


def upsert_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row replacement of summary rows by the imported batch (columns without source)."""
    return import_summary_lines(spark, root).select(*summary.SUMMARY_COLUMNS)


def merge_weather_into_summary(
    spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS, increment: int = 1
) -> DataFrame:
    """The summary store after merging the window's roster weather into it."""
    m = MeterInputs(spark, root)
    work = new_work_location(spark, "weather-merge")
    table = _summary_table(spark, m, work)
    first, last = lookback.lookback_bounds(anchor, count, increment)
    fetched = roster.weather_for_roster(m.tables.daily_weather, m.pairs, str(first), str(last))
    jobs.merge_weather_into_table(spark, fetched, table)
    return jobs.read_summary_table(spark, table)


def lookback_to_summary_store(
    spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS, increment: int = 1
) -> DataFrame:
    """The summary store after upserting a look-back run for all roster meters."""
    m = MeterInputs(spark, root)
    work = new_work_location(spark, "lookback-store")
    table = f"{work}/summary"
    jobs.lookback_into_table(
        spark, m.readings, m.pairs, table, anchor, count, increment, legacy_summary=m.tables.daily_summary
    )
    return jobs.read_summary_table(spark, table)


def weekday_average_store(spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = 4) -> DataFrame:
    """Weekday averages written to their table (keyed by meter, account and anchor), read back."""
    m = MeterInputs(spark, root)
    table = f"{new_work_location(spark, 'weekday-average')}/weekday_average"
    jobs.store_weekday_average(spark, lookback.weekday_average(m.readings, m.pairs, anchor, count), table)
    stored = read_or_empty(spark, table, jobs.WEEKDAY_AVERAGE_SCHEMA)
    return stored.where(F.col("anchor_date") == F.lit(anchor).cast("date"))


def usage_report(
    spark: SparkSession, root: str, anchor: str = ANCHOR, count: int = LOOKBACK_DAYS, increment: int = 1
) -> DataFrame:
    """The usage report job: CSV export per meter and an upsert into the summary store."""
    m = MeterInputs(spark, root)
    work = new_work_location(spark, "usage-report")
    report_df = jobs.run_usage_report(
        spark,
        m.readings,
        m.pairs,
        m.weather_days,
        anchor,
        f"{work}/export",
        count,
        increment,
        summary_path=f"{work}/summary",
        legacy_summary=m.tables.daily_summary,
    )
    return report_df.select(*REPORT_COLUMNS)


def export_usage_files(spark: SparkSession, root: str, first: str = RANGE_FIRST, last: str = RANGE_LAST) -> DataFrame:
    """Export stored summary rows of roster meters in a range, one file group per meter."""
    m = MeterInputs(spark, root)
    fields = report.export_stored_rows(m.summary_store, m.pairs, first, last).checkpoint(eager=True)
    write_usage_csv(fields, f"{new_work_location(spark, 'export')}/export", by_account=False)
    return fields.select(
        "esiid",
        F.col("period_date_text").alias("period_date"),
        F.col("date_key_text").alias("date_key"),
        F.col("usage_text").alias("usage"),
        F.col("avg_temp_text").alias("avg_temp"),
        F.col("account_text").alias("account_id"),
    )


def export_file_manifest(spark: SparkSession, root: str, first: str = RANGE_FIRST, last: str = RANGE_LAST) -> DataFrame:
    """Export stored summary rows of roster meters and reconcile the written files with the store."""
    m = MeterInputs(spark, root)
    work = new_work_location(spark, "export-manifest")
    fields = report.export_stored_rows(m.summary_store, m.pairs, first, last)
    write_usage_csv(fields, f"{work}/export", by_account=False)
    return jobs.write_export_manifest(spark, f"{work}/export", fields, f"{work}/manifest")


MONTH_STARTS_2024 = ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01"]


def usage_report_backfill(
    spark: SparkSession, root: str, anchors: list[str] | None = None, count: int = 30, increment: int = 1
) -> DataFrame:
    """Usage reports for many anchors in one run, one export folder per anchor."""
    m = MeterInputs(spark, root)
    work = new_work_location(spark, "backfill")
    return jobs.run_usage_report_backfill(
        spark, m.readings, m.pairs, m.weather_days, anchors or MONTH_STARTS_2024, f"{work}/export", count, increment
    )


def report_restatements(
    spark: SparkSession, root: str, anchors: list[str] | None = None, count: int = 30, increment: int = 1
) -> DataFrame:
    """Days of issued usage reports whose usage has changed since the report's anchor date."""
    m = MeterInputs(spark, root)
    versions = readings.store_table_rows(m.store_readings).unionByName(readings.line_table_rows(m.parsed_lines))
    return restatements.report_restatements(versions, m.pairs, anchors or MONTH_STARTS_2024, count, increment)


def refresh_summary_store(spark: SparkSession, root: str) -> DataFrame:
    """The summary store after stale usage was replaced, with the restated days marked."""
    m = MeterInputs(spark, root)
    table = _summary_table(spark, m, new_work_location(spark, "summary-refresh"))
    restated = jobs.refresh_summary_table(spark, m.readings, table).select(*summary.KEY, "previous_usage", F.lit(True).alias("restated"))
    stored = jobs.read_summary_table(spark, table).select(*summary.SUMMARY_COLUMNS)
    return stored.join(restated, summary.KEY, "left").na.fill(False, "restated")


def usage_data_file(
    spark: SparkSession, root: str, anchor: str = "2024-06-01", count: int = 90, header: list[str] | None = None, date_pattern: str = SOURCE_DATE_FORMAT
) -> DataFrame:
    """The usage data file for delivery: all roster meters, 90 days, one ordered file. Returns its numbered lines."""
    fields = report.export_fields(usage_report_rows(spark, root, anchor, count))
    return write_usage_lines(fields, f"{new_work_location(spark, 'data-file')}/usage", header, date_pattern)


def allowlist_usage_report(
    spark: SparkSession, root: str, list_name: str = "pilot_north", anchor: str = ANCHOR, count: int = LOOKBACK_DAYS, increment: int = 1
) -> DataFrame:
    """The usage report job for the meters of one allowlist."""
    m = MeterInputs(spark, root)
    work = new_work_location(spark, "allowlist-report")
    selected = roster.select_meters(m.pairs, m.tables.meter_allowlist, list_name)
    rows = jobs.run_selected_report(
        spark, m.readings, selected, m.weather_days, anchor, f"{work}/export", count, increment,
        summary_path=f"{work}/summary", legacy_summary=m.tables.daily_summary,
    )
    return rows.select(*REPORT_COLUMNS)


def meter_consumption_bands(spark: SparkSession, root: str) -> DataFrame:
    """Energy per meter and month on-peak, off-peak and in between."""
    return usage.consumption_bands(MeterInputs(spark, root).readings)


def coincident_peak_share(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's part in the system's highest quarter-hour of every month."""
    return demand.coincident_peak_share(MeterInputs(spark, root).readings)


def curtailment_result(
    spark: SparkSession, root: str, event_date: str = ANCHOR, first_daypart: int = 64, last_daypart: int = 79, count: int = 4
) -> DataFrame:
    """What each roster meter saved during an afternoon event, against the same hours of the four weeks before."""
    m = MeterInputs(spark, root)
    return demand.curtailment_result(m.readings, m.pairs, event_date, first_daypart, last_daypart, count)


def pilot_savings(
    spark: SparkSession, root: str, list_name: str = "pilot_north", start: str = ANCHOR, days: int = 60, controls: int = 5
) -> DataFrame:
    """What each meter of a pilot saved since its start, compared with similar meters outside all pilots."""
    m = MeterInputs(spark, root)
    listed = m.tables.meter_allowlist
    everyone = listed.select(trim_ascii(F.col("esiid")).alias("esiid"))
    return pilots.pilot_savings(m.readings, roster.allowlist_ids(listed, list_name), everyone, start, days, controls)


def complete_interval_series(spark: SparkSession, root: str, first: str = "2023-12-01", last: str = "2024-05-31") -> DataFrame:
    """A gapless quarter-hour series per meter, with estimates where readings are missing or implausible."""
    m = MeterInputs(spark, root)
    return series.complete_interval_series(m.readings, first, last, partitions=m.partitions)


def search_stored_readings(spark: SparkSession, root: str, table: str | None = None, **conditions) -> DataFrame:
    """Search stored readings: those of the readings table ``table``, else of the legacy store.

    ``conditions`` are those of ``search_readings``; without any, all stored readings are returned.
    """
    stored = jobs.read_readings_table(spark, table) if table else MeterInputs(spark, root).store_readings
    return search.search_readings(stored, **conditions)


def stored_evening_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings of winter evenings with some consumption."""
    return search_stored_readings(
        spark, root, first_date="2024-01-15", last_date="2024-02-14", first_daypart=68, last_daypart=79, lowest_kwh="0.5"
    )
