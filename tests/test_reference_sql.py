"""Every query with a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from oracle import compare
from wattline.operators import history, intervals, legacy_sync, lookback, readings, report, restatements, search, summary, usage
from wattline.plans import queries as q

# Jobs that write tables, checked on the smallest scale only.
JOB_CASES = [
    ("ingest_interval_files", readings.UPSERT_READINGS_SQL),
    ("incremental_file_ingest", readings.UPSERT_READINGS_SQL),
    ("import_summary_lines", summary.IMPORT_SUMMARY_LINES_SQL),
    ("upsert_daily_summary", summary.UPSERT_DAILY_SUMMARY_SQL),
    ("merge_weather_into_summary", summary.MERGE_WEATHER_INTO_SUMMARY_SQL),
    ("lookback_to_summary_store", lookback.LOOKBACK_TO_SUMMARY_STORE_SQL),
    ("weekday_average_store", lookback.WEEKDAY_AVERAGE_SQL),
    ("usage_report", lookback.USAGE_REPORT_SQL),
    ("export_usage_files", report.EXPORT_USAGE_FILES_SQL),
    ("usage_report_backfill", report.USAGE_REPORT_BACKFILL_SQL),
    ("refresh_summary_store", restatements.REFRESH_SUMMARY_STORE_SQL),
    ("usage_data_file", report.USAGE_DATA_FILE_SQL),
    ("reading_history", history.READING_HISTORY_SQL),
    ("legacy_store_sync", legacy_sync.LEGACY_STORE_SYNC_SQL),
]

# The irregular copy (nulls, repeated rows and keys) for the queries most exposed to them.
ODD_CASES = [
    "parse_interval_lines",
    "upsert_readings",
    "read_readings_store",
    "respelled_store_keys",
    "daily_usage",
    "read_roster",
    "read_weather",
    "conflicting_weather",
    "select_meters",
    "usage_report_rows",
    "read_summary_store",
    "parse_summary_lines",
    "merged_weather_summary",
    "report_restatements",
    "refresh_summary_store",
    "curtailment_result",
    "coincident_peak_share",
    "pilot_savings",
    "reading_history",
    "legacy_store_sync",
]


@pytest.mark.parametrize("name,sql", JOB_CASES, ids=[c[0] for c in JOB_CASES])
def test_job_output_matches_reference_sql(spark, data_dir, name, sql):
    root = f"{data_dir}/sf0.001"
    ok, msg = compare(getattr(q, name)(spark, root), root, sql)
    assert ok, msg
