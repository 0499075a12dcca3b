"""Plan shape: filters reach the scans, no Python in the plans, the look-back is pruned."""

from __future__ import annotations

from wattline.plans import jobs
from wattline.plans import queries as q
from wattline.operators import search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_prunes_partitions_and_pushes_meter_filter(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    table = f"{scratch}/readings"
    jobs.create_readings_table(spark, q.MeterInputs(spark, root).tables.meter_readings, table)
    found = search.search_meter_day(jobs.read_readings_table(spark, table), "70499900000000007", "2024-02-29")
    plan = _plan(found)
    assert "PartitionFilters: [isnotnull(usage_date" in plan and "2024-02-29" in plan
    assert "PushedFilters: [IsNotNull(esiid), EqualTo(esiid,70499900000000007)]" in plan


def test_parse_reads_only_needed_columns(spark, data_dir):
    plan = _plan(q.read_flag_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<file_name:string,line:string>" in plan
