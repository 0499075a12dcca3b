"""Approximate and skew-monitoring aggregates, cheap at any scale.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
mergeable quantile sketch) keep fixed-size state per group and combine
map-side, so a day with billions of readings costs the same memory as a small
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.intervals import accepted_lines
from wattline.session import checkpoint_dir

# Relative standard deviation of the distinct-count sketch; well inside a 5% bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most about 1/accuracy of the day's meters.
QUANTILE_ACCURACY = 10000


def approx_distinct_meters_per_day(parsed: DataFrame) -> DataFrame:
    """Estimated number of distinct meters with an accepted line, per usage day."""
    return accepted_lines(parsed).groupBy("usage_date").agg(
        F.approx_count_distinct("esiid", rsd=DISTINCT_RSD).alias("meters_estimate")
    )


def approx_daily_usage_quantiles(daily: DataFrame) -> DataFrame:
    """Per day: the exact number of meters and approximate 50th, 90th and 99th percentile totals."""
    q = F.percentile_approx("usage", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return daily.groupBy("usage_date").agg(F.count(F.lit(1)).alias("meters"), q.alias("_q")).select(
        "usage_date",
        "meters",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_meters(parsed: DataFrame, min_share: float = 0.0095) -> DataFrame:
    """Meters sending at least ``min_share`` of all accepted lines, with their share.

    Line counts per meter combine map-side, so a heavy meter adds one partial
    count per task. The counts are checkpointed, so the total comes from them and the lines are parsed once.
    """
    checkpoint_dir(parsed.sparkSession)
    per_meter = accepted_lines(parsed).groupBy("esiid").agg(F.count(F.lit(1)).alias("_lines")).checkpoint()
    total = per_meter.agg(F.sum("_lines")).first()[0] or 1  # no lines, no rows to divide
    share = F.col("_lines") / F.lit(float(total))
    return per_meter.select("esiid", share.alias("share_estimate")).where(F.col("share_estimate") >= min_share)
