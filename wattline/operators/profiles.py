"""Load-shape clustering, next-day forecasts and change points in daily energy.

These reports have no single right answer; they are built for their purpose
with Spark's own distributed machinery:

* load shapes are clustered with MLlib k-means over normalised 96-slot
  profiles (the vectors are built with array functions, not Python);
* the forecast is one linear regression fitted across all meters on recent
  usage, weekday and temperature, then applied to each meter's next day;
* change points compare the mean daily energy of the weeks before and after
  each day with range windows over the meter's daily rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.formatting import weekday_name
from wattline.session import checkpoint_dir

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


FULL_DAY_SLOTS = 90


def normalised_profiles(profiles: DataFrame) -> DataFrame:
    """Meter-days with energy, each slot as its share of the day's energy; missing slots stay NULL."""
    total = F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))
    days = profiles.select("esiid", "usage_date", "present", "profile", total.alias("total")).where("total > 0")
    shape = F.transform("profile", lambda x: x.cast("double") / F.col("total"))
    return days.select("esiid", "usage_date", "total", (F.col("present") < FULL_DAY_SLOTS).alias("partial"), shape.alias("shape"))


def load_profile_clusters(profiles: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Assign each meter-day with energy to one of ``k`` typical daily load shapes.

    The shapes are learned from full days (all days if none is full). Every day is then compared
    with each centre over the slots it has. Returns ``esiid, usage_date, cluster, distance,
    peak_slot, partial``: ``distance`` is the Euclidean distance to the centre, ``peak_slot`` the centre's
    highest quarter-hour, and ``partial`` marks days with fewer than ``FULL_DAY_SLOTS`` slots.
    """
    checkpoint_dir(profiles.sparkSession)
    # k-means passes over its input once per iteration; the checkpoint keeps
    # those passes from re-running the readings merge and cuts the lineage.
    shapes = normalised_profiles(profiles).checkpoint(eager=True)
    full = shapes.where("not partial")
    known = shapes if full.isEmpty() else full
    filled = known.select(array_to_vector(F.transform("shape", lambda x: F.coalesce(x, F.lit(0.0)))).alias("features"))
    centres = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(filled).clusterCenters()

    return nearest_centres(shapes, np.array(centres))


def nearest_centres(shapes: DataFrame, centres: np.ndarray) -> DataFrame:
    """The nearest centre of each day, over the slots that the day has, where the centre's values are scaled to a sum of one too."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shape = batch.column("shape").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            known = (~np.isnan(shape)).astype(float)
            x = np.nan_to_num(shape)
            total = known @ centres.T
            scale = np.divide(1, total, out=np.zeros_like(total), where=total > 0)
            distance = np.stack([np.sqrt((known * (x - scale[:, [i]] * c) ** 2).sum(1)) for i, c in enumerate(centres)], 1)
            cluster = distance.argmin(1)
            columns = {
                "esiid": batch.column("esiid"),
                "usage_date": batch.column("usage_date"),
                "cluster": pa.array(cluster, pa.int32()),
                "distance": pa.array(distance[np.arange(len(cluster)), cluster]),
                "peak_slot": pa.array(centres.argmax(1)[cluster], pa.int32()),
                "partial": batch.column("partial"),
            }
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return shapes.select("esiid", "usage_date", "partial", "shape").mapInArrow(
        assign, "esiid string, usage_date date, cluster int, distance double, peak_slot int, partial boolean"
    )


def complete_days(daily: DataFrame) -> DataFrame:
    """Days with at least nine tenths of the meter's usual number of intervals."""
    usual = F.percentile_approx("intervals", 0.5).over(Window.partitionBy("esiid"))
    return daily.withColumn("_usual", usual).where(F.col("intervals") >= 0.9 * F.col("_usual")).drop("_usual")


def _daily_features(daily: DataFrame, weather_days: DataFrame) -> DataFrame:
    d = daily.select("esiid", "usage_date", F.col("usage").cast("double").alias("usage"))
    w = Window.partitionBy("esiid").orderBy(F.unix_date("usage_date"))
    temps = weather_days.select("esiid", F.col("period_date").alias("usage_date"), F.col("avg_temp").cast("double").alias("temp"))
    feats = d.join(temps, ["esiid", "usage_date"], "left").select(
        "*",
        F.avg("usage").over(w.rangeBetween(-7, -1)).alias("mean_7d"),
        F.avg("usage").over(w.rangeBetween(-1, -1)).alias("prev_day"),
        F.avg("usage").over(w.rangeBetween(-7, -7)).alias("same_day_last_week"),
    )
    dow = weekday_name(F.col("usage_date"))
    return feats.select("*", *[(dow == F.lit(name)).cast("double").alias(f"is_{name[:3].lower()}") for name in WEEKDAYS[:-1]])


FORECAST_FEATURES = ["mean_7d", "prev_day", "same_day_last_week", "temp"] + [f"is_{n[:3].lower()}" for n in WEEKDAYS[:-1]]


def fit_usage_model(daily: DataFrame, weather_days: DataFrame, before: str | None = None, features: list[str] | None = None):
    """Fit the next-day model on days with all features (optionally only days before ``before``)."""
    features = features or FORECAST_FEATURES
    feats = _daily_features(daily, weather_days).dropna(subset=features)
    if before is not None:
        feats = feats.where(F.col("usage_date") < F.lit(before).cast("date"))
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(feats)
    return LinearRegression(featuresCol="features", labelCol="usage", regParam=0.01, elasticNetParam=0.0).fit(assembled)


def forecast_features(daily: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Features of the day after each meter's last day with readings, from its complete days.

    A missing previous day or weekday takes the seven-day mean, a missing seven-day mean the
    meter's mean over all its days. The temperature is the day's own or the last known one before it; a
    meter without any keeps NULL.
    """
    target = daily.groupBy("esiid").agg(F.date_add(F.max("usage_date"), 1).alias("usage_date"))
    history = complete_days(daily).select("esiid", "usage_date", "usage")
    blank = target.select("esiid", "usage_date", F.lit(None).cast(daily.schema["usage"].dataType).alias("usage"))
    feats = _daily_features(history.unionByName(blank), weather_days).join(target, ["esiid", "usage_date"], "left_semi")
    means = history.groupBy("esiid").agg(F.avg(F.col("usage").cast("double")).alias("_mean"))
    last_temp = (
        weather_days.where(F.col("avg_temp").isNotNull())
        .join(target.withColumnRenamed("usage_date", "_target"), "esiid")
        .where(F.col("period_date") < F.col("_target"))
        .groupBy("esiid")
        .agg(F.max_by(F.col("avg_temp").cast("double"), "period_date").alias("_last_temp"))
    )
    return (
        feats.join(means, "esiid")
        .join(last_temp, "esiid", "left")
        .withColumn("mean_7d", F.coalesce("mean_7d", "_mean"))
        .withColumn("prev_day", F.coalesce("prev_day", "mean_7d"))
        .withColumn("same_day_last_week", F.coalesce("same_day_last_week", "mean_7d"))
        .withColumn("temp", F.coalesce("temp", "_last_temp"))
        .drop("_mean", "_last_temp")
    )


def usage_forecast(daily: DataFrame, pairs: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Forecast each roster meter's energy for the day after its last day with readings.

    Features are the mean of the previous seven calendar days, the previous
    day, the same weekday a week earlier, the day's temperature and the weekday
    (``forecast_features``). Meters without any known temperature are forecast by a
    second model that was fitted without it.
    """
    checkpoint_dir(daily.sparkSession)
    daily = daily.checkpoint(eager=True)
    on_roster = daily.join(pairs.select("esiid").distinct(), "esiid", "left_semi")
    feats = forecast_features(on_roster, weather_days).checkpoint(eager=True)

    def predict(rows: DataFrame, features: list[str]) -> DataFrame:
        model = fit_usage_model(complete_days(daily), weather_days, features=features)
        return model.transform(VectorAssembler(inputCols=features, outputCol="features").transform(rows))

    pred = predict(feats.where("temp is not null"), FORECAST_FEATURES)
    unknown = feats.where("temp is null")
    if not unknown.isEmpty():
        pred = pred.unionByName(predict(unknown, [f for f in FORECAST_FEATURES if f != "temp"]))
    return pred.join(pairs.select("esiid", "account_id"), "esiid").select(
        "esiid",
        "account_id",
        F.col("usage_date").alias("forecast_date"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_kwh"),
        "mean_7d",
        "temp",
    )


def usage_change_points(
    daily: DataFrame, window_days: int = 14, min_days: int = 10, min_shift: float = 0.5, min_score: float = 3.0
) -> DataFrame:
    """Dates where a meter's mean daily energy shifts and stays shifted.

    For each day the mean of the ``window_days`` calendar days before it is
    compared with the mean of the day and the following ``window_days - 1``
    days. A change point is a day whose score (the shift over the pooled
    standard deviation) is at least ``min_score``, whose relative shift is at
    least ``min_shift``, with at least ``min_days`` days on each side, and
    whose score is the largest within ``window_days`` on either side.
    """
    d = daily.select("esiid", "usage_date", F.col("usage").cast("double").alias("u"))
    w = Window.partitionBy("esiid").orderBy(F.unix_date("usage_date"))
    before = w.rangeBetween(-window_days, -1)
    after = w.rangeBetween(0, window_days - 1)
    stats = d.select(
        "esiid",
        "usage_date",
        F.avg("u").over(before).alias("mean_before"),
        F.count("u").over(before).alias("n_before"),
        F.stddev_pop("u").over(before).alias("sd_before"),
        F.avg("u").over(after).alias("mean_after"),
        F.count("u").over(after).alias("n_after"),
        F.stddev_pop("u").over(after).alias("sd_after"),
    )
    pooled = F.sqrt((F.col("sd_before") ** 2 + F.col("sd_after") ** 2) / 2)
    shift = F.col("mean_after") - F.col("mean_before")
    scored = stats.where((F.col("n_before") >= min_days) & (F.col("n_after") >= min_days)).select(
        "esiid",
        "usage_date",
        "mean_before",
        "mean_after",
        shift.alias("shift"),
        (F.abs(shift) / F.greatest(pooled, F.lit(1e-9))).alias("score"),
        (F.abs(shift) / F.greatest(F.abs(F.col("mean_before")), F.abs(F.col("mean_after")), F.lit(1e-9))).alias("rel"),
    )
    local = Window.partitionBy("esiid").orderBy(F.unix_date("usage_date")).rangeBetween(-window_days, window_days)
    peaks = scored.select("*", F.max("score").over(local).alias("_peak"))
    return peaks.where(
        (F.col("score") >= min_score) & (F.col("rel") >= min_shift) & (F.col("score") == F.col("_peak"))
    ).select("esiid", F.col("usage_date").alias("change_date"), "mean_before", "mean_after", "shift", "score")
