"""Incremental refresh of the hourly AQI series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.operators import clean, summaries
from airshed.session import pin_utc
from airshed.sources.tables import read_table
from airshed.streaming.incremental import merge_hours

# Default cutoff of the registered job: the last week of the readings period.
DEFAULT_CUTOFF = "2026-05-25 00:00:00"


def touched_hours_series(raw_aqi: DataFrame, cutoff) -> DataFrame:
    """Full hourly values for every hour that received rows landed at or after ``cutoff``.

    The touched hours come from the rows landed since the cutoff.  A semi-join
    keeps all rows of those hours, whenever they landed.
    """
    cutoff = F.lit(cutoff).cast("timestamp")
    kept = clean.clean_aqi(raw_aqi)
    hour = F.window("timestamp", "1 hour").start
    touched = kept.where(F.col("landed_at") >= cutoff).select(hour.alias("_hour")).distinct()
    rows = kept.withColumn("_hour", hour).join(touched, "_hour", "left_semi").drop("_hour")
    return summaries.hourly_timeseries(rows, ordered=False)


def upsert_hourly_timeseries(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF,
                             series_path: str | None = None) -> DataFrame:
    """Recompute the hours touched by rows landed since ``cutoff``; merge them into the
    stored series at ``series_path`` when given.  Returns the recomputed hours."""
    pin_utc(spark)
    updates = touched_hours_series(read_table(spark, root, "aqi_readings"), cutoff)
    if series_path:
        updates = updates.checkpoint(eager=True)
        merge_hours(updates, series_path)
    return updates
