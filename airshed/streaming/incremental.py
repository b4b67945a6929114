"""Merging recomputed hours into a stored hourly series, in place.

The series is stored partitioned by day.  A merge rewrites only the days that
contain updated hours (dynamic partition overwrite): within them updated
hours are replaced and the others kept; all other days are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airshed.session import path_exists

SERIES_COLUMNS = ["hour_bucket", "avg_aqi", "max_aqi", "min_aqi", "avg_pm25", "total_records"]


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.substring("hour_bucket", 1, 10))


def write_series(series: DataFrame, path: str) -> None:
    """Write a full series (replacing the days it holds)."""
    _overwrite_days(with_day(series.select(*SERIES_COLUMNS)), path)


def _overwrite_days(rows: DataFrame, path: str) -> None:
    (rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def merge_hours(updates: DataFrame, path: str) -> None:
    """Replace the stored rows of the updated hours and keep every other hour."""
    spark = updates.sparkSession
    updates = with_day(updates.select(*SERIES_COLUMNS))
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        touched_days = updates.select("day").distinct()
        kept = (stored.join(touched_days, "day", "left_semi")
                .join(updates.select("hour_bucket"), "hour_bucket", "left_anti"))
        merged = kept.select(*SERIES_COLUMNS, "day").unionByName(updates)
        # Cut the lineage to the files about to be replaced before writing over them.
        merged = merged.checkpoint(eager=True)
    else:
        merged = updates
    _overwrite_days(merged, path)


def read_series(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SERIES_COLUMNS)
