"""Dashboard and report jobs: display views, the newest scoring run, the model report
and the one-record dashboard snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import runs, views
from airshed.plans import batch
from airshed.session import pin_utc, work_dir
from airshed.sources.tables import read_table

# Fixed report time used when the caller gives none, so reruns are reproducible.
DEFAULT_AS_OF = "2026-06-01 00:00:00"


def station_view(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard station cards."""
    return views.station_view(batch.station_summary(spark, root))


def weather_view(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard weather cards."""
    return views.weather_view(batch.weather_summary(spark, root))


def traffic_view(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard corridor bars."""
    return views.traffic_view(batch.traffic_summary(spark, root))


def uv_view(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard UV panel."""
    return views.uv_view(batch.uv_summary(spark, root), batch.clean_uv_readings(spark, root))


def trend_view(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard hourly trend in local time."""
    return views.trend_view(batch.hourly_timeseries(spark, root))


def dashboard_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One record bundling the station, traffic, weather and UV summaries."""
    return views.snapshot(batch.station_summary(spark, root), batch.traffic_summary(spark, root),
                          batch.weather_summary(spark, root), batch.uv_summary(spark, root),
                          as_of)


def _log(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, "prediction_log")


def latest_prediction_run(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the newest scoring run."""
    return runs.latest_run(_log(spark, root)).select(*runs.LOG_COLUMNS)


def prediction_delta(spark: SparkSession, root: str) -> DataFrame:
    """Change from current to predicted AQI per station of the newest run."""
    return views.prediction_delta(runs.latest_run(_log(spark, root)))


def map_points(spark: SparkSession, root: str) -> DataFrame:
    """Map markers for the newest run."""
    return views.map_points(runs.latest_run(_log(spark, root)))


def ml_report(spark: SparkSession, root: str) -> DataFrame:
    """Newest run with the current model's metrics and importances."""
    return runs.ml_report(_log(spark, root), read_table(spark, root, "model_metadata"))


def model_metadata_record(spark: SparkSession, root: str, run_ts=DEFAULT_AS_OF,
                          out_path: str | None = None) -> DataFrame:
    """Build the metadata record of a run and overwrite the stored single record.

    Returns the record as read back from ``out_path`` (a fresh folder under the
    checkpoint root when not given).
    """
    record = runs.metadata_record(_log(spark, root), read_table(spark, root, "model_metadata"),
                                  run_ts)
    path = out_path or work_dir(spark, "model_metadata")
    record.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per station, error of past predictions against the AQI of the following hour."""
    return runs.prediction_accuracy(_log(spark, root), batch.clean_aqi_readings(spark, root))
