"""Dashboard-ready views: the values the dashboard shows, computed as tables.

Display rounding follows the dashboard: whole numbers are ``floor(x + 0.5)``,
fixed places round halves away from zero, and the health band is taken
either before or after rounding as each panel defines it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airshed.functions.bands import display_band, uv_label
from airshed.functions.parse import parse_iso_utc
from airshed.functions.rounding import half_up, whole
from airshed.functions.text import short_name

CITY_NAME = "Meridia"


def station_view(station_summary: DataFrame) -> DataFrame:
    """Card per station: short name, whole AQI, band of the unrounded mean, PM2.5, temp."""
    return station_summary.select(
        "station",
        short_name(F.col("station")).alias("short_name"),
        whole(F.col("avg_aqi")).alias("aqi_whole"),
        display_band(F.col("avg_aqi")).alias("band"),
        half_up(F.col("avg_pm25"), 1).alias("pm25"),
        half_up(F.col("avg_temp"), 1).alias("temp"),
        "total_records")


def weather_view(weather_summary: DataFrame, city_name: str = CITY_NAME) -> DataFrame:
    """Weather card per station; a reading without a station shows the city name."""
    return weather_summary.select(
        "station",
        F.coalesce(short_name(F.col("station")), F.lit(city_name)).alias("short_name"),
        "weather_desc",
        half_up(F.col("avg_temp"), 1).alias("temp"),
        half_up(F.col("avg_feels_like"), 1).alias("feels_like"),
        half_up(F.col("avg_humidity"), 1).alias("humidity"),
        half_up(F.col("avg_wind_speed"), 1).alias("wind"),
        half_up(F.col("avg_clouds"), 0).alias("clouds"))


def traffic_view(traffic_summary: DataFrame, bar_cap: int = 100) -> DataFrame:
    """Corridor bar: whole congestion, the bar width capped at 100, speed, status."""
    congestion = whole(F.col("avg_congestion"))
    return traffic_summary.select(
        "point",
        congestion.alias("congestion_whole"),
        F.when(congestion.isNotNull(), F.least(congestion, F.lit(bar_cap).cast("bigint")))
        .alias("bar_pct"),
        half_up(F.col("avg_speed"), 1).alias("speed"),
        "traffic_status")


def uv_view(uv_summary: DataFrame, clean_uv: DataFrame) -> DataFrame:
    """UV panel: rounded mean, peak and ozone, label, night flag, latest safe exposure.

    The safe-exposure minutes come from the latest reading by valid time (ties
    to the greater value), found with a single aggregate over the readings.
    """
    ts = parse_iso_utc(F.col("timestamp"))
    latest = clean_uv.where(ts.isNotNull()).agg(
        F.max_by("safe_exposure", F.struct(ts, F.col("safe_exposure"))).alias("latest_safe"))
    night = F.col("avg_uv") == 0
    return uv_summary.withColumn("_safe", latest.scalar()).select(
        half_up(F.col("avg_uv"), 1).alias("uv"),
        half_up(F.col("max_uv").cast("double"), 2).alias("uv_peak"),
        half_up(F.col("avg_ozone"), 1).alias("ozone"),
        uv_label(F.col("avg_uv")).alias("uv_label"),
        night.alias("night"),
        F.when(night, F.lit(None).cast("bigint")).otherwise(F.col("_safe")).alias("safe_exposure"))


def trend_view(timeseries: DataFrame, offset_hours: int = 7) -> DataFrame:
    """Hourly trend in local time: whole mean, max, min and band of the rounded mean."""
    local = F.to_timestamp(F.col("hour_bucket"), "yyyy-MM-dd HH:mm") + F.make_dt_interval(
        F.lit(0), F.lit(offset_hours))
    avg_whole = whole(F.col("avg_aqi"))
    return timeseries.select(
        "hour_bucket",
        F.date_format(local, "yyyy-MM-dd HH:00").alias("local_hour"),
        avg_whole.alias("avg_whole"),
        "max_aqi", "min_aqi",
        display_band(avg_whole).alias("band"))


def _delta(pred: F.Column, current: F.Column) -> F.Column:
    """Predicted minus current in exact decimal arithmetic, to one place, halves up."""
    exact = pred.cast("decimal(20,6)") - current.cast("decimal(20,6)")
    return F.round(exact, 1).cast("decimal(10,1)")


def prediction_delta(run_rows: DataFrame) -> DataFrame:
    """Per row of a scoring run: whole AQIs, bands of the unrounded values, change, direction."""
    delta = _delta(F.col("ml_predicted_aqi"), F.col("current_aqi"))
    return run_rows.select(
        "station",
        F.upper(short_name(F.col("station"))).alias("short_name"),
        whole(F.col("current_aqi")).alias("current_whole"),
        whole(F.col("ml_predicted_aqi")).alias("predicted_whole"),
        display_band(F.col("current_aqi")).alias("current_band"),
        display_band(F.col("ml_predicted_aqi")).alias("predicted_band"),
        delta.alias("delta"),
        F.when(delta > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"))


def map_points(run_rows: DataFrame) -> DataFrame:
    """Map markers: rows with real (non-null, non-zero) coordinates, band of rounded prediction."""
    placed = run_rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                            & (F.col("lat") != 0) & (F.col("lon") != 0))
    predicted = whole(F.col("ml_predicted_aqi"))
    return placed.select(
        "station", "lat", "lon",
        whole(F.col("current_aqi")).alias("current_whole"),
        predicted.alias("predicted_whole"),
        display_band(predicted).alias("band"),
        _delta(F.col("ml_predicted_aqi"), F.col("current_aqi")).alias("delta"))


def sorted_rows(df: DataFrame) -> DataFrame:
    """All rows of a small summary as one array of structs sorted by the first column.

    A null key sorts first; an empty summary gives an empty array.
    """
    packed = F.struct(*[F.col(c) for c in df.columns])
    return df.agg(F.sort_array(F.collect_list(packed)).alias("rows"))


def snapshot(station_summary: DataFrame, traffic_summary: DataFrame, weather_summary: DataFrame,
             uv_summary: DataFrame, as_of) -> DataFrame:
    """One dashboard record: three sorted summary arrays, the UV row, the generation time.

    The summaries hold one row per site, so each array is bounded by the size
    of the site network, not by the number of readings.  Each enters the
    one-row result as a scalar subquery.
    """
    uv = uv_summary.select(F.when(F.col("total_records") > 0, F.struct(*uv_summary.columns))
                           .alias("uv"))
    return uv.select(sorted_rows(station_summary).scalar().alias("summary"),
                     sorted_rows(traffic_summary).scalar().alias("traffic"),
                     sorted_rows(weather_summary).scalar().alias("weather"),
                     "uv",
                     F.lit(as_of).cast("timestamp").alias("generated_at"))
