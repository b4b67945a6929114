"""Batch jobs over the raw feed tables under one root folder.

Each job scans only the columns it needs (declared schemas, Parquet column
pruning) and runs as one Spark plan; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.functions.parse import parse_iso_utc
from airshed.operators import clean, conditions, forecast, profiles, quality, seasonal, summaries, surface
from airshed.session import pin_utc
from airshed.sources import raw
from airshed.sources.schemas import FEED_TABLES
from airshed.sources.tables import read_table


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, name)


def clean_aqi_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed AQI readings with a health category; unusable rows dropped."""
    return clean.clean_aqi(_raw(spark, root, "aqi_readings"))


def clean_traffic_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed traffic readings; rows without a corridor dropped."""
    return clean.clean_traffic(_raw(spark, root, "traffic_readings"))


def clean_uv_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed UV readings; every row kept."""
    return clean.clean_uv(_raw(spark, root, "uv_readings"))


def clean_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed weather readings; rows without a temperature dropped."""
    return clean.clean_weather(_raw(spark, root, "weather_readings"))


def station_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-station AQI summary over all history, worst station first."""
    return summaries.station_summary(clean_aqi_readings(spark, root))


def traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-corridor congestion summary with a traffic status, most congested first."""
    return summaries.traffic_summary(clean_traffic_readings(spark, root))


def uv_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row UV summary over all history."""
    return summaries.uv_summary(clean_uv_readings(spark, root))


def weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-station weather means with the latest description."""
    return summaries.weather_summary(clean_weather_readings(spark, root))


def forecast_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Per-station means feeding the rule forecast, with the latest coordinates."""
    return summaries.forecast_inputs(clean_aqi_readings(spark, root))


def city_congestion(spark: SparkSession, root: str) -> DataFrame:
    """City-wide mean congestion over every cleaned traffic reading."""
    return summaries.city_congestion(clean_traffic_readings(spark, root))


def hourly_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Hourly AQI series, all stations pooled, oldest hour first."""
    return summaries.hourly_timeseries(clean_aqi_readings(spark, root))


def rule_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based next-hour AQI per station."""
    return forecast.rule_forecast(forecast_inputs(spark, root), city_congestion(spark, root))


def feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw row count of each of the four feeds."""
    return summaries.feed_counts(_feeds(spark, root))


def _feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {feed: _raw(spark, root, table) for feed, table in FEED_TABLES.items()}


def station_summary_window(spark: SparkSession, root: str, start=None, end=None,
                           layout: str = "tables", landed_fmt: str = "json") -> DataFrame:
    """Station summary over readings with ``start <= timestamp < end`` (UTC).

    ``layout="landed"`` reads a landed AQI folder partitioned by event time
    (``<root>/feed=aqi/year=/month=/day=/hour=``) and lists only the hour folders
    the window can touch; ``landed_fmt`` is ``"parquet"`` for compacted feeds.  Readings count by their own time, whenever they
    landed.  Without bounds the window covers the whole history.
    """
    pin_utc(spark)
    if layout == "landed":
        raw_rows = raw.read_raw(spark, root, "aqi", landed_fmt, start=start, end=end)
    else:
        raw_rows = read_table(spark, root, "aqi_readings")
    rows = clean.clean_aqi(raw_rows)
    if start is not None:
        rows = rows.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("timestamp") < F.lit(end).cast("timestamp"))
    return summaries.station_summary(rows)


def latest_station_reading(spark: SparkSession, root: str) -> DataFrame:
    """Per station, its most recent cleaned reading: a true current value."""
    return profiles.latest_station_reading(clean_aqi_readings(spark, root))


def aqi_category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per station, readings in each health category and their share."""
    return profiles.category_distribution(clean_aqi_readings(spark, root))


def station_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC hour AQI statistics."""
    return profiles.station_hourly_series(clean_aqi_readings(spark, root))


def filled_hourly_series(spark: SparkSession, root: str, max_gap: int = 24) -> DataFrame:
    """Per station, an hourly AQI series with short gaps filled and marked."""
    return profiles.filled_hourly_series(clean_aqi_readings(spark, root), max_gap)


def daily_station_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per station and local day: peaks and means shaped like the training history."""
    rows = clean.clean_aqi(_raw(spark, root, "aqi_readings"), extra_columns=["pm10"])
    return profiles.daily_station_peaks(rows)


def diurnal_aqi_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per station, mean AQI at each local hour of day."""
    return profiles.diurnal_profile(clean_aqi_readings(spark, root))


def corridor_hourly_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Per corridor and UTC hour: congestion, speed, count and status."""
    return profiles.corridor_hourly_congestion(clean_traffic_readings(spark, root))


def uv_daily_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per UV point and local day: peak UV with its label and mean ozone."""
    return profiles.uv_daily_peaks(clean_uv_readings(spark, root))


def station_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC day, how many hours reported readings."""
    return profiles.station_coverage_by_day(clean_aqi_readings(spark, root))


def station_aqi_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate AQI median and 90th percentile per station."""
    return profiles.station_quantiles(clean_aqi_readings(spark, root))


def hourly_aqi_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate AQI median and 95th percentile per UTC hour."""
    return profiles.hourly_quantiles(clean_aqi_readings(spark, root))


def distinct_stations_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate count of reporting stations per UTC day."""
    return profiles.distinct_stations_per_day(clean_aqi_readings(spark, root))


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, rows failing each cleaning check and rows kept."""
    feeds = _feeds(spark, root)
    return quality.raw_quality_report(feeds["aqi"], feeds["weather"], feeds["traffic"],
                                      feeds["uv"])


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, readings landed more than an hour late and the worst lateness."""
    return quality.late_arrivals(_feeds(spark, root))


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, repeated records and redeliveries."""
    return quality.repeated_deliveries(_feeds(spark, root))


# Report time of the registered freshness job: just after the readings period.
FRESHNESS_AS_OF = "2026-06-01 00:00:00"


def feed_freshness(spark: SparkSession, root: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Per feed and site, the newest reading and how long the site has been silent."""
    return quality.feed_freshness(_feeds(spark, root), as_of)


def pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Per station, every unbroken stretch of hours with unhealthy air."""
    return profiles.pollution_episodes(clean_aqi_readings(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per station, how the rule forecast made before each hour matched that hour."""
    traffic = clean_traffic_readings(spark, root)
    return forecast.forecast_backtest(clean_aqi_readings(spark, root),
                                      traffic.withColumn("timestamp", parse_iso_utc(F.col("timestamp"))))


def station_hour_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Per station and hour, air quality with weather, nearby congestion and UV."""
    return conditions.station_hour_conditions(
        clean_aqi_readings(spark, root), clean_weather_readings(spark, root),
        clean_traffic_readings(spark, root), clean_uv_readings(spark, root),
        _raw(spark, root, "sites"))


def aqi_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How strongly hourly air quality moves with weather, traffic and UV."""
    return conditions.aqi_drivers(station_hour_conditions(spark, root))


def pollution_surface(spark: SparkSession, root: str, reach_km: float = 5.0) -> DataFrame:
    """Per local day and map cell, air quality estimated from the nearest stations."""
    return surface.pollution_surface(profiles.daily_means(clean_aqi_readings(spark, root)), _raw(spark, root, "sites"), reach_km)


# Start of the forecast week: the last full week of the readings period.
FORECAST_FROM = "2026-05-24 00:00:00"


def seasonal_forecast(spark: SparkSession, root: str, forecast_from=FORECAST_FROM) -> DataFrame:
    """Per station, a week of hourly forecasts from its daily rhythm, beside the rule forecast and what came."""
    traffic = clean_traffic_readings(spark, root)
    return seasonal.seasonal_forecast(clean_aqi_readings(spark, root),
                                      traffic.withColumn("timestamp", parse_iso_utc(F.col("timestamp"))), forecast_from)
