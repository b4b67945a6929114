"""Whole-history summaries of the cleaned feeds.

All are single-shuffle aggregations: Spark combines partial aggregates on the
map side, so a station holding a large share of the readings only adds one
partial row per input partition to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airshed.functions.bands import traffic_status
from airshed.functions.parse import hour_key, parse_iso_utc


def station_summary(clean_aqi: DataFrame, ordered: bool = True) -> DataFrame:
    """Per station: mean, max and min AQI, mean PM2.5, temperature, humidity; worst first."""
    out = (clean_aqi.groupBy("station")
            .agg(F.avg("aqi").alias("avg_aqi"),
                 F.max("aqi").alias("max_aqi"),
                 F.min("aqi").alias("min_aqi"),
                 F.avg("pm25").alias("avg_pm25"),
                 F.avg("temp").alias("avg_temp"),
                 F.avg("humidity").alias("avg_humidity"),
                 F.count(F.lit(1)).alias("total_records")))
    return out.orderBy(F.desc("avg_aqi"), F.asc("station")) if ordered else out


def traffic_summary(clean_traffic: DataFrame, ordered: bool = True) -> DataFrame:
    """Per corridor: congestion, speeds, count and status; most congested first."""
    out = (clean_traffic.groupBy("point")
            .agg(F.avg("congestion_pct").alias("avg_congestion"),
                 F.max("congestion_pct").alias("max_congestion"),
                 F.avg("current_speed").alias("avg_speed"),
                 F.avg("free_flow_speed").alias("free_flow_speed"),
                 F.count(F.lit(1)).alias("total_records"))
            .withColumn("traffic_status", traffic_status(F.col("avg_congestion"))))
    return out.orderBy(F.desc_nulls_last("avg_congestion"), F.asc("point")) if ordered else out


def uv_summary(clean_uv: DataFrame) -> DataFrame:
    """One row: mean UV, highest daily maximum (of ``uv_max``), mean ozone, count."""
    return clean_uv.agg(F.avg("uv").alias("avg_uv"),
                        F.max("uv_max").alias("max_uv"),
                        F.avg("ozone").alias("avg_ozone"),
                        F.count(F.lit(1)).alias("total_records"))


def latest_description_key() -> F.Column:
    """Ordering key for "latest" weather: valid time first, then the text itself.

    Readings whose time does not parse sort before every valid time.
    """
    ts = parse_iso_utc(F.col("timestamp"))
    return F.struct(ts.isNotNull().alias("valid"), ts.alias("ts"),
                    F.col("weather_desc").alias("desc"))


def weather_summary(clean_weather: DataFrame) -> DataFrame:
    """Per station (null station its own group): six means, latest description, count."""
    return (clean_weather.groupBy("station")
            .agg(F.avg("temp").alias("avg_temp"),
                 F.avg("feels_like").alias("avg_feels_like"),
                 F.avg("humidity").alias("avg_humidity"),
                 F.avg("wind_speed").alias("avg_wind_speed"),
                 F.avg("clouds").alias("avg_clouds"),
                 F.avg("rain_1h").alias("avg_rain"),
                 F.max_by("weather_desc", latest_description_key()).alias("weather_desc"),
                 F.count(F.lit(1)).alias("total_records")))


def forecast_inputs(clean_aqi: DataFrame) -> DataFrame:
    """Per station: mean AQI, humidity and wind, and the coordinates of the latest reading.

    Latitude and longitude are taken together from one reading: the latest by
    time, ties broken by the greater (lat, lon) pair.
    """
    coords = F.struct("lat", "lon")
    latest = F.max_by(coords, F.struct(F.col("timestamp"), coords))
    return (clean_aqi.groupBy("station")
            .agg(F.avg("aqi").alias("current_avg_aqi"),
                 F.avg("humidity").alias("avg_humidity"),
                 F.avg("wind").alias("avg_wind"),
                 latest.alias("_latest"))
            .select("station", "current_avg_aqi", "avg_humidity", "avg_wind",
                    F.col("_latest.lat").alias("lat"), F.col("_latest.lon").alias("lon")))


def city_congestion(clean_traffic: DataFrame) -> DataFrame:
    """One row: mean congestion over all cleaned readings (not corridor means); 0 if none."""
    return clean_traffic.agg(
        F.coalesce(F.avg("congestion_pct"), F.lit(0.0)).alias("avg_congestion"))


def hourly_timeseries(clean_aqi: DataFrame, ordered: bool = True) -> DataFrame:
    """Per UTC hour, stations pooled: AQI mean, max, min, mean PM2.5, count; oldest first."""
    hour = F.window("timestamp", "1 hour").start
    out = (clean_aqi.groupBy(hour.alias("_hour"))
            .agg(F.avg("aqi").alias("avg_aqi"),
                 F.max("aqi").alias("max_aqi"),
                 F.min("aqi").alias("min_aqi"),
                 F.avg("pm25").alias("avg_pm25"),
                 F.count(F.lit(1)).alias("total_records"))
            .select(hour_key(F.col("_hour")).alias("hour_bucket"), "avg_aqi", "max_aqi",
                    "min_aqi", "avg_pm25", "total_records"))
    return out.orderBy("hour_bucket") if ordered else out


def feed_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per feed with its raw row count, before any cleaning."""
    parts = [df.agg(F.count(F.lit(1)).alias("raw_records"))
             .select(F.lit(name).alias("feed"), "raw_records")
             for name, df in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
