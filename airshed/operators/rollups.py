"""Additive rollups that let one scan of a feed feed several summaries.

The refresh job needs three AQI tables (station summary, forecast inputs and
the hourly series) and two traffic results (corridor summary and city
congestion), besides the weather and UV summaries.  Each feed is aggregated once
into partial sums and counts per key, a table as small as the key set; the
summaries are then re-aggregated from it.  Rollups of separate landings are
combined with ``merged``.  Means come out as sum over count
of the same values, so they equal the direct aggregates up to the order of
floating-point additions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airshed.functions.bands import traffic_status
from airshed.functions.parse import hour_key
from airshed.operators.summaries import latest_description_key

AQI_MEASURES = ["pm25", "temp", "humidity", "wind"]
WEATHER_MEASURES = ["temp", "feels_like", "humidity", "wind_speed", "clouds", "rain_1h"]


def _sums(measures: list[str]) -> list[F.Column]:
    return [f(m).alias(f"{kind}_{m}") for m in measures for kind, f in (("s", F.sum), ("n", F.count))]


def merged(rollups: DataFrame, *keys: str) -> DataFrame:
    """One row per key from rollups of separate rows; the column prefix says how a column adds up."""
    combine = {"s": F.sum, "n": F.sum, "max": F.max, "min": F.min, "latest": F.max}
    return rollups.groupBy(*keys).agg(
        *[combine[c.split("_")[0]](c).alias(c) for c in rollups.columns if c not in keys])


def station_hour_rollup(clean_aqi: DataFrame) -> DataFrame:
    """Per station and UTC hour: row count, AQI sum/max/min, measure sums and counts,
    and the greatest (timestamp, lat, lon) for the latest coordinates."""
    hour = F.window("timestamp", "1 hour").start
    return clean_aqi.groupBy("station", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("aqi").alias("s_aqi"),
        F.max("aqi").alias("max_aqi"), F.min("aqi").alias("min_aqi"), *_sums(AQI_MEASURES),
        F.max(F.struct("timestamp", "lat", "lon")).alias("latest"))


def _mean(name: str) -> F.Column:
    return F.try_divide(F.sum(f"s_{name}"), F.sum(f"n_{name}"))


def station_summary_from(rollup: DataFrame) -> DataFrame:
    return (rollup.groupBy("station")
            .agg((F.sum("s_aqi") / F.sum("n")).alias("avg_aqi"),
                 F.max("max_aqi").alias("max_aqi"), F.min("min_aqi").alias("min_aqi"),
                 _mean("pm25").alias("avg_pm25"), _mean("temp").alias("avg_temp"),
                 _mean("humidity").alias("avg_humidity"),
                 F.sum("n").alias("total_records"))
            .orderBy(F.desc("avg_aqi"), F.asc("station")))


def forecast_inputs_from(rollup: DataFrame) -> DataFrame:
    return (rollup.groupBy("station")
            .agg((F.sum("s_aqi") / F.sum("n")).alias("current_avg_aqi"),
                 _mean("humidity").alias("avg_humidity"), _mean("wind").alias("avg_wind"),
                 F.max("latest").alias("latest"))
            .select("station", "current_avg_aqi", "avg_humidity", "avg_wind",
                    F.col("latest.lat").alias("lat"), F.col("latest.lon").alias("lon")))


def hourly_timeseries_from(rollup: DataFrame) -> DataFrame:
    return (rollup.groupBy("hour")
            .agg((F.sum("s_aqi") / F.sum("n")).alias("avg_aqi"),
                 F.max("max_aqi").alias("max_aqi"), F.min("min_aqi").alias("min_aqi"),
                 _mean("pm25").alias("avg_pm25"), F.sum("n").alias("total_records"))
            .select(hour_key(F.col("hour")).alias("hour_bucket"), "avg_aqi", "max_aqi",
                    "min_aqi", "avg_pm25", "total_records")
            .orderBy("hour_bucket"))


def corridor_rollup(clean_traffic: DataFrame) -> DataFrame:
    """Per corridor: row count, congestion sum/count/max, speed sums and counts."""
    return clean_traffic.groupBy("point").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("congestion_pct").alias("s_congestion"), F.count("congestion_pct").alias(
            "n_congestion"),
        F.max("congestion_pct").alias("max_congestion"),
        F.sum("current_speed").alias("s_speed"), F.count("current_speed").alias("n_speed"),
        F.sum("free_flow_speed").alias("s_free"), F.count("free_flow_speed").alias("n_free"))


def traffic_summary_from(rollup: DataFrame) -> DataFrame:
    return (rollup.select(
        "point",
        F.try_divide(F.col("s_congestion"), F.col("n_congestion")).alias("avg_congestion"),
        "max_congestion",
        F.try_divide(F.col("s_speed"), F.col("n_speed")).alias("avg_speed"),
        F.try_divide(F.col("s_free"), F.col("n_free")).alias("free_flow_speed"),
        F.col("n").alias("total_records"))
        .withColumn("traffic_status", traffic_status(F.col("avg_congestion")))
        .orderBy(F.desc_nulls_last("avg_congestion"), F.asc("point")))


def city_congestion_from(rollup: DataFrame) -> DataFrame:
    """Mean over all rows of all corridors (not a mean of corridor means); 0 if none."""
    return rollup.agg(F.coalesce(F.try_divide(F.sum("s_congestion"), F.sum("n_congestion")),
                                 F.lit(0.0)).alias("avg_congestion"))


def weather_rollup(clean_weather: DataFrame) -> DataFrame:
    """Per station: row count, measure sums and counts, and the greatest key of the latest description."""
    return clean_weather.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), *_sums(WEATHER_MEASURES),
        F.max(latest_description_key()).alias("latest"))


def weather_summary_from(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("station").agg(
        *[_mean(m).alias("avg_rain" if m == "rain_1h" else f"avg_{m}") for m in WEATHER_MEASURES],
        F.max("latest")["desc"].alias("weather_desc"), F.sum("n").alias("total_records"))


def uv_rollup(clean_uv: DataFrame) -> DataFrame:
    """One row: row count, UV and ozone sums and counts, and the highest daily maximum."""
    return clean_uv.agg(F.count(F.lit(1)).alias("n"), *_sums(["uv", "ozone"]), F.max("uv_max").alias("max_uv"))


def uv_summary_from(rollup: DataFrame) -> DataFrame:
    return rollup.agg(_mean("uv").alias("avg_uv"), F.max("max_uv").alias("max_uv"),
                      _mean("ozone").alias("avg_ozone"), F.sum("n").alias("total_records"))
