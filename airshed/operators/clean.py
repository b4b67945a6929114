"""Typing and filtering of raw feed readings.

Every later summary reads these cleaned rows.  Casts are lenient: text that
does not parse becomes null instead of failing the job.  Nothing is
deduplicated: a repeated delivery counts again, as the raw feed does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airshed.functions.bands import aqi_category
from airshed.functions.parse import parse_aqi, parse_iso_utc

AQI_COLUMNS = ["station", "timestamp", "aqi", "pm25", "temp", "humidity", "wind", "lat", "lon",
               "landed_at", "aqi_category"]
TRAFFIC_COLUMNS = ["point", "timestamp", "congestion_pct", "current_speed", "free_flow_speed",
                   "landed_at"]
UV_COLUMNS = ["timestamp", "lat", "lon", "uv", "uv_max", "ozone", "safe_exposure", "landed_at"]
WEATHER_COLUMNS = ["station", "timestamp", "temp", "feels_like", "humidity", "wind_speed",
                   "clouds", "rain_1h", "weather_desc", "landed_at"]


def _floats(df: DataFrame, names) -> dict:
    return {name: F.col(name).cast("float") for name in names}


def typed_aqi(df: DataFrame) -> DataFrame:
    """AQI readings with typed columns and a category, before any row is dropped."""
    typed = df.withColumns({
        "aqi": parse_aqi(F.col("aqi")),
        **_floats(df, ["pm25", "temp", "humidity", "wind"]),
        "timestamp": parse_iso_utc(F.col("timestamp")),
    })
    return typed.withColumn("aqi_category", aqi_category(F.col("aqi")))


def clean_aqi(df: DataFrame, extra_columns=()) -> DataFrame:
    """Keep AQI readings with a parseable AQI, a station and a valid time.

    ``extra_columns`` carries further raw columns (such as ``pm10``) along for
    operators that need them.
    """
    kept = typed_aqi(df).where(
        F.col("aqi").isNotNull() & F.col("station").isNotNull() & F.col("timestamp").isNotNull())
    return kept.select(*AQI_COLUMNS, *extra_columns)


def clean_traffic(df: DataFrame) -> DataFrame:
    """Traffic readings with single-precision measures; rows without a corridor are dropped."""
    typed = df.withColumns(_floats(df, ["congestion_pct", "current_speed", "free_flow_speed"]))
    return typed.where(F.col("point").isNotNull()).select(*TRAFFIC_COLUMNS)


def clean_uv(df: DataFrame) -> DataFrame:
    """UV readings with single-precision measures; no row is dropped."""
    return df.withColumns(_floats(df, ["uv", "uv_max", "ozone"])).select(*UV_COLUMNS)


def clean_weather(df: DataFrame, extra_columns=()) -> DataFrame:
    """Weather readings with single-precision measures; rows without a temperature are dropped.

    A reading without a station is kept and later forms its own group.
    ``extra_columns`` carries further columns along.
    """
    typed = df.withColumns(_floats(df, ["temp", "feels_like", "humidity", "wind_speed", "clouds",
                                        "rain_1h"]))
    return typed.where(F.col("temp").isNotNull()).select(*WEATHER_COLUMNS, *extra_columns)
