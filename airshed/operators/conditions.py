"""The four feeds side by side per station and hour, and how air quality moves with each factor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from airshed.functions.parse import hour_key, parse_iso_utc
from airshed.operators.profiles import station_hourly_series
from airshed.session import checkpoint_root

FACTORS = ["temp", "humidity", "wind_speed", "rain", "congestion", "uv"]
NEARBY_KINDS = ["corridor", "uv_point"]
# Cube edges on the unit sphere, from about 3 km to the whole globe.
CELL_SIZES = [2.0 ** e for e in range(-11, 2, 2)]


def _with_cell(df: DataFrame, size: float) -> DataFrame:
    """Add the cube of edge ``size`` that holds each place's point on the unit sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return df.withColumns({name: F.floor(value / size) for name, value in axes.items()})


def haversine(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """The haversine of the central angle, which orders pairs like their great-circle distance."""
    def half_sine(a: str, b: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), 2)
    return (half_sine(lat_a, lat_b)
            + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_sine(lon_a, lon_b))


def nearest_sites(sites: DataFrame, kinds: list[str] = NEARBY_KINDS) -> DataFrame:
    """Per station and kind, the nearest site of that kind: station, kind, near, lat, lon.

    Ties go to the smaller site text.  Sites without coordinates take no part.
    Each round looks only into the cubes around a place.  What has no neighbour
    within one cube edge goes on to larger cubes, so stations are never paired
    with all sites.
    """
    checkpoint_root(sites.sparkSession)
    placed = sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    points = (placed.where(F.col("kind").isin(kinds)).groupBy("kind", "lat", "lon")
              .agg(F.min("site").alias("near")).checkpoint())
    stations = placed.where(F.col("kind") == "station").select(
        F.col("site").alias("station"), F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"))
    waiting = (stations.select(F.col("from_lat").alias("lat"), F.col("from_lon").alias("lon")).distinct()
               .withColumn("kind", F.explode(F.array(*[F.lit(k) for k in kinds]))).checkpoint())
    found = None
    for size in CELL_SIZES:
        around = _with_cell(waiting, size)
        for axis in "xyz":
            around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        around = around.withColumnsRenamed({"lat": "from_lat", "lon": "from_lon"})
        apart = haversine("from_lat", "from_lon", "lat", "lon")
        nearest = (around.join(_with_cell(points, size), ["kind", "x", "y", "z"])
                   .groupBy("kind", "from_lat", "from_lon")
                   .agg(F.min(F.struct(apart.alias("apart"), "near", "lat", "lon")).alias("best")))
        if size < CELL_SIZES[-1]:
            # The chord between two points is twice the root of their haversine.
            nearest = nearest.where(2 * F.sqrt("best.apart") < 0.999 * size)
        nearest = nearest.checkpoint()
        found = nearest if found is None else found.unionByName(nearest)
        done = nearest.select("kind", F.col("from_lat").alias("lat"), F.col("from_lon").alias("lon"))
        waiting = waiting.join(done, ["kind", "lat", "lon"], "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    return (stations.join(found, ["from_lat", "from_lon"]).groupBy("station", "kind")
            .agg(F.min("best").alias("best")).select("station", "kind", "best.near", "best.lat", "best.lon"))


def _hourly(rows: DataFrame, keys: list[str], means: dict[str, str]) -> DataFrame:
    """Means per key and UTC hour; rows without a readable time are left out."""
    timed = rows.withColumn("hour_bucket", hour_key(parse_iso_utc(F.col("timestamp"))))
    return (timed.where(F.col("hour_bucket").isNotNull()).groupBy(*keys, "hour_bucket")
            .agg(*[F.avg(source).alias(name) for name, source in means.items()]))


def station_hour_conditions(aqi: DataFrame, weather: DataFrame, traffic: DataFrame, uv: DataFrame,
                            sites: DataFrame) -> DataFrame:
    """Per station and hour with air-quality readings: mean AQI, the station's weather, and
    congestion and UV at the nearest corridor and UV point.

    Takes the cleaned feeds.  Each is averaged per hour before any join.  A silent
    nearest site gives null and is not replaced by the next one.
    """
    near = nearest_sites(sites)
    corridors = near.where(F.col("kind") == "corridor").select("station", F.col("near").alias("corridor"))
    uv_points = near.where(F.col("kind") == "uv_point").select(
        "station", F.col("near").alias("uv_point"), "lat", "lon")
    by_weather = _hourly(weather, ["station"], {"temp": "temp", "humidity": "humidity",
                                                "wind_speed": "wind_speed", "rain": "rain_1h"})
    by_corridor = _hourly(traffic.withColumnRenamed("point", "corridor"), ["corridor"],
                          {"congestion": "congestion_pct"})
    by_point = _hourly(uv, ["lat", "lon"], {"uv": "uv"})
    return (station_hourly_series(aqi).select("station", "hour_bucket", "avg_aqi")
            .join(by_weather, ["station", "hour_bucket"], "left")
            .join(corridors, "station", "left").join(by_corridor, ["corridor", "hour_bucket"], "left")
            .join(uv_points, "station", "left").join(by_point, ["lat", "lon", "hour_bucket"], "left")
            .select("station", "hour_bucket", "avg_aqi", "temp", "humidity", "wind_speed", "rain",
                    "corridor", "congestion", "uv_point", "uv"))


def aqi_drivers(conditions: DataFrame) -> DataFrame:
    """Per factor, the station hours that have it and its Pearson correlation with the mean AQI.

    Always one row per factor.  The correlation is null with fewer than two hours
    or where either side has one value only.
    """
    def summary(factor: str) -> Column:
        x = F.col(factor)
        y = F.when(x.isNotNull(), F.col("avg_aqi"))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        ratio = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(F.lit(factor).alias("factor"), F.count(x).alias("station_hours"),
                        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("correlation"))
    rows = conditions.agg(F.array(*[summary(f) for f in FACTORS]).alias("rows"))
    return rows.select(F.inline("rows"))
