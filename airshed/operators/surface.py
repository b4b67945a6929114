"""The city's pollution heatmap: daily air quality of map cells, estimated from nearby stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from airshed.operators.conditions import haversine

EARTH_RADIUS_KM = 6371.0
CELLS_PER_DEGREE = 100
NEAREST_KM = 0.1             # closer stations weigh no more than one at this distance
TIE_PLACES = 9               # distances in km that agree to this many places are ties


def _centre(cell: str) -> Column:
    return (F.col(cell) + 0.5) / CELLS_PER_DEGREE


def cells_in_reach(places: DataFrame, reach_km: float) -> DataFrame:
    """Per station, the cells whose centre lies within ``reach_km``: station, cell_lat, cell_lon, km.

    Only the cells of the station's surrounding box are looked at, so a station is
    never paired with the whole map.  Near a pole the box spans all longitudes.
    Longitudes wrap at 180 degrees.
    """
    angle = F.lit(reach_km / EARTH_RADIUS_KM)
    half_height = F.degrees(angle)
    around_pole = F.abs("lat") + half_height >= 90
    half_width = F.when(~around_pole, F.degrees(F.asin(F.least(F.lit(1.0), F.sin(angle) / F.cos(F.radians("lat"))))))

    def cells(low: Column, high: Column, edge: int) -> Column:
        return F.sequence(F.greatest(F.floor(low * CELLS_PER_DEGREE) - 1, F.lit(-edge).cast("long")),
                          F.least(F.floor(high * CELLS_PER_DEGREE) + 1, F.lit(edge - 1).cast("long")))
    # Twice the half circle leaves room for boxes that cross the 180th meridian.
    half_circle = 180 * CELLS_PER_DEGREE
    across = F.when(around_pole, F.sequence(F.lit(-half_circle).cast("long"), F.lit(half_circle - 1).cast("long"))).otherwise(
        cells(F.col("lon") - half_width, F.col("lon") + half_width, 2 * half_circle))
    boxes = (places.withColumn("cell_lat", F.explode(cells(F.col("lat") - half_height, F.col("lat") + half_height, 90 * CELLS_PER_DEGREE)))
             .withColumn("cell_lon", F.explode(across))
             .withColumn("cell_lon", F.pmod(F.col("cell_lon") + half_circle, F.lit(2 * half_circle)) - half_circle))
    centred = boxes.withColumns({"centre_lat": _centre("cell_lat"), "centre_lon": _centre("cell_lon")})
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(haversine("lat", "lon", "centre_lat", "centre_lon"))))
    return centred.withColumn("km", km).where(F.col("km") <= reach_km).select("station", "cell_lat", "cell_lon", "km")


def pollution_surface(daily: DataFrame, sites: DataFrame, reach_km: float = 5.0, nearest: int = 5) -> DataFrame:
    """Per local day and map cell, the mean AQI of the nearest stations, weighted by inverse squared distance.

    ``daily`` has each station's avg_aqi per local_date.  A cell, a hundredth of a degree
    wide, uses up to ``nearest`` stations with a value that day within ``reach_km`` of its
    centre, ties to the smaller station text; cells without any have no row.  Stations
    without usable coordinates take no part.  Each task keeps only the nearest stations
    of a cell before the shuffle, so crowded cells stay small.
    """
    places = sites.where((F.col("kind") == "station") & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).select(
        F.col("site").alias("station"), "lat", "lon")
    cell = ["local_date", "cell_lat", "cell_lon"]
    place = F.row_number().over(Window.partitionBy(*cell).orderBy(F.round("km", TIE_PLACES), "station"))
    used = (daily.select("station", "local_date", "avg_aqi").join(cells_in_reach(places, reach_km), "station")
            .withColumn("place", place).where(F.col("place") <= nearest))
    weight = 1 / F.pow(F.greatest(F.col("km"), F.lit(NEAREST_KM)), 2)
    mean = F.sum(F.col("avg_aqi") * weight) / F.sum(weight)
    # Rounding must not carry the mean past the values that it was made of.
    bounded = F.greatest(F.min("avg_aqi"), F.least(F.max("avg_aqi"), mean))
    return used.groupBy(*cell).agg(bounded.alias("aqi"), F.count(F.lit(1)).alias("stations"), F.min("km").alias("nearest_km"))
