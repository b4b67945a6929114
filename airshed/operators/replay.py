"""What was known at past times: station means over the readings landed by each of many times.

Readings are first summed per station and per stretch between two times, in one
scan.  Running sums over these then give the means at every time, so no reading
is counted more than once however many times there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from airshed.session import checkpoint_root

HOUR = 3600


def _stretches(times: DataFrame) -> DataFrame:
    """Per hour, the times that readings landed in that hour can be first known at: hour, after, time and number.

    A stretch goes from the time before (``after``, null for the first) up to its own
    time, and has a row for every hour that it touches.
    """
    number = F.row_number().over(Window.orderBy("time"))
    numbered = times.select("time").distinct().select(
        "time", number.alias("number"), F.lag("time").over(Window.orderBy("time")).alias("after"))
    hour = F.floor(F.unix_seconds("time") / HOUR)
    first = F.floor(F.unix_seconds(F.coalesce("after", "time")) / HOUR)
    return numbered.select("time", "number", "after", F.explode(F.sequence(first, hour)).alias("hour"))


def station_means_at(clean_aqi: DataFrame, times: DataFrame) -> DataFrame:
    """Mean AQI and PM2.5 of each station over the readings with ``landed_at`` up to each time.

    ``times`` has a timestamp column ``time``.  Returns time, station, avg_aqi and
    avg_pm25, for every time by which a reading of the station has landed.
    """
    checkpoint_root(times.sparkSession)
    stretches = _stretches(times).checkpoint(eager=True)
    first, last = stretches.agg(F.min("hour"), F.max("number")).first()
    if last is None:
        return stretches.select("time", F.lit("").alias("station"), F.lit(0.0).alias("avg_aqi"), F.lit(0.0).alias("avg_pm25"))
    # Whatever landed before the first time's hour is first known then.
    hour = F.greatest(F.floor(F.unix_seconds("landed_at") / HOUR), F.lit(first))
    known = (clean_aqi.select("station", "aqi", "pm25", "landed_at", hour.alias("hour")).join(stretches, "hour")
             .where((F.col("landed_at") <= F.col("time")) & (F.col("after").isNull() | (F.col("landed_at") > F.col("after")))))
    sums = known.groupBy("station", "number").agg(
        F.sum("aqi").alias("_sum_aqi"), F.count("aqi").alias("_n_aqi"), F.sum("pm25").alias("_sum_pm25"), F.count("pm25").alias("_n_pm25"))
    # A station's sums hold until its next readings land, or to the last time.
    by_station = Window.partitionBy("station").orderBy("number")
    until = F.coalesce(F.lead("number").over(by_station) - 1, F.lit(last))
    so_far = {c: F.sum(c).over(by_station.rowsBetween(Window.unboundedPreceding, 0)) for c in sums.columns[2:]}
    running = (sums.select("station", "number", until.alias("_until"), *[s.alias(c) for c, s in so_far.items()])
               .withColumn("number", F.explode(F.sequence("number", "_until"))))
    at = stretches.select("number", "time").distinct()
    return running.join(at, "number").select(
        "time", "station", (F.col("_sum_aqi") / F.col("_n_aqi")).alias("avg_aqi"),
        F.try_divide("_sum_pm25", "_n_pm25").alias("avg_pm25"))
