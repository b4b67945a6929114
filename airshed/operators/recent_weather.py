"""Air-quality readings beside the weather that their station measured shortly before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

HOUR = 3_600_000_000     # microseconds
MEASURES = {"temp": "temp", "humidity": "humidity", "wind_speed": "wind_speed", "rain": "rain_1h"}


def recent_weather(aqi: DataFrame, weather: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per distinct station, timestamp and aqi, the station's mean weather in the hour up to then.

    ``weather`` has typed times.  The hour excludes its start and includes its end.
    It covers the end of one clock hour and the start of the next.  Each of the two
    parts is a running sum within one station and clock hour, so readings and weather
    are never paired, and a busy station is spread over its hours.

    ``partitions`` fixes the number of tasks that share the rows.  Without it, Spark
    merges small partitions up to a size of packed data, which these narrow rows
    exceed many times in memory.
    """
    def dealt(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.repartition(partitions, *keys) if partitions else rows

    at = F.unix_micros("timestamp")
    measured = weather.where(F.col("station").isNotNull() & F.col("timestamp").isNotNull()).select(
        "station", at.alias("at"), *[F.col(c).cast("double").alias(c) for c in MEASURES.values()], F.lit(1).alias("reading"))
    readings = dealt(aqi.select("station", "timestamp", "aqi"), "station", "timestamp").distinct()
    ends = readings.withColumn("end", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "at", F.when(F.col("end"), at).otherwise(at - HOUR))
    clock_hour = Window.partitionBy("station", "hour")
    until = clock_hour.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    after = clock_hour.orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)

    def part(total: Column) -> Column:
        return F.when(F.col("end"), total.over(until)).otherwise(total.over(after))
    sums = {"n": part(F.count("reading"))}
    for name, column in MEASURES.items():
        sums |= {f"sum_{name}": part(F.sum(column)), f"n_{name}": part(F.count(column))}
    rows = ends.unionByName(measured, allowMissingColumns=True).withColumn("hour", F.floor(F.col("at") / HOUR))
    parts = dealt(rows, "station", "hour").select("station", "timestamp", "aqi", *[c.alias(n) for n, c in sums.items()])
    return (dealt(parts.where(F.col("timestamp").isNotNull()), "station", "timestamp").groupBy("station", "timestamp", "aqi")
            .agg(F.sum("n").alias("weather_readings"),
                 *[F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(name) for name in MEASURES]))
