"""Readings beside the weather of the hour before, as both feeds arrive in any order."""

from pyspark.sql import functions as F

from airshed.operators.recent_weather import recent_weather
from airshed.sources import schemas
from airshed.streaming.recent_weather import read_recent_weather, stream_recent_weather
from airshed.streaming.summaries import readings_stream


def _arrive(spark, folder, feed, rows):
    """Append made-up readings to a feed's folder."""
    schema = schemas.TABLES[schemas.FEED_TABLES[feed]]
    given = spark.createDataFrame(rows, "station string, timestamp string, value double")
    value = {"aqi": F.col("value").cast("int").cast("string")} if feed == "aqi" else {"temp": F.col("value")}
    full = given.withColumns(value).withColumn("landed_at", F.current_timestamp())
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in full.columns}
    full.withColumns(missing).select(*schema.fieldNames()).write.mode("append").parquet(f"{folder}/{feed}")


def _run(spark, folder):
    stream_recent_weather(*[readings_stream(spark, f"{folder}/{feed}", feed, fmt="parquet") for feed in ("aqi", "weather")], f"{folder}/out")
    return {(r.station, r.timestamp.isoformat(" "), r.aqi): (r.weather_readings, r.temp, r.rain) for r in read_recent_weather(spark, f"{folder}/out").collect()}


def test_late_rows_of_either_feed_revise_the_result(spark, scratch_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    _arrive(spark, scratch_dir, "aqi", [("s", "2026-03-02T00:30:00", 50.0), ("s", "2026-03-02T00:30:00", 50.0), ("t", "2026-03-02T00:30:00", 70.0)])
    _arrive(spark, scratch_dir, "weather", [("s", "2026-03-02T00:30:00", 20.0), ("s", "2026-03-01T23:30:00", 99.0), (None, "2026-03-02T00:10:00", 99.0),
                                            ("s", "junk", 99.0), ("s", "2026-03-02T00:30:00.000001", 99.0)])
    s, t = ("s", "2026-03-02 00:30:00", 50), ("t", "2026-03-02 00:30:00", 70)
    assert _run(spark, scratch_dir) == {s: (1, 20.0, None), t: (0, None, None)}
    # Weather of the evening before lands late, one record twice; so does a reading.
    _arrive(spark, scratch_dir, "weather", [("s", "2026-03-01T23:30:00.000001", 10.0), ("s", "2026-03-02T00:30:00", 20.0)])
    assert _run(spark, scratch_dir) == {s: (2, 15.0, None), t: (0, None, None)}
    _arrive(spark, scratch_dir, "aqi", [("s", "2026-03-02T00:00:00", 60.0), ("s", "2026-03-02T00:30:00", 50.0)])
    assert _run(spark, scratch_dir) == {s: (2, 15.0, None), t: (0, None, None), ("s", "2026-03-02 00:00:00", 60): (2, 54.5, None)}


def test_rows_stay_dealt_over_the_given_tasks(spark):
    times = spark.range(500).select(F.concat(F.lit("s"), F.col("id") % 3).alias("station"), F.timestamp_seconds(F.col("id") * 700).alias("timestamp"), "id")
    weather = times.select("station", "timestamp", *[F.col("id").cast("double").alias(c) for c in ("temp", "humidity", "wind_speed", "rain_1h")])
    readings = times.withColumn("aqi", F.col("id").cast("int"))
    spread = recent_weather(readings, weather, 7)
    # Spark would merge partitions as small as these into one.
    assert spread.rdd.getNumPartitions() == 7
    assert sorted(spread.collect()) == sorted(recent_weather(readings, weather).collect())
