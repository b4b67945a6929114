"""Readings beside their recent weather, kept current while both feeds arrive.

Either feed may be late by any time, so the rows of both are kept, by day.  A batch
works out again the days that its rows can change, and no others.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.functions.parse import parse_iso_utc
from airshed.operators import clean
from airshed.operators.recent_weather import MEASURES, recent_weather
from airshed.sources import schemas
from airshed.streaming.runner import start

ROWS = ("station string, timestamp timestamp, aqi int, record string, "
        + ", ".join(f"{c} float" for c in MEASURES.values()) + ", batch bigint, day date")
ROWS_PER_TASK = 250_000     # bounds the memory of a task, however much a batch brings
RESULT = ("station string, timestamp timestamp, aqi int, weather_readings bigint, "
          + ", ".join(f"{name} double" for name in MEASURES))


def _rows(aqi_stream: DataFrame, weather_stream: DataFrame) -> DataFrame:
    """The usable rows of both feeds in one stream.

    ``record`` identifies a weather record, whenever it landed, and is null for air quality.
    """
    content = [c for c in schemas.WEATHER_READINGS.fieldNames() if c != "landed_at"]
    record = F.sha2(F.to_json(F.struct(*content)), 256)
    weather = clean.clean_weather(weather_stream.withColumn("record", record), extra_columns=["record"])
    timed = weather.withColumn("timestamp", parse_iso_utc(F.col("timestamp"))).where(
        F.col("timestamp").isNotNull() & F.col("station").isNotNull())
    return (clean.clean_aqi(aqi_stream).select("station", "timestamp", "aqi")
            .unionByName(timed.select("station", "timestamp", "record", *MEASURES.values()), allowMissingColumns=True)
            .withColumn("day", F.to_date("timestamp")))


def stream_recent_weather(aqi_stream: DataFrame, weather_stream: DataFrame, folder: str,
                          trigger: str = "available_now"):
    """Keep each reading's recent weather current under ``folder``; see :func:`read_recent_weather`.

    A batch first stores its rows, then rewrites the touched days of the result.  A
    repeated batch replaces its own rows, so restarts change nothing.
    """
    spark = aqi_stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").partitionBy("day").parquet(f"{folder}/rows/batch={batch_id}")
        stored = spark.read.schema(ROWS).parquet(f"{folder}/rows")
        # Weather also counts for readings up to an hour later.
        reach = F.explode(F.array("day", F.to_date(F.col("timestamp") + F.lit(timedelta(hours=1)))))
        # One value for each day of the calendar, however many rows there are.
        days = [r.day for r in stored.where(F.col("batch") == batch_id).select(reach.alias("day")).distinct().collect()]
        needed = sorted({*days, *(day - timedelta(days=1) for day in days)})
        touched = stored.where(F.col("day").isin(needed))
        tasks = touched.count() // ROWS_PER_TASK + 1
        readings = touched.where(F.col("record").isNull() & F.col("day").isin(days))
        weather = touched.where(F.col("record").isNotNull()).repartition(tasks, "record").dropDuplicates(["record"])
        (recent_weather(readings, weather, tasks).withColumn("day", F.to_date("timestamp")).hint("rebalance", "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/readings"))

    writer = _rows(aqi_stream, weather_stream).writeStream.outputMode("append").foreachBatch(update)
    return start(writer, f"{folder}/checkpoint", trigger)


def read_recent_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct reading, how many weather readings its station had in the hour before, and their means."""
    return spark.read.schema(f"{RESULT}, day date").parquet(f"{folder}/readings").drop("day")
