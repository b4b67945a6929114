"""Summaries kept current over streams of feed readings.

The aggregation state (sums, counts, extrema and latest-value keys per
station, corridor or hour) lives in the checkpoint's state store, one row per
key; each micro-batch updates it and rewrites the summary table.  No
watermark is used, so a late reading still updates its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.operators import clean, forecast, summaries
from airshed.session import checkpoint_root
from airshed.sources import raw
from airshed.streaming.incremental import merge_hours
from airshed.streaming.runner import overwrite_each_batch, start


def readings_stream(spark: SparkSession, landed_path: str, feed: str, fmt: str = "json",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed feed folder as a file stream, with the feed's declared schema."""
    reader = (spark.readStream.schema(raw.feed_schema(feed)).format(fmt)
              .option("timestampFormat", raw.JSON_TIMESTAMP_FORMAT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landed_path).select(*raw.feed_schema(feed).fieldNames())


def keep_summary_current(aggregated: DataFrame, table_path: str, checkpoint: str,
                         trigger: str = "available_now", state_partitions: int | None = None):
    """Rewrite ``table_path`` with the full aggregate after every batch."""
    writer = aggregated.writeStream.outputMode("complete").foreachBatch(
        overwrite_each_batch(table_path))
    return start(writer, checkpoint, trigger, state_partitions=state_partitions,
                 spark=aggregated.sparkSession)


def stream_station_summary(stream: DataFrame, table_path: str, checkpoint: str,
                           trigger: str = "available_now", state_partitions: int | None = None):
    """Per-station AQI summary over an AQI readings stream."""
    agg = summaries.station_summary(clean.clean_aqi(stream), ordered=False)
    return keep_summary_current(agg, table_path, checkpoint, trigger, state_partitions)


def stream_traffic_summary(stream: DataFrame, table_path: str, checkpoint: str,
                           trigger: str = "available_now", state_partitions: int | None = None):
    """Per-corridor traffic summary over a traffic readings stream."""
    agg = summaries.traffic_summary(clean.clean_traffic(stream), ordered=False)
    return keep_summary_current(agg, table_path, checkpoint, trigger, state_partitions)


def stream_weather_summary(stream: DataFrame, table_path: str, checkpoint: str,
                           trigger: str = "available_now", state_partitions: int | None = None):
    """Per-station weather summary; the description is the latest by event time."""
    agg = summaries.weather_summary(clean.clean_weather(stream))
    return keep_summary_current(agg, table_path, checkpoint, trigger, state_partitions)


def stream_uv_summary(stream: DataFrame, table_path: str, checkpoint: str,
                      trigger: str = "available_now", state_partitions: int | None = None):
    """One-row UV summary over a UV readings stream."""
    agg = summaries.uv_summary(clean.clean_uv(stream))
    return keep_summary_current(agg, table_path, checkpoint, trigger, state_partitions)


def stream_hourly(stream: DataFrame, series_path: str, checkpoint: str,
                  trigger: str = "available_now",
                  state_partitions: int | None = None):
    """Hourly AQI series as one-hour event-time windows, merged hour by hour.

    Update mode emits only the hours a batch changed; each is merged into the
    stored series (partitioned by day), so a late reading rewrites its hour
    and the other hours stay as they are.  The state keeps one row per hour, so
    no reading is too late.
    """
    agg = summaries.hourly_timeseries(clean.clean_aqi(stream), ordered=False)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch more than once; the state must advance once.
        batch.persist()
        merge_hours(batch, series_path)
        batch.unpersist()

    writer = agg.writeStream.outputMode("update").foreachBatch(merge)
    return start(writer, checkpoint, trigger, state_partitions=state_partitions,
                 spark=stream.sparkSession)


def stream_rule_forecast(aqi_stream: DataFrame, traffic_stream: DataFrame, table_path: str,
                         checkpoint: str, trigger: str = "available_now",
                         state_partitions: int | None = None):
    """Rule forecast kept current over the AQI and traffic streams together.

    Both streams are unioned into one aggregation keyed by (feed, station):
    AQI rows keep the per-station forecast inputs, traffic rows one city-wide
    congestion mean.  Every batch rewrites the predictions table from that
    state, so the forecast always reflects all rows seen of both feeds.
    """
    aqi = clean.clean_aqi(aqi_stream).select(
        F.lit("aqi").alias("feed"), "station", "aqi", "humidity", "wind", "timestamp", "lat",
        "lon", F.lit(None).cast("float").alias("congestion_pct"))
    traffic = clean.clean_traffic(traffic_stream).select(
        F.lit("traffic").alias("feed"), F.lit(None).cast("string").alias("station"),
        F.lit(None).cast("int").alias("aqi"), F.lit(None).cast("float").alias("humidity"),
        F.lit(None).cast("float").alias("wind"), F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
        "congestion_pct")
    coords = F.struct("lat", "lon")
    state = aqi.unionByName(traffic).groupBy("feed", "station").agg(
        F.avg("aqi").alias("current_avg_aqi"), F.avg("humidity").alias("avg_humidity"),
        F.avg("wind").alias("avg_wind"),
        F.max_by(coords, F.struct(F.col("timestamp"), coords)).alias("_latest"),
        F.avg("congestion_pct").alias("avg_congestion"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both parts below read the batch; the state must advance once.
        batch = batch.checkpoint(eager=True)
        inputs = batch.where(F.col("feed") == "aqi").select(
            "station", "current_avg_aqi", "avg_humidity", "avg_wind",
            F.col("_latest.lat").alias("lat"), F.col("_latest.lon").alias("lon"))
        city = batch.where(F.col("feed") == "traffic").agg(
            F.coalesce(F.max("avg_congestion"), F.lit(0.0)).alias("avg_congestion"))
        forecast.rule_forecast(inputs, city).repartition(1).write.mode("overwrite").parquet(
            table_path)

    checkpoint_root(aqi_stream.sparkSession)
    writer = state.writeStream.outputMode("complete").foreachBatch(write)
    return start(writer, checkpoint, trigger, state_partitions=state_partitions,
                 spark=aqi_stream.sparkSession)
