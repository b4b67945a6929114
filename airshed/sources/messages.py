"""Feed messages: encoding records for a message bus, publishing and reading them back.

A message is ``(topic, key, value)`` with a null key and a UTF-8 JSON value
that writes every field, nulls included.  With a Kafka bootstrap address the
messages go to Kafka (the connector must be on the classpath); otherwise
they are appended to a folder of Parquet files with Kafka's columns, which
:func:`read_feed_stream` subscribes to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from airshed.session import path_exists
from airshed.sources import schemas

TOPICS = {"aqi": "env-aqi-raw", "weather": "env-weather-raw", "traffic": "env-traffic-raw",
          "uv": "env-uv-raw"}
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def json_of(record: Column) -> Column:
    """A struct as JSON text with every field, nulls written as JSON null and
    timestamps as zone-less ISO text in the session time zone (UTC)."""
    return F.to_json(record, {"ignoreNullFields": "false", "timestampFormat": ISO_UTC})


def json_value(records: DataFrame) -> Column:
    """A whole record (every column of ``records``) as message JSON text."""
    return json_of(F.struct(*[F.col(c) for c in records.columns]))


def encode(records: DataFrame, topic: str) -> DataFrame:
    """Records as unkeyed messages on one topic."""
    return records.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                          json_value(records).alias("value_text"))


def publish(messages: DataFrame, path: str | None = None,
            kafka_bootstrap: str | None = None) -> None:
    """Send messages (``topic``, ``key``, ``value_text``) to Kafka or to a topic folder.

    In a folder, offsets go on after the greatest one there; only one job at a time may
    publish to it.
    """
    out = messages.select("topic", "key", F.encode("value_text", "UTF-8").alias("value"))
    if kafka_bootstrap:
        (out.write.format("kafka").option("kafka.bootstrap.servers", kafka_bootstrap).save())
    elif path:
        spark = messages.sparkSession
        sent = (spark.read.schema(schemas.FEED_MESSAGES).parquet(path).agg(F.max("offset")).first()[0]
                if path_exists(spark, path) else None)
        first = 0 if sent is None else sent + 1
        (out.select("topic", F.lit(0).alias("partition"),
                    (F.monotonically_increasing_id() + first).alias("offset"),
                    F.current_timestamp().alias("timestamp"), "key", "value")
         .write.mode("append").parquet(path))
    else:
        raise ValueError("publish needs a Kafka bootstrap address or a folder")


def read_feed_stream(spark: SparkSession, path: str | None = None,
                     kafka_bootstrap: str | None = None, topics=tuple(TOPICS.values()),
                     max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the feed topics from the earliest offset.

    Returns a stream with Kafka's columns (``topic, partition, offset,
    timestamp, key, value``).  Without Kafka, a folder of Parquet files with the
    same columns is read as a file stream.
    """
    if kafka_bootstrap:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_bootstrap)
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(schemas.FEED_MESSAGES)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(path).where(F.col("topic").isin(*topics))
