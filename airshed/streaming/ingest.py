"""Landing the feed topics from the message stream and normalizing captures continuously."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from airshed.operators import normalize
from airshed.sources import messages, raw
from airshed.streaming.runner import start

HOUR_SPLITS = 2
FEED_OF_TOPIC = {topic: feed for feed, topic in messages.TOPICS.items()}


def feed_of_topic() -> Column:
    """The feed that a message's topic carries, null for other topics."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in FEED_OF_TOPIC.items() for x in pair]), F.col("topic"))


def landed_records(stream: DataFrame) -> DataFrame:
    """Messages whose value is UTF-8 JSON of an object, as one line each, tagged with
    their feed and the zero-padded UTC hour parts of the broker timestamp."""
    text = F.col("value").cast("string")
    objects = stream.where(F.is_valid_utf8(text) & normalize.parsed(text).isNotNull())
    # JSON allows bare line breaks only between tokens, where a space means the same.
    return objects.select(F.translate(text, "\r\n", "  ").alias("value"), feed_of_topic().alias("feed"),
                          *[c.alias(n) for n, c in raw.time_partitions(F.col("timestamp")).items()]
                          ).where(F.col("feed").isNotNull())


def ingest_feed_messages(stream: DataFrame, landed_root: str, checkpoint: str,
                         trigger: str = "available_now", max_records_per_file: int = 0,
                         group_hours: bool = False):
    """Append each feed's records as JSON lines under ``feed=/year=/month=/day=/hour=``.

    The file sink with a checkpoint commits each batch exactly once: after a
    restart, messages are neither lost nor landed twice.  Repeated message
    values are landed every time; nothing is deduplicated.

    A topic is read in the order in which the broker got it, so each task holds few
    hours and writes few files without a shuffle.  For a source in no such order,
    ``group_hours`` first groups the records by feed and hour: an hour then gets
    ``HOUR_SPLITS`` files a batch at most, and a hot hour is still written by more
    than one task.
    """
    rows = landed_records(stream)
    if group_hours:
        split = F.pmod(F.xxhash64("value"), F.lit(HOUR_SPLITS))
        rows = rows.repartition("feed", *raw.PARTITION_COLUMNS, split)
    writer = (rows.writeStream.format("text").outputMode("append")
              .partitionBy("feed", *raw.PARTITION_COLUMNS))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    return start(writer.option("path", landed_root), checkpoint, trigger)


def landed_counts(spark: SparkSession, landed_root: str) -> DataFrame:
    """Records per feed and hour partition in a landed folder."""
    # Declaring the partition columns as text keeps their zero padding.
    schema = "value string, feed string, " + ", ".join(f"{c} string" for c in raw.PARTITION_COLUMNS)
    landed = spark.read.schema(schema).format("text").load(landed_root)
    return landed.groupBy("feed", *raw.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("records"))


def payload_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    from airshed.sources import schemas
    reader = spark.readStream.schema(schemas.PAYLOADS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(*schemas.PAYLOADS.fieldNames())


def stream_normalize_aqi(stream: DataFrame, aqi_raw_path: str, checkpoint: str,
                         trigger: str = "available_now"):
    """Normalize captured AQI responses as they arrive and append them to the AQI
    raw table, partitioned by the UTC hour of capture; the checkpointed file
    sink appends each payload exactly once across restarts."""
    records = normalize.normalize_aqi(stream)
    parts = raw.time_partitions(F.col("timestamp"))
    writer = (records.withColumns(parts).writeStream.format("parquet").outputMode("append")
              .partitionBy(*raw.PARTITION_COLUMNS).option("path", aqi_raw_path))
    return start(writer, checkpoint, trigger)


def read_normalized(spark: SparkSession, aqi_raw_path: str) -> DataFrame:
    return spark.read.parquet(aqi_raw_path).select(*normalize.AQI_COLUMNS)
