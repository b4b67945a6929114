"""Landing each record of the message stream once, by the hour it was measured.

Three streams read the same messages.  One lands every distinct record, one sets
unusable messages aside, and one counts all usable messages per hour, so that
repeats can be accounted for.  Each commits its batches by its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.functions.parse import parse_iso_utc
from airshed.operators import normalize
from airshed.sources import raw, schemas
from airshed.streaming.ingest import HOUR_SPLITS, feed_of_topic
from airshed.streaming.runner import start
from airshed.streaming.summaries import keep_summary_current


def sorted_messages(stream: DataFrame) -> DataFrame:
    """Messages of the feed topics with ``feed``, whether they are ``usable`` (UTF-8 JSON of an
    object), and the UTC hour parts of the record's own time, null where it has none."""
    text = F.col("value").cast("string")
    record = F.when(F.is_valid_utf8(text), normalize.parsed(text))
    measured = parse_iso_utc(normalize.text(normalize.node(F.col("_record"), "$.timestamp")))
    return (stream.withColumn("feed", feed_of_topic()).where(F.col("feed").isNotNull()).withColumn("_record", record)
            .withColumns({"usable": F.col("_record").isNotNull(), **raw.time_partitions(measured)}).drop("_record"))


def land_clean_messages(stream: DataFrame, folder: str, trigger: str = "available_now",
                        state_partitions: int | None = None) -> list:
    """Append each record once to ``<folder>/raw``, as JSON lines per feed and hour of measurement.

    Messages of one topic with the same bytes are one record, however far apart they
    arrive; the stream's state keeps a digest of each.  Unusable messages go unchanged
    to ``<folder>/unusable``, and ``<folder>/counts`` has the number of usable ones.  A restart neither loses nor repeats a record, and the
    refresh job reads the result with ``layout="landed"``.
    """
    rows = sorted_messages(stream)
    usable, unusable = rows.where("usable"), rows.where("not usable")
    split = F.pmod(F.xxhash64("value"), F.lit(HOUR_SPLITS))
    # JSON allows bare line breaks only between tokens, where a space means the same.
    lines = (usable.withColumn("digest", F.sha2("value", 256)).dropDuplicates(["feed", "digest"])
             .select(F.translate(F.col("value").cast("string"), "\r\n", "  ").alias("value"), "feed", *raw.PARTITION_COLUMNS)
             .repartition("feed", *raw.PARTITION_COLUMNS, split))
    records = (lines.writeStream.format("text").outputMode("append").partitionBy("feed", *raw.PARTITION_COLUMNS)
               .option("path", f"{folder}/raw"))
    aside = (unusable.select(*schemas.FEED_MESSAGES.fieldNames()).writeStream.format("parquet").outputMode("append")
             .option("path", f"{folder}/unusable"))
    counted = usable.groupBy("feed", *raw.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("messages"))
    return [start(records, f"{folder}/checkpoints/records", trigger, state_partitions=state_partitions, spark=stream.sparkSession),
            start(aside, f"{folder}/checkpoints/unusable", trigger),
            keep_summary_current(counted, f"{folder}/counts", f"{folder}/checkpoints/messages", trigger, state_partitions)]


def landing_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and hour of measurement, what :func:`land_clean_messages` did with the messages.

    Returns feed, hour_bucket, records, repeats (further messages of a record) and
    unusable messages.  The hour is null for records without a readable time and for
    unusable messages.
    """
    hour = F.when(F.col("hour").isNotNull(), F.concat(F.concat_ws("-", "year", "month", "day"), F.lit(" "), "hour", F.lit(":00")))
    folders = ", ".join(f"{c} string" for c in ["feed", *raw.PARTITION_COLUMNS])
    landed = spark.read.schema(f"value string, {folders}").format("text").load(f"{folder}/raw")
    counted = spark.read.parquet(f"{folder}/counts")
    aside = spark.read.schema(schemas.FEED_MESSAGES).parquet(f"{folder}/unusable").withColumn("feed", feed_of_topic())
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    parts = [landed.select("feed", hour.alias("hour_bucket"), one.alias("records"), none.alias("messages"), none.alias("unusable")),
             counted.select("feed", hour, none, "messages", none), aside.select("feed", F.lit(None).cast("string"), none, none, one)]
    return (parts[0].union(parts[1]).union(parts[2]).groupBy("feed", "hour_bucket")
            .agg(F.sum("records").alias("records"), F.sum("messages").alias("messages"), F.sum("unusable").alias("unusable"))
            .select("feed", "hour_bucket", "records", (F.col("messages") - F.col("records")).alias("repeats"), "unusable"))
