"""Alerts for silent sensors, kept current over the message stream.

A sensor's arrivals are kept as spans of time without a long silence; an alert is
the gap between two spans.  Joining spans gives the same result in any order and
however often a batch is repeated, and the table of spans stays as small as the
number of sensors and of their outages.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from airshed.operators import normalize
from airshed.session import path_exists
from airshed.streaming.ingest import feed_of_topic
from airshed.streaming.runner import start

SENSOR = ["feed", "site"]
SPANS = "feed string, site string, first timestamp, last timestamp"


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Per record its sensor and when it first arrived (``first``), however often it is sent.

    A record is the bytes of a message; its sensor is the feed with the record's station
    or point.  UV records name none and form one sensor.  Messages that are no record of
    a sensor come together with a null feed; ``newest`` is the latest time of each row's
    messages.
    """
    text = F.col("value").cast("string")
    record = F.when(F.is_valid_utf8(text), normalize.parsed(text))
    site = F.when(F.col("topic_feed") == "traffic", normalize.text(normalize.node(F.col("record"), "$.point"))).when(
        F.col("topic_feed") != "uv", normalize.text(normalize.node(F.col("record"), "$.station")))
    of_sensor = F.col("record").isNotNull() & (F.col("site").isNotNull() | (F.col("topic_feed") == "uv"))
    rows = stream.withColumns({"topic_feed": feed_of_topic(), "record": record}).withColumn("site", site)
    return (rows.select(F.when(of_sensor, F.col("topic_feed")).alias("feed"), F.when(of_sensor, F.col("site")).alias("site"),
                        F.when(of_sensor, F.sha2("value", 256)).alias("record"), "timestamp")
            .groupBy("feed", "site", "record").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("newest")))


def joined_spans(spans: DataFrame, silent_after: timedelta) -> DataFrame:
    """Join the spans of each sensor that no silence longer than ``silent_after`` separates."""
    width = int(silent_after.total_seconds() * 1_000_000)
    in_order = Window.partitionBy(*SENSOR).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("first") - F.unix_micros(reached) > width, F.lit(True)).cast("int")
    return (spans.withColumn("apart", apart).withColumn("span", F.sum("apart").over(in_order))
            .groupBy(*SENSOR, "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span"))


def _batch_spans(batch: DataFrame, silent_after: timedelta) -> DataFrame:
    """Spans of a batch's arrivals, and one with a null feed for its newest message.

    Arrivals within one stretch of ``silent_after`` are joined before the shuffle, so a
    busy sensor sends few rows.
    """
    width = int(silent_after.total_seconds() * 1_000_000)
    stretch = F.floor(F.unix_micros("first") / width).alias("stretch")
    arrivals = (batch.where("feed is not null").groupBy(*SENSOR, stretch)
                .agg(F.min("first").alias("first"), F.max("first").alias("last")).drop("stretch"))
    none = F.lit(None).cast("string")
    clock = batch.agg(F.max("newest").alias("newest")).where("newest is not null")
    return arrivals.unionByName(clock.select(none.alias("feed"), none.alias("site"), F.col("newest").alias("first"), F.col("newest").alias("last")))


def _silences(spans: DataFrame, silent_after: timedelta) -> DataFrame:
    """The gaps between spans, and after the last one if it is long enough by the newest message."""
    newest: Column = spans.agg(F.max("last")).scalar()
    cleared = F.lead("first").over(Window.partitionBy(*SENSOR).orderBy("first"))
    due = F.col("last") + F.lit(silent_after)
    return (spans.where("feed is not null").withColumn("cleared_at", cleared).where(F.col("cleared_at").isNotNull() | (due < newest))
            .select("feed", "site", F.col("last").alias("last_seen"), due.alias("alerted_at"), "cleared_at"))


def watch_sensors(stream: DataFrame, folder: str, silent_after: timedelta = timedelta(hours=24),
                  trigger: str = "available_now", state_partitions: int | None = None):
    """Keep the spans of all sensors under ``folder`` and raise an alert for each long silence.

    Each batch reads the spans that the batch before wrote and replaces those of the one
    before that.  Alerts that were not yet due then are written to
    ``<folder>/raised/batch=<id>``; a repeated batch replaces its own, so each alert is
    raised once.  :func:`sensor_outages` returns all of them as they stand.
    """
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        before = (spark.read.schema(SPANS).parquet(f"{folder}/spans/{(batch_id - 1) % 2}") if batch_id
                  else spark.createDataFrame([], SPANS))
        batch.persist()   # the state must advance once
        spans = joined_spans(before.unionByName(_batch_spans(batch, silent_after)), silent_after)
        spans.write.mode("overwrite").parquet(f"{folder}/spans/{batch_id % 2}")
        batch.unpersist()
        now = _silences(spark.read.schema(SPANS).parquet(f"{folder}/spans/{batch_id % 2}"), silent_after)
        known = _silences(before, silent_after).select(*[F.col(c).alias(f"known_{c}") for c in [*SENSOR, "last_seen"]])
        same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in [*SENSOR, "last_seen"]]
        now.join(known, same, "left_anti").write.mode("overwrite").parquet(f"{folder}/raised/batch={batch_id}")
        spark.range(1).select(F.lit(batch_id % 2).alias("spans")).write.mode("overwrite").parquet(f"{folder}/current")

    writer = first_arrivals(stream).writeStream.outputMode("update").foreachBatch(update)
    return start(writer, f"{folder}/checkpoint", trigger, state_partitions=state_partitions, spark=spark)


def sensor_outages(spark: SparkSession, folder: str, silent_after: timedelta = timedelta(hours=24)) -> DataFrame:
    """Every silence longer than ``silent_after``: feed, site, last_seen, alerted_at and cleared_at.

    ``cleared_at`` is null while the sensor is still silent.  ``folder`` and
    ``silent_after`` are those given to :func:`watch_sensors`.
    """
    if not path_exists(spark, f"{folder}/current"):
        return _silences(spark.createDataFrame([], SPANS), silent_after)
    current = spark.read.parquet(f"{folder}/current").first().spans
    return _silences(spark.read.schema(SPANS).parquet(f"{folder}/spans/{current}"), silent_after)
