"""Rebuilding lost raw feeds from the captured provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.functions.parse import parse_aqi, parse_iso_utc
from airshed.operators import normalize
from airshed.plans.payloads import publish_normalized_feeds
from airshed.session import path_exists, work_dir
from airshed.sources import messages
from airshed.sources.tables import read_table
from airshed.streaming import ingest

# Per feed, where a landed record names its site, and the measure that sums it up.
SITE_AND_VALUE = {"aqi": ("station", "aqi"), "weather": ("station", "temp"), "traffic": ("point", "congestion_pct"),
                  "uv": ("site", "uv")}
LANDED = ("feed string, station string, point string, site string, timestamp string, aqi string, temp double, "
          "congestion_pct double, uv double")


def _recovered(landed: DataFrame) -> DataFrame:
    """Per feed and site, landed records, their first and last time, and their mean value."""
    site, value = F.lit(None).cast("string"), F.lit(None).cast("double")
    for feed, (column, measure) in SITE_AND_VALUE.items():
        site = F.when(F.col("feed") == feed, F.col(column)).otherwise(site)
        number = parse_aqi(F.col(measure)) if measure == "aqi" else F.col(measure)
        value = F.when(F.col("feed") == feed, number.cast("double")).otherwise(value)
    time = parse_iso_utc(F.col("timestamp"))
    return landed.groupBy("feed", site.alias("site")).agg(
        F.count(F.lit(1)).alias("restored"), F.min(time).alias("first_reading"), F.max(time).alias("last_reading"),
        F.avg(value).alias("avg_value"))


def restore_raw_feeds(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Normalize and publish all captured responses, land what was published, and account for each site.

    Returns one row per feed and site of the ``payloads`` table: captures, restored
    (landed records that come from them), first_reading, last_reading and avg_value,
    the mean AQI, temperature, congestion or UV index.  Sites without a usable
    response have 0 restored records.

    ``folder`` gets the published messages, the stream's checkpoint and, under
    ``raw``, the restored feeds, which the refresh job reads with
    ``layout="landed"``.  Given the same folder, a restart publishes nothing again and
    lands what is missing.
    """
    folder = folder or work_dir(spark, "restored")
    topics, landed = f"{folder}/messages", f"{folder}/raw"
    if not path_exists(spark, f"{topics}/_SUCCESS"):
        publish_normalized_feeds(spark, root, topics)
    ingest.ingest_feed_messages(messages.read_feed_stream(spark, topics), landed, f"{folder}/checkpoint")
    captures = (read_table(spark, root, "payloads").where(F.col("feed").isin(*normalize.FEED_RULES))
                .groupBy("feed", "site").agg(F.count(F.lit(1)).alias("captures")))
    records = spark.read.schema(LANDED).json(landed)
    return captures.join(_recovered(records), ["feed", "site"], "left").select(
        "feed", "site", "captures", F.coalesce("restored", F.lit(0)).cast("long").alias("restored"), "first_reading",
        "last_reading", "avg_value")
