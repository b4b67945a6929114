"""Rewriting landed feeds by event hour, each record once, so that later jobs read less."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.functions.parse import hour_key, parse_iso_utc
from airshed.session import pin_utc, work_dir
from airshed.sources import raw
from airshed.sources.schemas import FEED_TABLES
from airshed.sources.tables import read_table


def compacted(rows: DataFrame) -> DataFrame:
    """Each record once, with its earliest landing time.

    Rows that are equal in every column but ``landed_at``, nulls included, are one record.
    """
    record = [c for c in rows.columns if c != "landed_at"]
    return rows.groupBy(*record).agg(F.min("landed_at").alias("landed_at")).select(*rows.columns)


def _per_hour(rows: DataFrame, feed: str) -> DataFrame:
    """Landed rows per event hour, repeats counted."""
    return rows.groupBy(F.lit(feed).alias("feed"), hour_key(parse_iso_utc(F.col("timestamp"))).alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("_landed"))


def _written(spark: SparkSession, out_root: str) -> DataFrame:
    """Records per feed and hour folder in the compacted files, read in one scan."""
    folders = ", ".join(f"{c} string" for c in ["feed", *raw.PARTITION_COLUMNS])
    hour = F.when(F.col("hour").isNotNull(), F.concat(F.concat_ws("-", "year", "month", "day"), F.lit(" "), "hour", F.lit(":00")))
    return (spark.read.schema(f"landed_at timestamp, {folders}").parquet(out_root).where(F.col("feed").isin(*FEED_TABLES))
            .groupBy("feed", hour.alias("hour_bucket"))
            .agg(F.count(F.lit(1)).alias("records"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")))


def compact_raw_feeds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write every feed compacted under ``<out_root>/feed=<feed>/year=/month=/day=/hour=`` and report it.

    Folders follow the event time; records without a readable time have folders of
    their own.  ``raw.read_raw(spark, out_root, feed, fmt="parquet")`` reads a feed
    back, and the refresh job all of them with ``layout="landed", landed_fmt="parquet"``.
    The feeds are written at the same time, since creating the many small files of a
    quiet feed keeps few tasks busy.  Returns, per feed and event hour, the records kept,
    the repeats removed and the first and last landing of the kept records, as counted in
    the written files.
    """
    pin_utc(spark)
    out_root = out_root or work_dir(spark, "compacted")
    feeds = {feed: read_table(spark, root, table) for feed, table in FEED_TABLES.items()}

    def land(feed: str) -> None:
        raw.land_raw(feeds[feed], raw.feed_path(out_root, feed), fmt="parquet", mode="errorifexists", once=True)

    with ThreadPool(len(feeds)) as pool:
        pool.map(inheritable_thread_target(spark)(land), feeds)
    landed = reduce(DataFrame.unionByName, [_per_hour(rows, feed) for feed, rows in feeds.items()])
    counts = landed.unionByName(_written(spark, out_root), allowMissingColumns=True)
    records = F.coalesce(F.sum("records"), F.lit(0))
    return counts.groupBy("feed", "hour_bucket").agg(
        records.alias("records"), (F.sum("_landed") - records).alias("removed"),
        F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed"))
