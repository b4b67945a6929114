"""Landed raw feed folders: JSON lines under zero-padded UTC year/month/day/hour.

Landing partitions records by a time column (by default the event time, so
time filters prune folders; ``landed_at`` gives the arrival layout).  The
reader declares each feed's schema instead of inferring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from airshed.functions.parse import parse_iso_utc
from airshed.session import path_exists
from airshed.sources import schemas

PARTITION_COLUMNS = ["year", "month", "day", "hour"]
# Timestamps in landed JSON keep microseconds (Spark's default keeps milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def time_partitions(ts: Column) -> dict[str, Column]:
    """Zero-padded UTC year, month, day and hour of a timestamp, as text."""
    return {"year": F.date_format(ts, "yyyy"), "month": F.date_format(ts, "MM"),
            "day": F.date_format(ts, "dd"), "hour": F.date_format(ts, "HH")}


def partition_time(col_name: str, df: DataFrame) -> Column:
    col = F.col(col_name)
    if dict(df.dtypes)[col_name] == "string":
        return parse_iso_utc(col)
    return col


def placed_by_time(df: DataFrame, time_col: str = "timestamp", granularity: str = "hour",
                   once: bool = False) -> DataFrame:
    """Feed records with their time folders, each task holding a contiguous stretch of time.

    Records are range-partitioned on the time itself, with a hash of the
    whole record as a tie-break: a quiet hour gets one file, while an hour
    holding a large share of the records (a backfill, a hot sensor) is split
    across tasks instead of landing in one.  The hash keeps the split
    deterministic, so a retried task writes the same records.

    With ``once``, rows that are equal in every column but ``landed_at``, nulls
    included, are one record, kept with its earliest landing.  Equal rows have the
    same time and hash, so they meet in one task and the rows are shuffled only once.
    """
    columns = PARTITION_COLUMNS if granularity == "hour" else PARTITION_COLUMNS[:3]
    record = [c for c in df.columns if not once or c != "landed_at"]
    out = df.withColumns({"_time": partition_time(time_col, df), "_hash": F.xxhash64(*record)}).repartitionByRange("_time", "_hash")
    if once:
        out = out.groupBy("_time", "_hash", *record).agg(F.min("landed_at").alias("landed_at"))
    parts = time_partitions(F.col("_time"))
    return out.select(*df.columns, *[parts[c].alias(c) for c in columns])


def land_raw(df: DataFrame, path: str, time_col: str = "timestamp", fmt: str = "json",
             mode: str = "append", granularity: str = "hour", once: bool = False) -> None:
    """Write feed records under ``year=/month=/day=/hour=`` folders of ``time_col``.

    ``granularity="day"`` stops at the day folder, for feeds too small to fill
    hourly files.  Rows whose time does not parse land under the
    ``__HIVE_DEFAULT_PARTITION__`` folders, so nothing is lost.  ``once`` drops
    repeats; see :func:`placed_by_time`.
    """
    columns = PARTITION_COLUMNS if granularity == "hour" else PARTITION_COLUMNS[:3]
    (placed_by_time(df, time_col, granularity, once).write.mode(mode).format(fmt).option("ignoreNullFields", "false")
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .partitionBy(*columns).save(path))


def feed_schema(feed: str, landed: bool = True):
    tables = {"aqi": schemas.AQI_READINGS, "weather": schemas.WEATHER_READINGS,
              "traffic": schemas.TRAFFIC_READINGS, "uv": schemas.UV_READINGS}
    return tables[feed] if landed else schemas.FEED_RECORDS[feed]


def feed_path(root: str, feed: str) -> str:
    """The folder of one feed's landed records."""
    return f"{root.rstrip('/')}/feed={feed}"


def read_raw(spark: SparkSession, root: str, feed: str, fmt: str = "json", landed: bool = True,
             optional: bool = False, start=None, end=None) -> DataFrame:
    """Scan one feed's landed records under ``<root>/feed=<feed>`` with the declared schema.

    The root is read and pruned to the feed, so records landed by a stream are
    read through its commit log: none twice, and none of an unfinished batch.

    ``start``/``end`` bound the partition hours read (partition pruning).  With
    ``optional`` a missing folder yields an empty typed DataFrame; every other
    read error propagates.
    """
    schema = feed_schema(feed, landed)
    full = T.StructType(schema.fields + [T.StructField(c, T.StringType()) for c in
                                         ["feed", *PARTITION_COLUMNS]])
    if not path_exists(spark, feed_path(root, feed)):
        # Loading a missing folder raises Spark's own error.
        return (spark.createDataFrame([], schema) if optional
                else spark.read.schema(schema).format(fmt).load(feed_path(root, feed)))
    df = (spark.read.schema(full).format(fmt).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
          .load(root).where(F.col("feed") == feed))
    day_key = F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))
    if start is not None:
        lo = F.date_format(F.lit(start).cast("timestamp"), "yyyy-MM-dd-HH")
        # A day-level folder holds hours up to 23.
        df = df.where(F.concat_ws("-", day_key, F.coalesce(F.col("hour"), F.lit("23"))) >= lo)
    if end is not None:
        hi = F.date_format(F.lit(end).cast("timestamp"), "yyyy-MM-dd-HH")
        df = df.where(F.concat_ws("-", day_key, F.coalesce(F.col("hour"), F.lit("00"))) <= hi)
    return df.select(*schema.fieldNames())


CAPTURE_PARTITIONS = ["feed", "year", "month", "day"]


def land_captures(payloads: DataFrame, path: str, mode: str = "append") -> None:
    """Store captured responses under ``feed=/year=/month=/day=`` of the capture time.

    Partitioning by feed lets each feed's normalizer read only its own
    files; records are range-partitioned on (feed, capture time) so a busy
    feed or day is split across tasks rather than written by one.
    """
    parts = time_partitions(F.col("fetched_at"))
    out = payloads.withColumns({c: parts[c] for c in CAPTURE_PARTITIONS[1:]})
    out = out.repartitionByRange(F.col("feed"), F.col("fetched_at"),
                                 F.xxhash64(*[F.col(c) for c in payloads.columns]))
    out.write.mode(mode).partitionBy(*CAPTURE_PARTITIONS).parquet(path)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Captured responses stored by :func:`land_captures`, with the declared schema."""
    full = T.StructType(schemas.PAYLOADS.fields[:1] + schemas.PAYLOADS.fields[2:]
                        + [T.StructField(c, T.StringType()) for c in CAPTURE_PARTITIONS])
    return spark.read.schema(full).parquet(path).select(*schemas.PAYLOADS.fieldNames())


def read_raw_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the records of all feeds as they land under ``root``: every feed's columns, and ``feed``."""
    fields = {f.name: f for feed in schemas.FEED_TABLES for f in feed_schema(feed).fields}
    folders = [T.StructField(c, T.StringType()) for c in ["feed", *PARTITION_COLUMNS]]
    return (spark.readStream.schema(T.StructType([*fields.values(), *folders])).format("json")
            .option("timestampFormat", JSON_TIMESTAMP_FORMAT).load(root).drop(*PARTITION_COLUMNS))
