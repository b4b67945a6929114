"""The refresh job: raw feeds to the six processed tables, then an optional scoring cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.operators import clean, forecast, rollups
from airshed.plans import models
from airshed.session import checkpoint_root, path_exists, pin_utc, work_dir
from airshed.sources import raw, sinks
from airshed.sources.schemas import FEED_TABLES
from airshed.sources.tables import read_optional, read_table

OPTIONAL_FEEDS = ["weather", "traffic", "uv"]
TABLE_ORDER = ["station_summary", "traffic_summary", "uv_summary", "weather_summary",
               "predictions", "timeseries"]
# Per feed: how raw rows are cleaned, how they add up, and the keys of the sums.
ROLLUPS = {
    "aqi": (clean.clean_aqi, rollups.station_hour_rollup, ["station", "hour"]),
    "weather": (clean.clean_weather, rollups.weather_rollup, ["station"]),
    "traffic": (clean.clean_traffic, rollups.corridor_rollup, ["point"]),
    "uv": (clean.clean_uv, rollups.uv_rollup, []),
}


def read_feeds(spark: SparkSession, root: str, layout: str = "tables", landed_fmt: str = "json"):
    """The four raw feeds and which of them exist.

    ``layout="tables"`` reads ``<root>/<feed>_readings.parquet``; ``"landed"``
    reads landed folders ``<root>/feed=<feed>/year=...``, which hold JSON lines or, when
    compacted, Parquet (``landed_fmt``).  A missing AQI feed raises; a missing optional
    feed reads as empty.
    """
    pin_utc(spark)
    feeds, present = {}, {}
    for feed, table in FEED_TABLES.items():
        if layout == "landed":
            df = raw.read_raw(spark, root, feed, landed_fmt, optional=feed in OPTIONAL_FEEDS)
            exists = path_exists(spark, raw.feed_path(root, feed))
        elif feed in OPTIONAL_FEEDS:
            df, exists = read_optional(spark, root, table)
        else:
            df, exists = read_table(spark, root, table), True
            df.schema
        feeds[feed], present[feed] = df, exists
    return feeds, present


def rollup(feed: str, rows: DataFrame) -> DataFrame:
    """Clean a feed's raw rows and add them up per key."""
    clean_rows, add_up, _ = ROLLUPS[feed]
    return add_up(clean_rows(rows))


def processed_tables(rolled: dict[str, DataFrame], present: dict[str, bool]) -> dict[str, DataFrame]:
    """The processed tables that the feeds' rollups support (a missing optional feed adds none)."""
    aqi, traffic = rolled["aqi"], rolled["traffic"]
    tables = {
        "station_summary": rollups.station_summary_from(aqi),
        "predictions": forecast.rule_forecast(rollups.forecast_inputs_from(aqi),
                                              rollups.city_congestion_from(traffic)),
        "timeseries": rollups.hourly_timeseries_from(aqi),
    }
    if present["traffic"]:
        tables["traffic_summary"] = rollups.traffic_summary_from(traffic)
    if present["uv"]:
        tables["uv_summary"] = rollups.uv_summary_from(rolled["uv"])
    if present["weather"]:
        tables["weather_summary"] = rollups.weather_summary_from(rolled["weather"])
    return tables


def write_processed(tables: dict[str, DataFrame], out_root: str, fmt: str = "parquet") -> dict[str, int]:
    """Compute every table, then overwrite the stored ones; return each table's row count."""
    computed = {name: df.checkpoint(eager=True) for name, df in tables.items()}
    counts = {}
    for name in TABLE_ORDER:
        if name in computed:
            df = computed[name]
            if name in ("station_summary", "traffic_summary", "timeseries"):
                df = df.orderBy(*_order(name))
            sinks.write_table(df, f"{out_root.rstrip('/')}/{name}", fmt)
            counts[name] = computed[name].count()
    return counts


def refresh(spark: SparkSession, root: str, out_root: str, layout: str = "tables",
            fmt: str = "parquet", landed_fmt: str = "json") -> dict[str, int]:
    """Recompute and overwrite the processed tables; return each written table's row count.

    Each feed is scanned once, into a rollup.  Every table is computed and
    checkpointed to the shared checkpoint folder before any is written, so a read
    or compute error fails the job with nothing written.  Tables of missing
    optional feeds are left untouched.
    """
    checkpoint_root(spark)
    feeds, present = read_feeds(spark, root, layout, landed_fmt)
    rolled = {feed: rollup(feed, rows).checkpoint(eager=True) for feed, rows in feeds.items()}
    return write_processed(processed_tables(rolled, present), out_root, fmt)


def _order(name: str):
    if name == "station_summary":
        return [F.desc("avg_aqi"), F.asc("station")]
    if name == "traffic_summary":
        return [F.desc_nulls_last("avg_congestion"), F.asc("point")]
    return [F.asc("hour_bucket")]


def refresh_processed_tables(spark: SparkSession, root: str, out_root: str | None = None,
                             layout: str = "tables") -> DataFrame:
    """Run the refresh and report ``(table_name, rows)`` for each table written."""
    out_root = out_root or work_dir(spark, "processed")
    counts = refresh(spark, root, out_root, layout)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def scheduled_refresh(spark: SparkSession, root: str, run_ts=models.DEFAULT_RUN_TS,
                      out_root: str | None = None, model_dir: str | None = None,
                      history_path: str | None = None,
                      metadata_path: str | None = None) -> DataFrame:
    """One cycle: refresh the processed tables, then score on the summary just written.

    A failed refresh raises before scoring, leaving the prediction history
    unchanged.
    """
    out_root = out_root or work_dir(spark, "processed")
    refresh(spark, root, out_root)
    fresh_summary = spark.read.parquet(f"{out_root}/station_summary")
    scored = models.score_stations_run(spark, root, run_ts, model_dir, history_path,
                                       metadata_path, summary=fresh_summary)
    rule = spark.read.parquet(f"{out_root}/predictions").select(
        "station", "predicted_aqi_next_hour", "prediction_category")
    return rule.join(scored.select("station", "ml_predicted_aqi", "ml_category"), "station")


def station_outlook(spark: SparkSession, out_root: str) -> DataFrame:
    """Air quality, forecast and weather of each station in the processed tables under ``out_root``.

    A station of only one of the summaries has nulls for the other, and so do all
    stations while there is no weather feed.
    """
    summary = spark.read.parquet(f"{out_root}/station_summary").select(
        "station", "avg_aqi", "max_aqi", F.col("total_records").alias("aqi_records"))
    rule = spark.read.parquet(f"{out_root}/predictions").select(
        "station", "predicted_aqi_next_hour", "prediction_category")
    air = summary.join(rule, "station", "left")
    if path_exists(spark, f"{out_root}/weather_summary"):
        weather = spark.read.parquet(f"{out_root}/weather_summary")
    else:
        weather = spark.createDataFrame([], "station string, avg_feels_like double, weather_desc string, total_records long")
    weather = weather.select(F.col("station").alias("weather_station"), "avg_feels_like", "weather_desc",
                             F.col("total_records").alias("weather_records"))
    return (air.join(weather, F.col("station").eqNullSafe(F.col("weather_station")), "full")
            .withColumn("station", F.coalesce("station", "weather_station")).drop("weather_station"))
