"""Data-quality reports over the raw feeds: failed checks, lateness and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airshed.functions.parse import parse_aqi, parse_iso_utc


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _failing_counts(df: DataFrame, feed: str, checks: dict) -> DataFrame:
    """Count rows failing each check (independently) in one pass, as long rows."""
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    return counts.unpivot([], list(checks), "check_name", "rows").select(
        F.lit(feed).alias("feed"), "check_name", F.col("rows").cast("bigint"))


def raw_quality_report(aqi: DataFrame, weather: DataFrame, traffic: DataFrame,
                       uv: DataFrame) -> DataFrame:
    """Per feed and check: raw rows, rows failing each cleaning check, rows kept."""
    a_station = F.col("station").isNull()
    a_aqi = parse_aqi(F.col("aqi")).isNull()
    a_ts = parse_iso_utc(F.col("timestamp")).isNull()
    everything = F.lit(True)
    return _union([
        _failing_counts(aqi, "aqi", {
            "raw": everything, "null_station": a_station, "bad_aqi": a_aqi,
            "bad_timestamp": a_ts, "kept": ~(a_station | a_aqi | a_ts)}),
        _failing_counts(traffic, "traffic", {
            "raw": everything, "null_point": F.col("point").isNull(),
            "kept": F.col("point").isNotNull()}),
        _failing_counts(weather, "weather", {
            "raw": everything, "null_temp": F.col("temp").isNull(),
            "kept": F.col("temp").isNotNull()}),
        _failing_counts(uv, "uv", {"raw": everything, "kept": everything}),
    ])


def late_arrivals(feeds: dict[str, DataFrame], late_after_hours: float = 1.0) -> DataFrame:
    """Per feed: rows with a valid time, rows landed over an hour late, worst lateness (hours)."""
    parts = []
    for feed, df in feeds.items():
        ts = parse_iso_utc(F.col("timestamp"))
        lateness_us = F.unix_micros(F.col("landed_at")) - F.unix_micros(ts)
        timed = df.select(lateness_us.alias("lateness_us")).where(F.col("lateness_us").isNotNull())
        parts.append(timed.agg(
            F.count(F.lit(1)).alias("timed_rows"),
            F.count_if(F.col("lateness_us") > int(late_after_hours * 3600e6)).alias("late_rows"),
            (F.max("lateness_us") / 3600e6).alias("max_lateness_hours"),
        ).select(F.lit(feed).alias("feed"), "timed_rows", "late_rows", "max_lateness_hours"))
    return _union(parts)


def repeated_deliveries(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, distinct records (all columns but landed_at), repeats, redeliveries.

    Records are grouped on every column, nulls equal; a record is redelivered
    when it landed at more than one distinct time, that is when its earliest
    and latest landing differ.  That keeps it to one hash aggregation (one
    shuffle, combined map-side) instead of a two-level distinct count.
    """
    parts = []
    for feed, df in feeds.items():
        record_cols = [c for c in df.columns if c != "landed_at"]
        per_record = df.groupBy(*record_cols).agg(
            F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"))
        parts.append(per_record.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("first_landed") < F.col("last_landed")).alias("redelivered"),
        ).select(F.lit(feed).alias("feed"), "rows", "records",
                 (F.col("rows") - F.col("records")).alias("repeated"), "redelivered"))
    return _union(parts)


def feed_freshness(feeds: dict[str, DataFrame], as_of) -> DataFrame:
    """Per feed and site: readings, newest valid event time, newest landing, and hours of
    silence before ``as_of`` (from the newest event), to flag stalled sensors.

    The site is the station or corridor; UV readings have no site key, so their
    site is the measuring point's coordinates as ``lat,lon`` text.  Rows
    without a site are left out; rows whose time does not parse still count
    as readings and landings.
    """
    site_of = {"aqi": F.col("station"), "weather": F.col("station"), "traffic": F.col("point"),
               "uv": F.concat_ws(",", F.col("lat").cast("string"), F.col("lon").cast("string"))}
    as_of_ts = F.lit(as_of).cast("timestamp")
    parts = []
    for feed, df in feeds.items():
        site = site_of[feed]
        if feed == "uv":
            site = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), site)
        rows = df.select(site.alias("site"), parse_iso_utc(F.col("timestamp")).alias("ts"),
                         "landed_at").where(F.col("site").isNotNull())
        parts.append(rows.groupBy("site").agg(
            F.count(F.lit(1)).alias("readings"), F.max("ts").alias("latest_event"),
            F.max("landed_at").alias("latest_landing"))
            .select(F.lit(feed).alias("feed"), "site", "readings", "latest_event",
                    "latest_landing",
                    ((F.unix_micros(as_of_ts) - F.unix_micros(F.col("latest_event"))) / 3600e6)
                    .alias("silent_hours")))
    return _union(parts)
