"""Finer-grained AQI, traffic and UV profiles: by station and hour, by local day,
by hour of day, category shares, latest readings and approximate quantiles.

All are hash aggregations with map-side partial aggregation; the quantile and
distinct-count sketches are mergeable, so a hot station or hour only adds
partial sketches, never a whole group, to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from airshed.functions.bands import traffic_status, uv_label
from airshed.functions.parse import hour_key, parse_iso_utc

LOCAL_OFFSET_HOURS = 7   # the city's local time is UTC+7
QUANTILE_ACCURACY = 10000  # relative rank error of about 1/10000


def local_time(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def latest_station_reading(clean_aqi: DataFrame) -> DataFrame:
    """Per station, its most recent reading (ties: greater AQI, then later landing)."""
    order = F.struct("timestamp", "aqi", "landed_at")
    latest = F.max_by(F.struct("timestamp", "aqi", "aqi_category", "pm25"), order)
    return (clean_aqi.groupBy("station").agg(latest.alias("r"))
            .select("station", "r.timestamp", "r.aqi", "r.aqi_category", "r.pm25"))


def category_distribution(clean_aqi: DataFrame) -> DataFrame:
    """Per station and category present: readings and share of the station's readings."""
    counts = clean_aqi.groupBy("station", "aqi_category").agg(F.count(F.lit(1)).alias("readings"))
    # The window runs over the small aggregated table (stations x categories).
    station_total = F.sum("readings").over(Window.partitionBy("station"))
    return counts.withColumn("share", F.col("readings") / station_total)


def station_hourly_series(clean_aqi: DataFrame) -> DataFrame:
    """Per station and UTC hour: AQI mean, max, min, mean PM2.5, count."""
    hour = F.date_trunc("hour", F.col("timestamp"))
    return (clean_aqi.groupBy("station", hour.alias("_hour"))
            .agg(F.avg("aqi").alias("avg_aqi"), F.max("aqi").alias("max_aqi"),
                 F.min("aqi").alias("min_aqi"), F.avg("pm25").alias("avg_pm25"),
                 F.count(F.lit(1)).alias("total_records"))
            .select("station", hour_key(F.col("_hour")).alias("hour_bucket"), "avg_aqi",
                    "max_aqi", "min_aqi", "avg_pm25", "total_records"))


def filled_hourly_series(clean_aqi: DataFrame, max_gap: int = 24) -> DataFrame:
    """Per station, an hourly series of mean AQI whose gaps of up to ``max_gap`` hours are filled.

    A filled hour lies on the straight line between the measured hours around its gap
    and is marked ``filled``.  Longer gaps stay open as a whole.  Each measured hour
    only looks at the station's next one, so the fill needs one sorted pass over the
    hourly table.
    """
    hours = (clean_aqi.groupBy("station", F.date_trunc("hour", "timestamp").alias("_hour"))
             .agg(F.avg("aqi").alias("_aqi")))
    ahead = Window.partitionBy("station").orderBy("_hour")
    steps = (F.unix_seconds(F.lead("_hour").over(ahead)) - F.unix_seconds("_hour")) / 3600
    hours = hours.select("station", "_hour", "_aqi", steps.cast("int").alias("_steps"), F.lead("_aqi").over(ahead).alias("_next"))
    last = F.when(F.col("_steps") <= max_gap + 1, F.col("_steps") - 1).otherwise(0)
    filled = hours.withColumn("_step", F.explode(F.sequence(F.lit(0), F.coalesce(last, F.lit(0)))))
    line = F.col("_aqi") + (F.col("_next") - F.col("_aqi")) * F.col("_step") / F.col("_steps")
    return filled.select(
        "station", hour_key(F.timestamp_seconds(F.unix_seconds("_hour") + F.col("_step") * 3600)).alias("hour_bucket"),
        F.when(F.col("_step") == 0, F.col("_aqi")).otherwise(line).alias("avg_aqi"), (F.col("_step") > 0).alias("filled"))


def daily_station_peaks(clean_aqi_with_pm10: DataFrame) -> DataFrame:
    """Per station and local day: peak and mean AQI, peak PM2.5 and PM10, count."""
    local_date = F.to_date(local_time(F.col("timestamp")))
    return (clean_aqi_with_pm10.groupBy("station", local_date.alias("local_date"))
            .agg(F.max("aqi").alias("max_aqi"), F.avg("aqi").alias("avg_aqi"),
                 F.max("pm25").alias("max_pm25"), F.max("pm10").alias("max_pm10"),
                 F.count(F.lit(1)).alias("readings")))


def daily_means(clean_aqi: DataFrame) -> DataFrame:
    """Per station and local day: mean AQI."""
    return (clean_aqi.groupBy("station", F.to_date(local_time(F.col("timestamp"))).alias("local_date"))
            .agg(F.avg("aqi").alias("avg_aqi")))


def diurnal_profile(clean_aqi: DataFrame) -> DataFrame:
    """Per station and local hour of day (0-23): mean AQI and count over all days."""
    local_hour = F.hour(local_time(F.col("timestamp")))
    return (clean_aqi.groupBy("station", local_hour.alias("local_hour"))
            .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))


def corridor_hourly_congestion(clean_traffic: DataFrame) -> DataFrame:
    """Per corridor and UTC hour: mean congestion and speed, count, status."""
    ts = parse_iso_utc(F.col("timestamp"))
    timed = clean_traffic.withColumn("_hour", F.date_trunc("hour", ts)).where(
        F.col("_hour").isNotNull())
    return (timed.groupBy("point", "_hour")
            .agg(F.avg("congestion_pct").alias("avg_congestion"),
                 F.avg("current_speed").alias("avg_speed"),
                 F.count(F.lit(1)).alias("readings"))
            .select("point", hour_key(F.col("_hour")).alias("hour_bucket"), "avg_congestion",
                    "avg_speed", "readings",
                    traffic_status(F.col("avg_congestion")).alias("traffic_status")))


def uv_daily_peaks(clean_uv: DataFrame) -> DataFrame:
    """Per UV point (lat, lon) and local day: highest UV, its label, mean ozone, count."""
    ts = parse_iso_utc(F.col("timestamp"))
    timed = clean_uv.withColumn("local_date", F.to_date(local_time(ts))).where(
        F.col("local_date").isNotNull())
    return (timed.groupBy("lat", "lon", "local_date")
            .agg(F.max("uv").alias("max_uv"), F.avg("ozone").alias("avg_ozone"),
                 F.count(F.lit(1)).alias("readings"))
            .select("lat", "lon", "local_date", "max_uv", uv_label(F.col("max_uv")).alias("uv_label"),
                    "avg_ozone", "readings"))


def station_quantiles(clean_aqi: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per station: approximate median and 90th percentile AQI, exact count."""
    q = F.percentile_approx("aqi", [0.5, 0.9], accuracy)
    return (clean_aqi.groupBy("station")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("readings"))
            .select("station", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "readings"))


def hourly_quantiles(clean_aqi: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC hour: approximate median and 95th percentile AQI, exact count."""
    q = F.percentile_approx("aqi", [0.5, 0.95], accuracy)
    hour = F.date_trunc("hour", F.col("timestamp"))
    return (clean_aqi.groupBy(hour.alias("_hour"))
            .agg(q.alias("q"), F.count(F.lit(1)).alias("readings"))
            .select(hour_key(F.col("_hour")).alias("hour_bucket"), F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), "readings"))


def distinct_stations_per_day(clean_aqi: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct reporting stations (HyperLogLog++), exact rows."""
    return (clean_aqi.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct("station", rsd).alias("stations"),
                 F.count(F.lit(1)).alias("readings")))


def station_coverage_by_day(clean_aqi: DataFrame) -> DataFrame:
    """Per station and UTC day: readings, hours with at least one reading, and the
    share of the day's 24 hours covered, to find reporting gaps.

    Two hash aggregations: per (station, hour), then per (station, day).
    """
    hourly = clean_aqi.groupBy("station", F.date_trunc("hour", "timestamp").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_n"))
    return (hourly.groupBy("station", F.to_date("_hour").alias("day"))
            .agg(F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("hours_reporting"))
            .withColumn("coverage", F.col("hours_reporting") / F.lit(24.0)))


def pollution_episodes(clean_aqi: DataFrame, above: float = 150.0) -> DataFrame:
    """Per station, each unbroken run of UTC hours whose mean AQI is above ``above``.

    An hour's number less its rank among the station's unhealthy hours is the same
    for all hours of a run, which makes runs groups.
    """
    hour = F.date_trunc("hour", F.col("timestamp"))
    hours = (clean_aqi.groupBy("station", hour.alias("_hour"))
             .agg(F.sum("aqi").alias("_sum"), F.count("aqi").alias("_n"), F.max("aqi").alias("_peak"))
             .where(F.col("_sum") / F.col("_n") > above))
    rank = F.row_number().over(Window.partitionBy("station").orderBy("_hour"))
    return (hours.withColumn("_run", F.unix_seconds("_hour") / 3600 - rank)
            .groupBy("station", "_run")
            .agg(hour_key(F.min("_hour")).alias("start_hour"), hour_key(F.max("_hour")).alias("end_hour"),
                 F.count(F.lit(1)).alias("hours"), (F.sum("_sum") / F.sum("_n")).alias("avg_aqi"),
                 F.max("_peak").alias("peak_aqi"))
            .drop("_run"))
