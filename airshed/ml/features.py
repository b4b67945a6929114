"""Model features: calendar parts, station codes, station lookup and proxy pollutants.

The model sees ten numbers in a fixed order: five pollutant indices, month,
weekday (Monday 0), year, a dry-season flag and a station code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from airshed.session import checkpoint_root

FEATURES = ["pm10", "so2", "co", "o3", "no2", "month", "dayofweek", "year", "is_dry_season",
            "stasiun_enc"]
POLLUTANTS = FEATURES[:5]
DRY_SEASON_MONTHS = (6, 10)   # June to October
DEFAULT_ALIAS_SITE = "meridia-central"
O3_SHARE_OF_AQI = 0.01        # the scorer passes 1 % of the mean AQI as ozone


def calendar_columns(day: Column) -> dict[str, Column]:
    month = F.month(day)
    return {
        "month": month,
        "dayofweek": F.weekday(day),
        "year": F.year(day),
        "is_dry_season": month.between(*DRY_SEASON_MONTHS).cast("int"),
    }


def calendar_features(history: DataFrame) -> DataFrame:
    """One row per distinct history day with its calendar features."""
    days = history.select("day").distinct()
    return days.select("day", *[c.alias(n) for n, c in calendar_columns(F.col("day")).items()])


def station_codes(history: DataFrame) -> DataFrame:
    """Zero-based codes of distinct history station names in code-point order.

    The distinct names are sorted over all partitions and numbered within each; the
    names of earlier partitions are added from a count per partition.  So no task
    holds all names.
    """
    checkpoint_root(history.sparkSession)
    place = F.monotonically_increasing_id()   # partition in the upper bits, row in the lower 33
    names = (history.select("station_name").distinct().orderBy("station_name")
             .select("station_name", F.shiftright(place, 33).alias("_part"),
                     place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_row")).checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = names.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return names.join(parts, "_part").select(
        "station_name", (F.col("_before") + F.col("_row")).cast("int").alias("code"))


def history_features(history: DataFrame, codes: DataFrame) -> DataFrame:
    """Training rows: ten features (null pollutants as 0) and the label, every history row."""
    with_code = history.join(codes, "station_name", "left")
    return with_code.select(
        "day", "station_name",
        *[F.coalesce(F.col(p), F.lit(0.0)).alias(p) for p in POLLUTANTS],
        *[c.alias(n) for n, c in calendar_columns(F.col("day")).items()],
        F.coalesce(F.col("code"), F.lit(0)).cast("int").alias("stasiun_enc"),
        F.col("max_index").alias("label"))


def station_lookup(aqi_readings: DataFrame, sites: DataFrame, codes: DataFrame,
                   default_alias: str | Column | None = None,
                   default_site: str = DEFAULT_ALIAS_SITE) -> DataFrame:
    """Live station to training alias, alias code and configured coordinates.

    Unknown stations, and stations without an alias, get ``default_alias``,
    by default the alias configured for ``default_site``.
    """
    station_sites = sites.where(F.col("kind") == "station").select(
        F.col("site").alias("station"), F.col("alias").alias("_alias"), "lat", "lon")
    if default_alias is None:
        default_alias = station_sites.where(F.col("station") == default_site).agg(
            F.max("_alias")).scalar()
    elif isinstance(default_alias, str):
        default_alias = F.lit(default_alias)
    live = aqi_readings.where(F.col("station").isNotNull()).select("station").distinct()
    named = live.join(station_sites, "station", "left").withColumn(
        "alias", F.coalesce(F.col("_alias"), default_alias))
    coded = named.join(codes.withColumnRenamed("station_name", "alias"), "alias", "left")
    return coded.select("station", "alias",
                        F.coalesce(F.col("code"), F.lit(0)).cast("int").alias("stasiun_enc"),
                        "lat", "lon")


def proxy_inputs(summary: DataFrame, *keep: str) -> DataFrame:
    """Stand-in pollutants from the station summary: PM2.5 as PM10, 1 % of AQI as ozone.

    ``keep`` names further columns of the summary to carry along.
    """
    zero = F.lit(0.0)
    return summary.select(
        "station", *keep,
        F.coalesce(F.col("avg_pm25"), zero).alias("pm10"),
        zero.alias("so2"), zero.alias("co"),
        F.coalesce(F.col("avg_aqi") * O3_SHARE_OF_AQI, zero).alias("o3"),
        zero.alias("no2"))


def scoring_features(inputs: DataFrame, lookup: DataFrame, run_ts, *keep: str) -> DataFrame:
    """Per station: pollutant inputs, calendar of the run date and the alias code.

    ``run_ts`` is one time or a column of ``inputs``; ``keep`` names columns to carry along.
    """
    day = F.to_date(F.lit(run_ts).cast("timestamp"))
    calendar = [c.alias(n) for n, c in calendar_columns(day).items()]
    joined = inputs.join(lookup.select("station", "stasiun_enc"), "station", "left")
    return joined.select("station", *keep, *POLLUTANTS, *calendar,
                         F.coalesce(F.col("stasiun_enc"), F.lit(0)).cast("int").alias(
                             "stasiun_enc"))


def live_pollutant_inputs(clean_aqi_with_pollutants: DataFrame) -> DataFrame:
    """Per station: means of the raw pollutant readings (0 when none)."""
    return clean_aqi_with_pollutants.groupBy("station").agg(
        *[F.coalesce(F.avg(p), F.lit(0.0)).alias(p) for p in POLLUTANTS])


def alias_fallbacks(aqi_readings: DataFrame, clean_aqi: DataFrame, sites: DataFrame,
                    codes: DataFrame, default_site: str = DEFAULT_ALIAS_SITE) -> DataFrame:
    """Per training alias: live stations scored with it, how many of them fell back to the
    default alias (absent from sites, or without an alias there), and their cleaned readings.
    """
    lookup = station_lookup(aqi_readings, sites, codes, default_site=default_site)
    named = sites.where((F.col("kind") == "station") & F.col("alias").isNotNull()).select(
        F.col("site").alias("station"), F.lit(False).alias("_fallback"))
    readings = clean_aqi.groupBy("station").agg(F.count(F.lit(1)).alias("_readings"))
    per_station = (lookup.join(named, "station", "left").join(readings, "station", "left")
                   .select("alias", "stasiun_enc",
                           F.coalesce(F.col("_fallback"), F.lit(True)).alias("_fallback"),
                           F.coalesce(F.col("_readings"), F.lit(0)).alias("_readings")))
    return per_station.groupBy("alias", "stasiun_enc").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("_fallback")).alias("fallback_stations"),
        F.sum("_readings").cast("bigint").alias("readings"))
