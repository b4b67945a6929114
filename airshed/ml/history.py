"""Growing the training history with the days of live stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from airshed.ml.features import POLLUTANTS
from airshed.operators.profiles import local_time


def live_days(clean_aqi_with_pollutants: DataFrame) -> DataFrame:
    """Per station and local day, the greatest value of each pollutant and of the AQI, shaped like the history."""
    return (clean_aqi_with_pollutants.groupBy("station", F.to_date(local_time(F.col("timestamp"))).alias("day"))
            .agg(*[F.max(p).alias(p) for p in POLLUTANTS], F.max("aqi").cast("double").alias("max_index")))


def named_days(days: DataFrame, aliases: DataFrame, sites: DataFrame) -> DataFrame:
    """Add to each station day the training name that the station had on that day.

    It is that of the station's newest entry in ``aliases`` by then.  Only days before
    the first entry take the alias in ``sites``.  Days without a name are left out.
    """
    entries = aliases.groupBy("site", "valid_from").agg(F.max("alias").alias("dated_name"))
    next_entry = F.lead("valid_from").over(Window.partitionBy("site").orderBy("valid_from"))
    entries = entries.withColumn("valid_until", next_entry)
    holds = ((F.col("station") == F.col("site")) & (F.col("day") >= F.col("valid_from"))
             & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until"))))
    configured = sites.where(F.col("kind") == "station").groupBy(F.col("site").alias("station")).agg(F.max("alias").alias("site_name"))
    name = F.when(F.col("valid_from").isNotNull(), F.col("dated_name")).otherwise(F.col("site_name"))
    return (days.join(entries, holds, "left").join(configured, "station", "left")
            .withColumn("station_name", name).where(F.col("station_name").isNotNull())
            .select("day", "station_name", "station", *POLLUTANTS, "max_index"))


def extended_history(history: DataFrame, live: DataFrame) -> DataFrame:
    """The history as it is, with a null station, followed by the named days of live stations."""
    return history.select("day", "station_name", F.lit(None).cast("string").alias("station"), *POLLUTANTS,
                          "max_index").unionByName(live)
