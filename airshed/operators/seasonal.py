"""Forecasts of a station's coming week from its own daily rhythm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from airshed.functions.parse import hour_key
from airshed.operators.forecast import rule_value
from airshed.session import checkpoint_root

WEEK_HOURS = 168
CITY_WEIGHT = 10     # the city's rhythm counts as much as this many measured hours of the station


def _hour_of_day(hour: str) -> Column:
    return F.hour(hour).alias("hour_of_day")


def daily_rhythm(hours: DataFrame, city_weight: float = CITY_WEIGHT) -> DataFrame:
    """Per station and hour of day, the AQI to expect: station, hour_of_day, expected.

    ``hours`` has station, hour and aqi, the hour's mean.  Expected is the station's mean
    over all its hours plus its usual deviation at that time of day.  The deviation is
    drawn towards that of the whole city, the more the fewer hours the station has
    measured, so a new station follows the city's rhythm around its own level.
    """
    level = hours.groupBy("station").agg(F.avg("aqi").alias("level"))
    by_hour = hours.groupBy("station", _hour_of_day("hour")).agg(F.sum("aqi").alias("total"), F.count("aqi").alias("n"))
    apart = by_hour.join(level, "station").withColumn("deviation", F.col("total") - F.col("n") * F.col("level"))
    city = apart.groupBy("hour_of_day").agg((F.sum("deviation") / F.sum("n")).alias("city"))
    every_hour = level.withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    zero = F.lit(0.0)
    drawn = ((F.coalesce("deviation", zero) + city_weight * F.coalesce("city", zero))
             / (F.coalesce("n", F.lit(0)) + city_weight))
    return (every_hour.join(apart.select("station", "hour_of_day", "deviation", "n"), ["station", "hour_of_day"], "left")
            .join(city, "hour_of_day", "left")
            .select("station", "hour_of_day", F.greatest(zero, F.col("level") + drawn).alias("expected")))


def seasonal_forecast(clean_aqi: DataFrame, clean_traffic: DataFrame, forecast_from) -> DataFrame:
    """Per station and hour of the week from ``forecast_from``, its forecast, the rule forecast and what came.

    Takes the cleaned feeds with readable times.  Both forecasts know only readings before
    ``forecast_from``, a whole UTC hour.  The readings are summed per station and hour
    once, and everything else is computed from those sums.
    """
    checkpoint_root(clean_aqi.sparkSession)
    start = F.lit(forecast_from).cast("timestamp")
    until = F.timestamp_seconds(F.unix_seconds(start) + WEEK_HOURS * 3600)
    sums = [f(c).alias(f"{name}_{c}") for c in ("aqi", "humidity", "wind") for name, f in (("sum", F.sum), ("n", F.count))]
    hours = (clean_aqi.where(F.col("timestamp") < until).groupBy("station", F.date_trunc("hour", "timestamp").alias("hour"))
             .agg(*sums).withColumn("aqi", F.col("sum_aqi") / F.col("n_aqi")).checkpoint())
    known, coming = hours.where(F.col("hour") < start), hours.where(F.col("hour") >= start)
    congestion = clean_traffic.where(F.col("timestamp") < start).agg(F.coalesce(F.avg("congestion_pct"), F.lit(0.0))).scalar()
    means = [F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(c) for c in ("aqi", "humidity", "wind")]
    rule = (known.groupBy("station").agg(*means).withColumn("congestion", congestion)
            .select("station", rule_value(F.col("aqi"), F.col("humidity"), F.col("wind"), F.col("congestion")).alias("rule_aqi")))
    step = F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))
    week = (rule.withColumn("step", step).withColumn("hour", F.timestamp_seconds(F.unix_seconds(start) + F.col("step") * 3600))
            .withColumn("hour_of_day", _hour_of_day("hour")))
    return (week.join(daily_rhythm(known), ["station", "hour_of_day"])
            .join(coming.select("station", "hour", F.col("aqi").alias("observed_aqi")), ["station", "hour"], "left")
            .select("station", hour_key(F.col("hour")).alias("hour_bucket"), F.col("expected").alias("predicted_aqi"),
                    "rule_aqi", "observed_aqi"))
