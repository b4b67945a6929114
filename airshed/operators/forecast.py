"""Rule-based next-hour AQI forecast per station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from airshed.functions.bands import forecast_category

# Regime thresholds and coefficients of the rule forecast.
STAGNANT_HUMIDITY = 70      # above this humidity (%) ...
STAGNANT_WIND = 2           # ... and below this wind (m/s) the air is stagnant
WINDY_WIND = 5              # above this wind (m/s) pollution disperses
STAGNANT_GROWTH = 1.1
STAGNANT_TRAFFIC = 0.1
WINDY_DECAY = 0.9
NEUTRAL_TRAFFIC = 0.05

FORECAST_COLUMNS = ["station", "current_avg_aqi", "avg_humidity", "avg_wind", "lat", "lon",
                    "predicted_aqi_next_hour", "prediction_category"]


def rule_value(a: Column, h: Column, w: Column, c: Column) -> Column:
    """First matching regime; a null humidity or wind falls to the neutral rule."""
    value = (F.when((h > STAGNANT_HUMIDITY) & (w < STAGNANT_WIND),
                    a * STAGNANT_GROWTH + c * STAGNANT_TRAFFIC)
             .when(w > WINDY_WIND, a * WINDY_DECAY)
             .otherwise(a + c * NEUTRAL_TRAFFIC))
    return value.cast("int")


def rule_forecast(inputs: DataFrame, congestion: DataFrame | Column) -> DataFrame:
    """Apply the rule to ``forecast_inputs`` rows.

    ``congestion`` is the one-row ``city_congestion`` table or a column.  A
    one-row table enters the plan as a scalar subquery, so no value passes
    through the driver and no join is needed.
    """
    c = congestion.scalar() if isinstance(congestion, DataFrame) else congestion
    predicted = rule_value(F.col("current_avg_aqi"), F.col("avg_humidity"), F.col("avg_wind"),
                           F.col("_city_congestion"))
    return (inputs.withColumn("_city_congestion", c)
            .withColumn("predicted_aqi_next_hour", predicted)
            .withColumn("prediction_category", forecast_category(F.col("predicted_aqi_next_hour")))
            .select(*FORECAST_COLUMNS))


def forecast_backtest(clean_aqi: DataFrame, clean_traffic: DataFrame) -> DataFrame:
    """Per station, how forecasts from readings before each hour matched that hour's mean AQI.

    Readings are first summed per hour.  Running sums over earlier hours then give
    each hour's forecast inputs, so no reading meets another one.  The city's
    congestion is one running sum over hours; its window holds a row per hour of
    the calendar, however many readings there are.
    """
    hour = F.date_trunc("hour", F.col("timestamp")).alias("_hour")
    sums = [f(c).alias(f"_{name}_{c}") for c in ("aqi", "humidity", "wind")
            for name, f in (("sum", F.sum), ("n", F.count))]
    hours = clean_aqi.where(F.col("timestamp").isNotNull()).groupBy("station", hour).agg(*sums)
    traffic = (clean_traffic.where(F.col("timestamp").isNotNull()).groupBy(hour)
               .agg(F.sum("congestion_pct").alias("_sum"), F.count("congestion_pct").alias("_n")))
    calendar = (hours.select("_hour", F.lit(0.0).alias("_sum"), F.lit(0).alias("_n")).distinct()
                .unionByName(traffic).groupBy("_hour").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    city = calendar.select("_hour", F.coalesce(F.try_divide(F.sum("_sum").over(earlier), F.sum("_n").over(earlier)),
                                               F.lit(0.0)).alias("_congestion"))
    before = Window.partitionBy("station").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    means = {c: F.try_divide(F.sum(f"_sum_{c}").over(before), F.sum(f"_n_{c}").over(before))
             for c in ("aqi", "humidity", "wind")}
    scored = (hours.select("station", "_hour", (F.col("_sum_aqi") / F.col("_n_aqi")).alias("_observed"),
                           *[m.alias(f"_{c}") for c, m in means.items()])
              .where(F.col("_aqi").isNotNull()).join(city, "_hour"))
    error = rule_value(F.col("_aqi"), F.col("_humidity"), F.col("_wind"), F.col("_congestion")) - F.col("_observed")
    return scored.groupBy("station").agg(F.count(F.lit(1)).alias("hours"), F.avg(F.abs(error)).alias("mae"),
                                         F.avg(error).alias("bias"))
