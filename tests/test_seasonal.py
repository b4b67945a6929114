"""The week's forecast from each station's daily rhythm."""

from pyspark.sql import functions as F

from airshed.functions.parse import parse_iso_utc
from airshed.operators import seasonal
from airshed.plans import batch

START = "2026-05-24 00:00:00"


def _feeds(spark, root):
    traffic = batch.clean_traffic_readings(spark, root)
    return batch.clean_aqi_readings(spark, root), traffic.withColumn("timestamp", parse_iso_utc(F.col("timestamp")))


def test_every_hour_is_forecast_and_beats_the_rule(spark, sf001):
    rows = batch.seasonal_forecast(spark, sf001).collect()
    known = _feeds(spark, sf001)[0].where(F.col("timestamp") < START).select("station").distinct().count()
    assert len({(r.station, r.hour_bucket) for r in rows}) == len(rows) == known * 168
    assert all(r.predicted_aqi >= 0 and r.rule_aqi is not None for r in rows)
    observed = [r for r in rows if r.observed_aqi is not None]
    series = {(r.station, r.hour_bucket): r.avg_aqi for r in batch.station_hourly_series(spark, sf001).collect()}
    assert len(observed) > 100 and all(series[r.station, r.hour_bucket] == r.observed_aqi for r in observed)
    own, rule = (sum(abs(r[c] - r.observed_aqi) for r in observed) for c in ("predicted_aqi", "rule_aqi"))
    assert own < rule


def test_rule_equals_the_rule_forecast_of_earlier_readings(spark, sf0001):
    from airshed.operators import forecast, summaries
    aqi, traffic = (df.where(F.col("timestamp") < START) for df in _feeds(spark, sf0001))
    rule = forecast.rule_forecast(summaries.forecast_inputs(aqi), summaries.city_congestion(traffic))
    expected = {r.station: r.predicted_aqi_next_hour for r in rule.collect()}
    assert {r.station: r.rule_aqi for r in batch.seasonal_forecast(spark, sf0001).collect()} == expected


def test_later_readings_change_no_forecast(spark, sf0001):
    aqi, traffic = _feeds(spark, sf0001)
    columns = ["station", "hour_bucket", "predicted_aqi", "rule_aqi"]
    full = seasonal.seasonal_forecast(aqi, traffic, START).select(*columns)
    early = seasonal.seasonal_forecast(aqi.where(F.col("timestamp") < START), traffic.where(F.col("timestamp") < START), START)
    rounded = F.round("predicted_aqi", 6).alias("predicted_aqi")
    assert full.count() > 0
    assert full.withColumn("predicted_aqi", rounded).exceptAll(early.select(*columns).withColumn("predicted_aqi", rounded)).isEmpty()
    assert early.where("observed_aqi is not null").isEmpty()


def test_station_with_one_reading_follows_the_city(spark):
    # Made-up hours: the city is worse at 01:00 than at 00:00.
    rows = [("old", f"2026-03-{d:02d} {h:02d}:00:00", 50.0 + 40 * h) for d in range(1, 29) for h in (0, 1)] + [("new", "2026-03-01 00:00:00", 80.0)]
    hours = spark.createDataFrame(rows, "station string, hour string, aqi double").withColumn("hour", F.col("hour").cast("timestamp"))
    expected = {(r.station, r.hour_of_day): r.expected for r in seasonal.daily_rhythm(hours).collect()}
    assert len(expected) == 48
    assert expected["new", 1] > expected["new", 5] > expected["new", 0]
    assert expected["new", 5] == 80.0 and abs(expected["old", 1] - 90) < 1e-6
