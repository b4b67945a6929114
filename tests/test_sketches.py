"""Approximate quantiles and distinct counts, checked against exact brute force."""

import collections

from pyspark.sql import functions as F

from airshed.operators import profiles
from airshed.plans import batch


def _acceptable(values, v, q, tol_rows):
    n = len(values)
    target = q * n
    le = sum(1 for x in values if x <= v)
    ge = sum(1 for x in values if x >= v)
    return v in values and le >= target - tol_rows and ge >= n - target - tol_rows


def _grouped(clean, key):
    groups = collections.defaultdict(list)
    for row in clean.select(key, "aqi").collect():
        groups[row[0]].append(row[1])
    return groups


def test_station_quantiles_within_rank_tolerance(spark, sf001):
    clean = batch.clean_aqi_readings(spark, sf001)
    groups = _grouped(clean, "station")
    out = batch.station_aqi_quantiles(spark, sf001).collect()
    assert len(out) == len(groups)
    for row in out:
        values = groups[row.station]
        assert row.readings == len(values)
        tol = 0.01 * len(values)
        assert _acceptable(values, row.p50, 0.5, tol)
        assert _acceptable(values, row.p90, 0.9, tol)


def test_hourly_quantiles_within_rank_tolerance(spark, odd):
    clean = batch.clean_aqi_readings(spark, odd).withColumn(
        "hour", F.date_format(F.date_trunc("hour", "timestamp"), "yyyy-MM-dd HH:00"))
    groups = _grouped(clean, "hour")
    out = batch.hourly_aqi_quantiles(spark, odd).collect()
    assert len(out) == len(groups)
    for row in out:
        values = groups[row.hour_bucket]
        tol = 0.01 * len(values)
        assert row.readings == len(values)
        assert _acceptable(values, row.p50, 0.5, tol)
        assert _acceptable(values, row.p95, 0.95, tol)


def test_distinct_stations_close_to_exact(spark, sf001):
    clean = batch.clean_aqi_readings(spark, sf001)
    exact = {r.day: (r.n, r.rows) for r in clean.groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.count_distinct("station").alias("n"), F.count("*").alias("rows")).collect()}
    out = batch.distinct_stations_per_day(spark, sf001).collect()
    assert len(out) == len(exact)
    for row in out:
        n, rows = exact[row.day]
        assert row.readings == rows
        assert abs(row.stations - n) <= 0.05 * n


def test_skewed_station_quantiles(spark):
    # One station holds most rows; quantiles must still be exact-rank within tolerance.
    rows = [("hot", i % 500) for i in range(20000)] + [("cold", i) for i in range(11)]
    df = spark.createDataFrame(rows, "station string, aqi int")
    out = {r.station: r for r in profiles.station_quantiles(df).collect()}
    assert out["cold"].p50 == 5
    assert abs(out["hot"].p50 - 250) <= 5
