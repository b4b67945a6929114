"""Dashboard views and prediction-history reports."""

import datetime as dt
import decimal

import pytest

from airshed.operators import views
from airshed.plans import serving
from airshed.plans import sql as oracle
from tests.helpers import assert_matches_sql, norm

QUERIES = {
    "station_view": serving.station_view,
    "weather_view": serving.weather_view,
    "traffic_view": serving.traffic_view,
    "uv_view": serving.uv_view,
    "trend_view": serving.trend_view,
    "latest_prediction_run": serving.latest_prediction_run,
    "prediction_delta": serving.prediction_delta,
    "map_points": serving.map_points,
    "ml_report": serving.ml_report,
    "model_metadata_record": serving.model_metadata_record,
    "prediction_accuracy": serving.prediction_accuracy,
    "dashboard_snapshot": serving.dashboard_snapshot,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, root), oracle.load(name), root)


def test_station_view_bands_before_rounding(spark):
    df = spark.createDataFrame([("meridia-north", 50.4, 0.0, None, 3),
                                ("x-meridia-meridia-y", 150.5, 12.25, 27.95, 1)],
                               "station string, avg_aqi double, avg_pm25 double, avg_temp double,"
                               " total_records bigint")
    out = {r.station: r for r in views.station_view(df).collect()}
    north = out["meridia-north"]
    assert (north.short_name, north.aqi_whole, north.band, north.pm25, north.temp) == (
        "north", 50, "Moderate", 0.0, None)
    other = out["x-meridia-meridia-y"]
    assert (other.short_name, other.aqi_whole, other.band, other.pm25) == (
        "x-meridia-y", 151, "Unhealthy", 12.3)


def test_trend_view_bands_after_rounding(spark):
    df = spark.createDataFrame([("2024-01-01 17:00", 50.4, 60, 40)],
                               "hour_bucket string, avg_aqi double, max_aqi int, min_aqi int")
    row = views.trend_view(df).first()
    assert (row.local_hour, row.avg_whole, row.band) == ("2024-01-02 00:00", 50, "Good")


def test_prediction_delta_rounds_exact_decimal(spark):
    df = spark.createDataFrame([("meridia-east", 100.0, 100.04), ("meridia-west", 10.0, 10.05),
                                ("meridia-south", 20.0, 19.95)],
                               "station string, current_aqi double, ml_predicted_aqi double")
    out = {r.station: r for r in views.prediction_delta(df).collect()}
    assert (out["meridia-east"].delta, out["meridia-east"].direction) == (decimal.Decimal("0.0"), "down")
    assert (out["meridia-west"].delta, out["meridia-west"].direction) == (decimal.Decimal("0.1"), "up")
    assert out["meridia-south"].delta == decimal.Decimal("-0.1")
    assert out["meridia-east"].short_name == "EAST"


def test_map_points_drop_zero_and_null_coordinates(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, 10.0, 20.0), ("b", 0.0, 2.0, 10.0, 20.0),
                                ("c", None, 2.0, 10.0, 20.0), ("d", 1.0, 0.0, 10.0, 20.0)],
                               "station string, lat double, lon double, current_aqi double,"
                               " ml_predicted_aqi double")
    assert [r.station for r in views.map_points(df).collect()] == ["a"]


def test_snapshot_bundles_summaries(spark, sf001):
    from airshed.plans import batch
    snap = serving.dashboard_snapshot(spark, sf001, "2026-06-01 00:00:00").collect()
    assert len(snap) == 1
    row = snap[0]
    assert row.generated_at == dt.datetime(2026, 6, 1)
    summary = batch.station_summary(spark, sf001).collect()
    assert sorted(norm(tuple(r)) for r in summary) == [norm(tuple(r)) for r in row.summary]
    stations = [r.station for r in row.summary]
    assert stations == sorted(stations)
    weather = [r.station for r in row.weather]
    assert weather[0] is None
    assert row.uv.total_records == batch.uv_summary(spark, sf001).first().total_records


def test_snapshot_of_empty_feeds(spark):
    from airshed.operators import summaries
    aqi = spark.createDataFrame([], "station string, aqi int, pm25 float, temp float,"
                                " humidity float")
    traffic = spark.createDataFrame([], "point string, congestion_pct float, current_speed float,"
                                    " free_flow_speed float")
    uv = spark.createDataFrame([], "uv float, uv_max float, ozone float")
    weather = spark.createDataFrame([], "station string, timestamp string, temp float,"
                                    " feels_like float, humidity float, wind_speed float,"
                                    " clouds float, rain_1h float, weather_desc string")
    row = views.snapshot(summaries.station_summary(aqi), summaries.traffic_summary(traffic),
                         summaries.weather_summary(weather), summaries.uv_summary(uv),
                         "2026-01-01 00:00:00").first()
    assert row.summary == [] and row.traffic == [] and row.weather == [] and row.uv is None


def test_ml_report_is_empty_when_either_input_is(spark, sf0001):
    from airshed.operators import runs
    from airshed.sources.tables import read_table
    history = read_table(spark, sf0001, "prediction_log")
    metadata = read_table(spark, sf0001, "model_metadata")
    assert runs.ml_report(history, metadata.limit(0)).count() == 0
    assert runs.ml_report(history.limit(0), metadata).count() == 0
    assert runs.ml_report(history, metadata).count() == runs.latest_run(history).count()


def test_prediction_accuracy_window_edges(spark):
    from airshed.operators import runs
    # Made-up runs and readings for the test.  Each run's window is
    # [run time, run time + 1 hour); the repeated prediction row counts once.
    history = spark.createDataFrame(
        [("20260301_103000", "s1", 50.0), ("20260301_103000", "s1", 50.0),
         ("20260301_110000", "s2", 80.0), ("20260301_150000", "s1", 10.0)],
        "run_id string, station string, ml_predicted_aqi double")
    ts = dt.datetime
    readings = spark.createDataFrame(
        [("s1", ts(2026, 3, 1, 10, 30, 0), 40), ("s1", ts(2026, 3, 1, 11, 29, 59, 999999), 60),
         ("s1", ts(2026, 3, 1, 11, 30, 0), 1000), ("s1", ts(2026, 3, 1, 10, 29, 59), 1000),
         ("s2", ts(2026, 3, 1, 11, 0, 0), 70), ("s2", ts(2026, 3, 1, 11, 59, 59), 90),
         ("s2", ts(2026, 3, 1, 12, 0, 0), 1000)],
        "station string, timestamp timestamp, aqi int")
    out = {r.station: r for r in runs.prediction_accuracy(history, readings).collect()}
    assert (out["s1"].runs, out["s1"].mae, out["s1"].bias) == (1, 0.0, 0.0)
    assert (out["s2"].runs, out["s2"].mae, out["s2"].bias) == (1, 0.0, 0.0)
