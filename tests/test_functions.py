"""Golden cases for the shared column functions: band edges, parsing and rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.functions import bands, parse, rounding, text


def _eval(spark, values, dtype, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_aqi_category_edges_belong_to_lower_band(spark):
    values = [50, 51, 100, 101, 150, 151, 200, 201, 300, 301, None]
    assert _eval(spark, values, "int", bands.aqi_category) == [
        "Good", "Moderate", "Moderate", "Unhealthy for Sensitive Groups",
        "Unhealthy for Sensitive Groups", "Unhealthy", "Unhealthy", "Very Unhealthy",
        "Very Unhealthy", "Hazardous", None]


def test_forecast_and_display_scales_stop_at_very_unhealthy(spark):
    values = [150, 151, 200, 201, 301, 999]
    assert _eval(spark, values, "int", bands.forecast_category) == [
        "Unhealthy for Sensitive Groups", "Unhealthy", "Unhealthy", "Very Unhealthy",
        "Very Unhealthy", "Very Unhealthy"]
    assert _eval(spark, values, "int", bands.display_band) == [
        "Sensitive", "Unhealthy", "Unhealthy", "Very Unhealthy", "Very Unhealthy",
        "Very Unhealthy"]


def test_traffic_status_and_uv_labels(spark):
    assert _eval(spark, [29.9, 30.0, 60.0, None], "double", bands.traffic_status) == [
        "Light", "Moderate", "Heavy", "Light"]
    assert _eval(spark, [2.0, 2.01, 7.0, 10.0, 10.01, None], "double", bands.uv_label) == [
        "Low", "Moderate", "High", "Very High", "Extreme", None]


@pytest.mark.parametrize("raw,expected", [
    ("57", 57), ("57.9", 57), (" 88", 88), ("-3.7", -3), ("+12", 12), (".5", 0), ("5.", 5),
    ("-", None), ("", None), ("1e2", None), ("n/a", None), (None, None),
    ("99999999999999999999", None)])
def test_parse_aqi(spark, raw, expected):
    assert _eval(spark, [raw], "string", parse.parse_aqi) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("2026-03-05T07:12:09.123456", dt.datetime(2026, 3, 5, 7, 12, 9, 123456)),
    ("2026-03-05T07:12:09", dt.datetime(2026, 3, 5, 7, 12, 9)),
    ("2026-03-05 07:12:09", dt.datetime(2026, 3, 5, 7, 12, 9)),
    ("2026-02-30T10:00:00", None), ("2026-04-05 25:61:00", None), ("junk", None), ("", None),
    ("NaN", None), ("2026", None), (None, None)])
def test_parse_iso_utc(spark, raw, expected):
    assert _eval(spark, [raw], "string", parse.parse_iso_utc) == [expected]


def test_rounding_rules(spark):
    assert _eval(spark, [2.5, -2.5, 50.4, 0.0, None], "double", rounding.whole) == [
        3, -2, 50, 0, None]
    assert _eval(spark, [6.25, 6.35, 2.675], "double", lambda c: rounding.half_even(c, 1)) == [
        6.2, 6.4, 2.7]
    assert _eval(spark, [0.25, -0.25, 12.25], "double", lambda c: rounding.half_up(c, 1)) == [
        0.3, -0.3, 12.3]


def test_short_name_removes_first_prefix_only(spark):
    values = ["meridia-north", "x-meridia-meridia-y", "harbor-ring", "Meridia-North", None]
    assert _eval(spark, values, "string", text.short_name) == [
        "north", "x-meridia-y", "harbor-ring", "Meridia-North", None]


def test_aqi_integer_part_is_never_rounded_up(spark):
    from airshed.functions.parse import parse_aqi
    from pyspark.sql import functions as F
    texts = ["57.9999999999", "-0.5", ".7", "+12.", "99999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_aqi(F.col("t")).alias("a"))
    assert [r.a for r in rows.collect()] == [57, 0, 0, 12, None]
