"""Sources and sinks: optional tables, landed folders and processed-table round trips."""

import os

import pytest
from pyspark.errors import AnalysisException

from airshed.sources import raw, schemas
from airshed.sources.tables import read_optional, read_table


def test_missing_optional_table_reads_empty_and_typed(spark, scratch_dir):
    df, exists = read_optional(spark, scratch_dir, "uv_readings")
    assert not exists and df.count() == 0
    assert df.schema == schemas.UV_READINGS


def test_other_read_errors_propagate(spark, scratch_dir):
    # A made-up file that is not Parquet, standing where a table should be.
    bad = os.path.join(scratch_dir, "uv_readings.parquet")
    with open(bad, "w") as handle:
        handle.write("not parquet")
    with pytest.raises(Exception):
        df, _ = read_optional(spark, scratch_dir, "uv_readings")
        df.count()


def test_landed_round_trip_keeps_rows_and_zero_padding(spark, sf0001, scratch_dir):
    df = read_table(spark, sf0001, "weather_readings")
    raw.land_raw(df, raw.feed_path(scratch_dir, "weather"))
    months = sorted(os.listdir(f"{scratch_dir}/feed=weather/year=2026"))
    assert months and all(len(m.split("=")[1]) == 2 for m in months if m.startswith("month="))
    back = raw.read_raw(spark, scratch_dir, "weather")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_read_raw_optional_feed(spark, scratch_dir):
    df = raw.read_raw(spark, scratch_dir, "uv", optional=True)
    assert df.count() == 0
    with pytest.raises(AnalysisException):
        raw.read_raw(spark, scratch_dir, "aqi")
