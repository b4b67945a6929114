"""Streaming jobs on small landed folders the tests build: a stop and restart
between landings, late rows and repeats, compared with the batch result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airshed.operators import clean, forecast, summaries
from airshed.sources import raw, schemas
from airshed.streaming import ingest
from airshed.streaming import summaries as streams
from airshed.streaming.incremental import merge_hours, read_series, write_series
from tests.helpers import same_rows


def _aqi_rows():
    """Made-up AQI readings for the test, with a late row, a repeat and junk values."""
    t = dt.datetime(2026, 3, 1, 10, 0)
    rows = []
    for i in range(40):
        station = ["meridia-north", "meridia-south", "Meridia-North", None][i % 4]
        ts = (t + dt.timedelta(minutes=17 * i)).isoformat()
        landed = t + dt.timedelta(minutes=17 * i + 2)
        rows.append((station, ts, str(40 + (i * 7) % 130), float(i % 9), None, 1.0, 2.0, 3.0,
                     4.0, 25.0 + i % 5, 60.0 + i % 30, float(i % 7), -7.3, 110.2, landed))
    # A reading that lands three days late, an exact repeat, and junk values.
    rows.append(("meridia-north", "2026-03-01T10:05:00", "300", 9.0, None, None, None, None,
                 None, 30.0, 90.0, 0.5, -7.4, 110.3, t + dt.timedelta(days=3)))
    rows.append(rows[0])
    rows.append(("meridia-south", "junk", "70", None, None, None, None, None, None, None, None,
                 None, None, None, t))
    rows.append(("meridia-south", "2026-03-01T11:00:00", "-", None, None, None, None, None,
                 None, None, None, None, None, None, t))
    return rows


def _land_in_rounds(spark, rows, schema, folder, cut):
    df = spark.createDataFrame(rows, schema)
    first = df.where(F.col("landed_at") < F.lit(cut))
    second = df.where(F.col("landed_at") >= F.lit(cut))
    return df, [(first, folder), (second, folder)]


def _run_rounds(spark, rounds, feed, job, out, ck):
    for part, folder in rounds:
        raw.land_raw(part, folder, time_col="landed_at", fmt="parquet", granularity="day")
        job(streams.readings_stream(spark, folder, feed, fmt="parquet", max_files_per_trigger=1),
            out, ck)


def test_station_summary_stream_equals_batch(spark, scratch_dir):
    df, rounds = _land_in_rounds(spark, _aqi_rows(), schemas.AQI_READINGS,
                                 f"{scratch_dir}/landed", dt.datetime(2026, 3, 1, 16))
    _run_rounds(spark, rounds, "aqi", streams.stream_station_summary, f"{scratch_dir}/out",
                f"{scratch_dir}/ck")
    got = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect()]
    want = [tuple(r) for r in summaries.station_summary(clean.clean_aqi(df)).collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg
    # A restart with nothing new changes nothing.
    _run_rounds(spark, [], "aqi", streams.stream_station_summary, f"{scratch_dir}/out",
                f"{scratch_dir}/ck")
    again = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect()]
    assert same_rows(again, want)[0]


def test_hourly_stream_revises_late_hours(spark, scratch_dir):
    df, rounds = _land_in_rounds(spark, _aqi_rows(), schemas.AQI_READINGS,
                                 f"{scratch_dir}/landed", dt.datetime(2026, 3, 1, 16))
    _run_rounds(spark, rounds, "aqi", streams.stream_hourly, f"{scratch_dir}/series",
                f"{scratch_dir}/ck")
    got = [tuple(r) for r in read_series(spark, f"{scratch_dir}/series").collect()]
    want = [tuple(r) for r in summaries.hourly_timeseries(clean.clean_aqi(df)).collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg
    ten = [r for r in got if r[0] == "2026-03-01 10:00"][0]
    assert ten[2] == 300  # the late reading revised its own hour


def test_weather_stream_takes_latest_by_event_time(spark, scratch_dir):
    t = dt.datetime(2026, 3, 1, 12)
    rows = [("meridia-east", "2026-03-01T11:00:00", 1.0, 2.0, 30.0, 31.0, 70.0, 1000.0, 2.0, 0.0,
             0.0, 50.0, 0.0, 0.0, "Rain", "rain", t),
            ("meridia-east", "2026-03-01T10:00:00", 1.0, 2.0, 29.0, 30.0, 75.0, 1000.0, 2.0, 0.0,
             0.0, 40.0, 0.0, 0.0, "Haze", "haze", t + dt.timedelta(hours=5))]
    df, rounds = _land_in_rounds(spark, rows, schemas.WEATHER_READINGS, f"{scratch_dir}/landed",
                                 t + dt.timedelta(hours=1))
    _run_rounds(spark, rounds, "weather", streams.stream_weather_summary, f"{scratch_dir}/out",
                f"{scratch_dir}/ck")
    assert spark.read.parquet(f"{scratch_dir}/out").first().weather_desc == "rain"


def test_rule_forecast_stream_uses_all_traffic(spark, scratch_dir):
    aqi, aqi_rounds = _land_in_rounds(spark, _aqi_rows(), schemas.AQI_READINGS,
                                      f"{scratch_dir}/aqi", dt.datetime(2026, 3, 1, 16))
    t = dt.datetime(2026, 3, 1, 9)
    traffic_rows = [("sudirman", "2026-03-01T09:00:00", 1.0, 2.0, 15.0, 50.0, 1, 1, 70.0, 1.0, t),
                    ("thamrin", "2026-03-01T09:00:00", 1.0, 2.0, 35.0, 50.0, 1, 1, 30.0, 1.0,
                     t + dt.timedelta(hours=10)),
                    (None, "2026-03-01T09:00:00", 1.0, 2.0, 0.0, 50.0, 1, 1, 100.0, 1.0, t)]
    traffic, traffic_rounds = _land_in_rounds(spark, traffic_rows, schemas.TRAFFIC_READINGS,
                                              f"{scratch_dir}/traffic", dt.datetime(2026, 3, 1, 16))
    for (a, af), (b, bf) in zip(aqi_rounds, traffic_rounds):
        raw.land_raw(a, af, time_col="landed_at", fmt="parquet", granularity="day")
        raw.land_raw(b, bf, time_col="landed_at", fmt="parquet", granularity="day")
        streams.stream_rule_forecast(
            streams.readings_stream(spark, af, "aqi", fmt="parquet", max_files_per_trigger=1),
            streams.readings_stream(spark, bf, "traffic", fmt="parquet", max_files_per_trigger=1),
            f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect()]
    ca, ct = clean.clean_aqi(aqi), clean.clean_traffic(traffic)
    want = [tuple(r) for r in forecast.rule_forecast(summaries.forecast_inputs(ca),
                                                     summaries.city_congestion(ct)).collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_ingest_lands_each_message_once_across_restarts(spark, scratch_dir):
    t = dt.datetime(2026, 3, 1, 7, 59, 59)
    rows = []
    # Made-up messages for the test; some values are deliberately not JSON objects.
    values = [b'{"station": "meridia-north", "aqi": 50}', b'{"temp": 1}', b"not json",
              b"[1, 2]", b"\xff\xfe", b'{"uv": 0}', b'{"point": "harbor-ring"}']
    topics = ["env-aqi-raw", "env-weather-raw", "env-aqi-raw", "env-aqi-raw", "env-traffic-raw",
              "env-uv-raw", "env-traffic-raw"]
    for i, (topic, value) in enumerate(zip(topics * 3, values * 3)):
        rows.append((topic, 0, i, t + dt.timedelta(seconds=i), None, value))
    df = spark.createDataFrame(rows, schemas.FEED_MESSAGES)
    staged, landed, ck = f"{scratch_dir}/m", f"{scratch_dir}/raw", f"{scratch_dir}/ck"
    for part in (df.where("offset < 10"), df.where("offset >= 10")):
        part.coalesce(1).write.mode("append").parquet(staged)
        ingest.ingest_feed_messages(spark.readStream.schema(schemas.FEED_MESSAGES).parquet(staged),
                                    landed, ck)
    # A restart with no new messages lands nothing more.
    ingest.ingest_feed_messages(spark.readStream.schema(schemas.FEED_MESSAGES).parquet(staged),
                                landed, ck)
    counts = {(r.feed, r.hour): r.records for r in ingest.landed_counts(spark, landed).collect()}
    assert counts == {("aqi", "07"): 1, ("aqi", "08"): 2, ("weather", "08"): 3,
                      ("uv", "08"): 3, ("traffic", "08"): 3}
    assert os.path.isdir(f"{landed}/feed=aqi/year=2026/month=03/day=01/hour=07")


def test_merge_replaces_only_touched_hours(spark, scratch_dir):
    cols = "hour_bucket string, avg_aqi double, max_aqi int, min_aqi int, avg_pm25 double," \
           " total_records bigint"
    base = spark.createDataFrame([("2026-03-01 10:00", 1.0, 1, 1, 1.0, 1),
                                  ("2026-03-01 11:00", 2.0, 2, 2, 2.0, 2),
                                  ("2026-03-02 00:00", 3.0, 3, 3, 3.0, 3)], cols)
    path = f"{scratch_dir}/series"
    write_series(base, path)
    merge_hours(spark.createDataFrame([("2026-03-01 11:00", 9.0, 9, 9, 9.0, 9),
                                       ("2026-03-01 12:00", 5.0, 5, 5, 5.0, 5)], cols), path)
    got = {r.hour_bucket: r.total_records for r in read_series(spark, path).collect()}
    assert got == {"2026-03-01 10:00": 1, "2026-03-01 11:00": 9, "2026-03-01 12:00": 5,
                   "2026-03-02 00:00": 3}


def test_processed_tables_read_back(spark, sf0001, scratch_dir):
    from airshed.plans import refresh
    from airshed.sources.sinks import read_processed
    out = f"{scratch_dir}/processed"
    refresh.refresh(spark, sf0001, out)
    for name in refresh.TABLE_ORDER:
        assert read_processed(spark, out, name).count() >= 1
    assert read_processed(spark, f"{scratch_dir}/none", "timeseries").count() == 0


def test_messages_reach_the_processed_tables(spark, scratch_dir):
    """Messages, made up for the test, pass through landing and refresh; a line break splits none."""
    from airshed.plans.refresh import refresh
    from airshed.session import pin_utc
    from airshed.sources import messages, raw
    from airshed.streaming import ingest
    pin_utc(spark)
    values = [b'{"station":"s","timestamp":"2026-04-01T12:10:00",\n"aqi":50,"humidity":40,"wind":3}',
              b'{"station":"s","timestamp":"2026-04-01T12:20:00","aqi":100.0,"humidity":40,"wind":3}',
              b'{"station":"s","timestamp":"2026-04-01T12:30:00","aqi":900} trailing',
              b'{"station":"\xff","timestamp":"2026-04-01T12:40:00","aqi":900}', b"[1]"]
    rows = spark.createDataFrame([("env-aqi-raw", bytearray(v)) for v in values], "topic string, value binary")
    sent = rows.selectExpr("topic", "cast(null as binary) as key", "cast(value as string) as value_text")
    messages.publish(sent.where("is_valid_utf8(value_text)"), f"{scratch_dir}/topics")
    broken = rows.where("not is_valid_utf8(cast(value as string))").selectExpr(
        "topic", "0 as partition", "9L as offset", "current_timestamp() as timestamp", "cast(null as binary) as key", "value")
    broken.write.mode("append").parquet(f"{scratch_dir}/topics")
    for _ in range(2):
        stream = messages.read_feed_stream(spark, f"{scratch_dir}/topics")
        ingest.ingest_feed_messages(stream, f"{scratch_dir}/landed", f"{scratch_dir}/ck")
    assert raw.read_raw(spark, f"{scratch_dir}/landed", "aqi").count() == 2
    refresh(spark, f"{scratch_dir}/landed", f"{scratch_dir}/out", layout="landed")
    summary = spark.read.parquet(f"{scratch_dir}/out/station_summary").collect()
    assert [(r.station, r.avg_aqi, r.total_records) for r in summary] == [("s", 75.0, 2)]
