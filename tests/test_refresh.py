"""The refresh job: six tables written, optional feeds, failures and the landed layout."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from airshed.plans import batch, incremental, refresh
from airshed.sources import raw
from airshed.sources.schemas import FEED_TABLES
from airshed.sources.tables import read_table
from airshed.streaming.incremental import read_series, write_series
from airshed.operators import clean, summaries
from tests.helpers import same_rows


def _copy_feeds(src, dst, feeds):
    os.makedirs(dst, exist_ok=True)
    for table in feeds:
        shutil.copy(os.path.join(src, f"{table}.parquet"), os.path.join(dst, f"{table}.parquet"))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_refresh_writes_six_tables(spark, request, folder, scratch_dir):
    sf0001 = request.getfixturevalue(folder)
    out = f"{scratch_dir}/processed"
    counts = {r.table_name: r.rows for r in
              refresh.refresh_processed_tables(spark, sf0001, out).collect()}
    assert set(counts) == set(refresh.TABLE_ORDER)
    summary = spark.read.parquet(f"{out}/station_summary")
    want = [tuple(r) for r in batch.station_summary(spark, sf0001).collect()]
    assert same_rows([tuple(r) for r in summary.collect()], want)[0]
    assert [r.station for r in summary.collect()] == [w[0] for w in want]
    assert counts["timeseries"] == batch.hourly_timeseries(spark, sf0001).count()
    for table, direct in [("predictions", batch.rule_forecast), ("timeseries", batch.hourly_timeseries),
                          ("traffic_summary", batch.traffic_summary),
                          ("weather_summary", batch.weather_summary), ("uv_summary", batch.uv_summary)]:
        got = [tuple(r) for r in spark.read.parquet(f"{out}/{table}").collect()]
        ok, msg = same_rows(got, [tuple(r) for r in direct(spark, sf0001).collect()])
        assert ok, f"{table}: {msg}"


def test_missing_optional_feed_keeps_old_table(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/processed"
    refresh.refresh(spark, sf0001, out)
    before = spark.read.parquet(f"{out}/uv_summary").collect()
    partial = f"{scratch_dir}/feeds"
    _copy_feeds(sf0001, partial, ["aqi_readings", "traffic_readings", "weather_readings"])
    counts = refresh.refresh(spark, partial, out)
    assert "uv_summary" not in counts
    assert spark.read.parquet(f"{out}/uv_summary").collect() == before


def test_missing_aqi_feed_fails_and_writes_nothing(spark, sf0001, scratch_dir):
    partial = f"{scratch_dir}/feeds"
    _copy_feeds(sf0001, partial, ["traffic_readings", "uv_readings", "weather_readings"])
    out = f"{scratch_dir}/processed"
    with pytest.raises(Exception):
        refresh.refresh(spark, partial, out)
    assert not os.path.exists(out)


def test_refresh_reads_landed_folders(spark, sf0001, scratch_dir):
    landed = f"{scratch_dir}/landed"
    for feed, table in [("aqi", "aqi_readings"), ("traffic", "traffic_readings")]:
        raw.land_raw(read_table(spark, sf0001, table), raw.feed_path(landed, feed))
    assert os.path.isdir(f"{landed}/feed=aqi/year=2026/month=03")
    out = f"{scratch_dir}/processed"
    counts = refresh.refresh(spark, landed, out, layout="landed")
    assert set(counts) == {"station_summary", "predictions", "timeseries", "traffic_summary"}
    got = [tuple(r) for r in spark.read.parquet(f"{out}/predictions").collect()]
    want = [tuple(r) for r in batch.rule_forecast(spark, sf0001).collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_read_raw_prunes_hours(spark, sf0001, scratch_dir):
    landed = f"{scratch_dir}/landed"
    raw.land_raw(read_table(spark, sf0001, "aqi_readings"), raw.feed_path(landed, "aqi"))
    part = raw.read_raw(spark, landed, "aqi", start="2026-04-01 00:00:00",
                        end="2026-04-02 23:00:00")
    files = [r[0] for r in part.select(F.input_file_name()).distinct().collect()]
    assert files and all("month=04" in f and ("day=01" in f or "day=02" in f) for f in files)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    ts = F.col("timestamp")
    assert part.where(~ts.startswith("2026-04-01") & ~ts.startswith("2026-04-02")).count() == 0


def test_upsert_equals_full_series(spark, sf001, scratch_dir):
    cutoff = "2026-05-20 00:00:00"
    raw_aqi = read_table(spark, sf001, "aqi_readings")
    early = raw_aqi.where(F.col("landed_at") < F.lit(cutoff).cast("timestamp"))
    path = f"{scratch_dir}/series"
    write_series(summaries.hourly_timeseries(clean.clean_aqi(early), ordered=False), path)
    updates = incremental.upsert_hourly_timeseries(spark, sf001, cutoff, path)
    assert updates.count() > 0
    got = [tuple(r) for r in read_series(spark, path).collect()]
    want = [tuple(r) for r in batch.hourly_timeseries(spark, sf001).collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg
    exact = incremental.touched_hours_series(raw_aqi, cutoff)
    assert same_rows([tuple(r) for r in exact.collect()], [tuple(r) for r in updates.collect()])[0]


def test_scheduled_refresh_scores_the_fresh_summary(spark, sf0001, scratch_dir):
    from airshed.functions.bands import aqi_category
    out = refresh.scheduled_refresh(spark, sf0001, "2026-06-01 00:00:00", f"{scratch_dir}/p",
                                    history_path=f"{scratch_dir}/h", metadata_path=f"{scratch_dir}/m")
    rows = out.collect()
    rule = {r.station: r for r in batch.rule_forecast(spark, sf0001).collect()}
    assert sorted(r.station for r in rows) == sorted(rule)
    for r in rows:
        assert r.predicted_aqi_next_hour == rule[r.station].predicted_aqi_next_hour
        assert r.prediction_category == rule[r.station].prediction_category
    mismatched = out.where(F.col("ml_category") != aqi_category(F.col("ml_predicted_aqi")))
    assert mismatched.count() == 0
    assert spark.read.parquet(f"{scratch_dir}/h").count() == len(rows)


def test_failed_refresh_scores_nothing(spark, sf0001, scratch_dir):
    partial = f"{scratch_dir}/feeds"
    _copy_feeds(sf0001, partial, ["traffic_readings", "uv_readings", "weather_readings",
                                  "sites", "aqi_history"])
    with pytest.raises(Exception):
        refresh.scheduled_refresh(spark, partial, "2026-06-01 00:00:00", f"{scratch_dir}/p",
                                  history_path=f"{scratch_dir}/h",
                                  metadata_path=f"{scratch_dir}/m")
    assert not os.path.exists(f"{scratch_dir}/h") and not os.path.exists(f"{scratch_dir}/m")


def test_refresh_runs_when_data_arrives(spark, sf0001, scratch_dir):
    from airshed.streaming.refresh import refresh_on_arrival
    landed, out = f"{scratch_dir}/landed", f"{scratch_dir}/processed"
    aqi = read_table(spark, sf0001, "aqi_readings")
    first = aqi.where(F.col("landed_at") < F.lit("2026-04-15").cast("timestamp"))
    raw.land_raw(first, raw.feed_path(landed, "aqi"), granularity="day")
    kwargs = dict(trigger="available_now", history_path=f"{scratch_dir}/h",
                  metadata_path=f"{scratch_dir}/m", history_root=sf0001)
    refresh_on_arrival(spark, landed, out, f"{scratch_dir}/ck", **kwargs)
    n_first = spark.read.parquet(f"{out}/station_summary").agg(F.sum("total_records")).first()[0]
    assert n_first == clean.clean_aqi(first).count()
    raw.land_raw(aqi.where(F.col("landed_at") >= F.lit("2026-04-15").cast("timestamp")),
                 raw.feed_path(landed, "aqi"), granularity="day")
    import time
    time.sleep(1)  # a new run id needs a new second
    refresh_on_arrival(spark, landed, out, f"{scratch_dir}/ck", **kwargs)
    total = spark.read.parquet(f"{out}/station_summary").agg(F.sum("total_records")).first()[0]
    assert total == batch.clean_aqi_readings(spark, sf0001).count()
    runs = spark.read.parquet(f"{scratch_dir}/h").select("run_id").distinct().count()
    assert runs == 2


def test_landings_add_up_to_a_full_refresh(spark, odd, scratch_dir):
    """Three landings with late and repeated rows, the last batch retried, equal one recompute that reads all."""
    from airshed.streaming.refresh import refresh_on_arrival
    landed, out, ck = f"{scratch_dir}/landed", f"{scratch_dir}/processed", f"{scratch_dir}/ck"
    for part in range(3):
        for feed, table in FEED_TABLES.items():
            days = read_table(spark, odd, table).where("timestamp is null or timestamp < '2026-03-05'")
            rows = days.where(F.abs(F.hash("timestamp", "landed_at")) % 3 == part)
            raw.land_raw(rows, raw.feed_path(landed, feed), granularity="day")
        refresh_on_arrival(spark, landed, out, ck, trigger="available_now", score=False)
    os.remove(f"{ck}/commits/2")
    if os.path.exists(f"{ck}/commits/.2.crc"):
        os.remove(f"{ck}/commits/.2.crc")
    refresh_on_arrival(spark, landed, out, ck, trigger="available_now", score=False)
    assert sorted(os.listdir(f"{ck}/rollups/aqi")) == ["0", "1"]
    refresh.refresh(spark, landed, f"{scratch_dir}/full", layout="landed")
    for table in refresh.TABLE_ORDER:
        got, want = ([tuple(r) for r in spark.read.parquet(f"{root}/{table}").collect()]
                     for root in (out, f"{scratch_dir}/full"))
        ok, msg = same_rows(got, want)
        assert ok and want, f"{table}: {msg}"
