"""Replayed scoring runs, restored feeds and the model that scoring uses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.ml import features, forest
from airshed.operators import clean, replay, summaries
from airshed.plans import models, refresh
from airshed.sources import messages, raw
from airshed.sources.tables import read_table
from tests.helpers import same_rows

SMALL = forest.ForestParams(num_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    import os
    folder = str(tmp_path_factory.mktemp("model"))
    models.fit_and_save(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder, SMALL)
    return folder


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_means_at_past_times_equal_a_recompute_for_each(spark, request, tables):
    readings = clean.clean_aqi(read_table(spark, request.getfixturevalue(tables), "aqi_readings")).cache()
    landed = [r[0] for r in readings.select("landed_at").orderBy("landed_at").collect()]
    # Before all landings, exactly at one, twice within an hour, and long after the last.
    times = [landed[0] - dt.timedelta(days=3), landed[0], landed[len(landed) // 2],
             landed[len(landed) // 2] + dt.timedelta(minutes=7), landed[-1] + dt.timedelta(days=9)]
    cuts = spark.createDataFrame([(t,) for t in [*times, times[2]]], "time timestamp")
    got = [tuple(r) for r in replay.station_means_at(readings, cuts).collect()]
    want = [(t, r.station, r.avg_aqi, r.avg_pm25) for t in times
            for r in summaries.station_summary(readings.where(F.col("landed_at") <= F.lit(t))).collect()]
    ok, message = same_rows(got, want)
    assert ok and want, message
    assert replay.station_means_at(readings, cuts.limit(0)).count() == replay.station_means_at(readings.limit(0), cuts).count() == 0


def test_replayed_runs_equal_scoring_each_run(spark, sf0001, model, scratch_dir):
    out = models.backfill_predictions(spark, sf0001, model, scratch_dir)
    rows = out.collect()
    log = read_table(spark, sf0001, "prediction_log")
    logged = {(r.run_id, r.station): r.ml_predicted_aqi for r in log.collect()}
    readings = clean.clean_aqi(read_table(spark, sf0001, "aqi_readings"))
    runs = sorted({run for run, _ in logged})
    assert {r.run_id for r in rows} <= set(runs) and len({(r.run_id, r.station) for r in rows}) == len(rows)
    for run in (runs[0], runs[len(runs) // 2], runs[-1]):
        at = dt.datetime.strptime(run, "%Y%m%d_%H%M%S")
        summary = summaries.station_summary(readings.where(F.col("landed_at") <= F.lit(at)))
        want = [(r.station, r.current_aqi, r.ml_predicted_aqi, r.ml_category, logged.get((run, r.station)))
                for r in models.score_summary(spark, sf0001, summary, str(at), model).collect()]
        ok, message = same_rows([tuple(r)[1:] for r in rows if r.run_id == run], want)
        assert ok, message


def test_offsets_go_on_across_publishes(spark, scratch_dir):
    sent = spark.range(5).selectExpr("'env-aqi-raw' as topic", "cast(null as binary) as key", "cast(id as string) as value_text")
    for _ in range(2):
        messages.publish(sent.repartition(2), f"{scratch_dir}/topics")
    offsets = [r.offset for r in spark.read.parquet(f"{scratch_dir}/topics").collect()]
    assert len(set(offsets)) == 10


def test_default_scoring_uses_the_model_saved_last(spark, sf0001):
    models.retrain_forest(spark, sf0001, params=SMALL)
    chosen = models.serving_folder(spark, sf0001)
    assert "/forests/" in chosen
    # The model trained on the whole history is still there for its own evaluation.
    assert models.model_folder(spark, sf0001) != chosen == models.serving_folder(spark, sf0001)
    models.train_aqi_forest(spark, sf0001)
    assert models.serving_folder(spark, sf0001) == models.model_folder(spark, sf0001)


def test_station_codes_number_names_in_order(spark):
    names = [f"name {i % 700:03d}" for i in range(2000)]
    history = spark.createDataFrame([(n,) for n in names], "station_name string").repartition(7)
    codes = {r.station_name: r.code for r in features.station_codes(history).collect()}
    assert codes == {n: i for i, n in enumerate(sorted(set(names)))}
    assert features.station_codes(history.limit(0)).count() == 0


# Texts made up for the test: objects followed by something that a careless parser takes for its own brackets.
NO_OBJECTS = ['{"station":"s","aqi":5}],"b":[2', '{"station":"s","aqi":5},{"aqi":6}', '{"station":"s","aqi":5}]', '{"aqi":5},1',
              '{"aqi":5}}', '{"aqi":5},"x":{}', '{"aqi":5} {}', '[{"aqi":5}]', '{"aqi":5', "", "null", '{"aqi":5}//', '{"aqi":5},1]']
