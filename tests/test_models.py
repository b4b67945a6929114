"""Model features against reference SQL, and forest behaviour: laws, determinism,
persistence and the scoring run's writes."""

import os

import pytest
from pyspark.sql import functions as F

from airshed.functions.bands import aqi_category
from airshed.ml import features, forest
from airshed.plans import batch, models
from airshed.plans import sql as oracle
from tests.helpers import assert_matches_sql

QUERIES = {
    "station_codes": models.station_codes,
    "calendar_features": models.calendar_features,
    "history_features": models.history_features,
    "station_lookup": models.station_lookup,
    "proxy_model_inputs": models.proxy_model_inputs,
    "scoring_features": models.scoring_features,
    "baseline_metrics": models.baseline_metrics,
    "alias_fallbacks": models.alias_fallbacks,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, root), oracle.load(name), root)


def test_calendar_edges(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2024-06-01",), ("2024-10-31",), ("2024-11-01",)],
                               "d string").select(F.to_date("d").alias("day"))
    out = [(r.dayofweek, r.is_dry_season) for r in features.calendar_features(df).orderBy("day")
           .collect()]
    assert out == [(0, 0), (5, 1), (3, 1), (4, 0)]


def test_metric_formulas(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 40.0)],
                               "label double, prediction double")
    m = forest.regression_metrics(df).first()
    assert m.mae == pytest.approx(1.75)
    assert m.rmse == pytest.approx(2.0616, abs=1e-4)
    assert m.r2 == pytest.approx(0.966, abs=1e-3)


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return models.model_folder(spark, sf001)


def test_evaluation_laws(spark, sf001, trained):
    m = models.evaluate_forest(spark, sf001, trained).first()
    base = models.baseline_metrics(spark, sf001).first()
    labelled = models.history_features(spark, sf001).where(F.col("label").isNotNull()).count()
    assert m.training_samples + m.test_samples == labelled
    assert 0 <= m.mae <= m.rmse
    assert m.r2 > 0
    assert m.mae < base.mae
    assert (m.training_samples, m.test_samples) == (base.training_samples, base.test_samples)


def test_importances_cover_all_features(spark, sf001, trained):
    rows = models.feature_importance(spark, sf001, trained).collect()
    assert sorted(r.feature for r in rows) == sorted(features.FEATURES)
    assert all(r.importance_pct >= 0 for r in rows)
    assert abs(sum(r.importance_pct for r in rows) - 100) <= 0.1
    values = [r.importance_pct for r in rows]
    assert values == sorted(values, reverse=True)


def test_training_is_reproducible_and_bounded(spark, sf001, scratch_dir):
    first = models.train_aqi_forest(spark, sf001, f"{scratch_dir}/a")
    second = models.train_aqi_forest(spark, sf001, f"{scratch_dir}/b")
    a = sorted(tuple(r) for r in first.collect())
    b = sorted(tuple(r) for r in second.collect())
    assert a == b
    train_rows, _ = forest.split(models.history_features(spark, sf001))
    lo, hi = train_rows.agg(F.min("label"), F.max("label")).first()
    assert all(lo <= r[3] <= hi for r in a)
    mean_label = train_rows.agg(F.avg("label")).first()[0]
    mae = sum(abs(r[3] - r[2]) for r in a) / len(a)
    mean_mae = sum(abs(mean_label - r[2]) for r in a) / len(a)
    assert mae < mean_mae


def test_saved_model_loads_and_scores_the_same(spark, sf001, trained):
    feats = models.scoring_features(spark, sf001)
    model = models.load_model(trained)
    a = {r.station: r.ml_predicted_aqi for r in forest.score(model, feats).collect()}
    b = {r.station: r.ml_predicted_aqi
         for r in forest.score(models.load_model(trained), feats).collect()}
    assert a == b


def test_scoring_run_appends_and_retries_in_place(spark, sf001, trained, scratch_dir):
    history = f"{scratch_dir}/history"
    meta = f"{scratch_dir}/meta"
    run = models.score_stations_run(spark, sf001, "2026-06-01 00:00:00", trained, history, meta)
    n = run.count()
    assert n == batch.station_summary(spark, sf001).count()
    models.score_stations_run(spark, sf001, "2026-06-01 00:00:00", trained, history, meta)
    models.score_stations_run(spark, sf001, "2026-06-01 00:05:00", trained, history, meta)
    stored = spark.read.parquet(history)
    counts = {r.run_id: r["count"] for r in stored.groupBy("run_id").count().collect()}
    assert counts == {"20260601_000000": n, "20260601_000500": n}
    record = spark.read.parquet(meta).collect()
    assert len(record) == 1 and record[0].total_predictions == n
    assert record[0].timestamp.startswith("2026-06-01T00:05:00")
    rows = run.collect()
    lo, hi = forest.split(models.history_features(spark, sf001))[0].agg(
        F.min("label"), F.max("label")).first()
    assert all(lo <= r.ml_predicted_aqi <= hi for r in rows)
    banded = run.select("ml_category", aqi_category(F.col("ml_predicted_aqi")).alias("expected"))
    assert banded.where(F.col("ml_category") != F.col("expected")).count() == 0


def test_empty_summary_writes_nothing(spark, sf001, trained, scratch_dir):
    empty = batch.station_summary(spark, sf001).limit(0)
    history = f"{scratch_dir}/history"
    meta = f"{scratch_dir}/meta"
    out = models.score_stations_run(spark, sf001, "2026-06-01 00:00:00", trained, history, meta,
                                    summary=empty)
    assert out.count() == 0
    assert not os.path.exists(meta)
    assert not os.path.exists(history)


def test_model_does_not_depend_on_shuffle_partitions(spark, sf0001, scratch_dir):
    from airshed.ml import forest
    small, found = forest.ForestParams(num_trees=3, max_depth=4), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            model = models.fit_and_save(spark, sf0001, f"{scratch_dir}/{n}", small)
            found.append(model.stages[-1].toDebugString.split("\n", 1)[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
    assert models.default_folder(spark, sf0001, small) == models.default_folder(spark, sf0001, small)


def test_retraining_serves_the_better_model(spark, sf0001, scratch_dir):
    small = forest.ForestParams(num_trees=3, max_depth=4, partitions=2)
    result = {r.model: r for r in models.retrain_forest(spark, sf0001, model_dir=scratch_dir, params=small).collect()}
    saved, candidate = result["saved"], result["candidate"]
    assert saved.training_samples < candidate.training_samples
    assert saved.test_samples == candidate.test_samples > 0
    assert candidate.serving == (candidate.mae < saved.mae) and saved.serving != candidate.serving
    folder = models.model_folder(spark, sf0001, scratch_dir)
    assert folder.endswith("candidate" if candidate.serving else "saved")
    assert models.score_stations_run(spark, sf0001, model_dir=folder).count() > 0


def test_retraining_without_newer_days_keeps_the_saved_model(spark, sf0001, scratch_dir):
    small = forest.ForestParams(num_trees=2, max_depth=3, partitions=2)
    rows = models.retrain_forest(spark, sf0001, "2024-01-01", "2099-01-01", scratch_dir, small).collect()
    assert {(r.model, r.test_samples, r.mae, r.serving) for r in rows} == {("saved", 0, None, True),
                                                                          ("candidate", 0, None, False)}
