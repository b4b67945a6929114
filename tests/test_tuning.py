"""Forest settings chosen by folds in time."""

import datetime as dt

from pyspark.sql import functions as F

from airshed.ml import features, forest, tuning
from airshed.plans import models
from airshed.sources.tables import read_table

FEW = ((3, 2), (3, 5))


def test_chosen_setting_predicts_newer_years_best(spark, sf0001, scratch_dir):
    rows = models.tune_forest(spark, sf0001, FEW, f"{scratch_dir}/errors").collect()
    history = read_table(spark, sf0001, "aqi_history").where("max_index is not null")
    sizes = {r.year: r["count"] for r in history.groupBy(F.year("day").alias("year")).count().collect()}
    newest = sorted(sizes)[-3:]
    assert {(r.trees, r.max_depth, r.test_year) for r in rows} == {(*s, y) for s in FEW for y in newest}
    for r in rows:
        assert (r.training_samples, r.test_samples) == (sum(n for y, n in sizes.items() if y < r.test_year), sizes[r.test_year])
    means = {s: sum(r.mae for r in rows if (r.trees, r.max_depth) == s) / 3 for s in FEW}
    best = min(FEW, key=lambda s: (means[s], s))
    assert {(r.trees, r.max_depth) for r in rows if r.chosen} == {best}
    constant = [history.where(F.year("day") < y).agg(F.avg("max_index")).first()[0] for y in newest]
    plain = [history.where(F.year("day") == y).agg(F.avg(F.abs(F.col("max_index") - c))).first()[0] for y, c in zip(newest, constant)]
    assert means[best] < sum(plain) / 3
    params = models.tuned_params(spark, f"{scratch_dir}/errors")
    assert (params.num_trees, params.max_depth) == best


def test_later_years_change_no_error(spark, sf0001):
    history = read_table(spark, sf0001, "aqi_history").where("day < '2014-01-01'")
    newer = history.withColumn("day", F.lit(dt.date(2014, 5, 5))).withColumn("max_index", F.lit(999.0))
    before = {r.test_year: r.mae for r in tuning.yearly_errors(history, FEW[:1]).collect()}
    after = {r.test_year: r.mae for r in tuning.yearly_errors(history.unionByName(newer), FEW[:1]).collect()}
    shared = before.keys() & after.keys()
    assert len(shared) == 2 and all(before[y] == after[y] for y in shared)
    assert tuning.yearly_errors(history.limit(0)).count() == 0


def test_rows_dealt_once_serve_every_setting(spark, sf0001):
    history = read_table(spark, sf0001, "aqi_history").where("max_index is not null")
    rows = features.history_features(history, features.station_codes(history))
    dealt = forest.deal(rows).checkpoint()
    for trees, depth in FEW:
        params = forest.ForestParams(num_trees=trees, max_depth=depth)
        pipeline = forest.build_pipeline(params)
        assert pipeline.getStages()[-1].getCacheNodeIds()
        assert pipeline.fit(dealt).stages[-1].toDebugString.split("\n")[1:] == forest.train(rows, params).stages[-1].toDebugString.split("\n")[1:]
