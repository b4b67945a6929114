"""Choosing forest settings by folds in time: each year is predicted from the years before it."""

from __future__ import annotations

from dataclasses import replace
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window, functions as F

from airshed.ml import features, forest
from airshed.session import checkpoint_root

SETTINGS = ((20, 5), (20, 10), (60, 5), (60, 10))   # trees, depth
TEST_YEARS = 3
ERRORS = "trees int, max_depth int, test_year int, training_samples long, test_samples long, mae double"


def _fold(history: DataFrame, year: int, params: forest.ForestParams) -> tuple[DataFrame, DataFrame]:
    """Training rows of the years before ``year`` and its own test rows, with station codes of the former.

    The training rows are dealt and sorted once for the forests of all settings.
    """
    of_year = F.year("day")
    earlier = history.where(of_year < year)
    codes = features.station_codes(earlier)
    train_rows = forest.deal(features.history_features(earlier, codes), params)
    test_rows = features.history_features(history.where(of_year == year), codes)
    return train_rows.checkpoint(eager=True), test_rows.checkpoint(eager=True)


def yearly_errors(history: DataFrame, settings=SETTINGS, test_years: int = TEST_YEARS, parallel: int = 2,
                  params: forest.ForestParams = forest.ForestParams()) -> DataFrame:
    """Mean absolute error of each setting (trees, depth) for each of the newest years, and the chosen setting.

    Only years with labelled rows before them are tested.  Later years never enter a
    fit.  The setting with the lowest mean over the years is chosen; ties go to fewer
    trees, then to smaller depth.  ``parallel`` forests are fitted at a time, each with
    its sampled rows in memory.
    """
    spark = history.sparkSession
    checkpoint_root(spark)
    labelled = history.where("max_index is not null")
    years = sorted(r[0] for r in labelled.select(F.year("day")).distinct().collect())
    folds = {year: _fold(labelled, year, params) for year in years[1:][-test_years:]}
    training_samples = {year: train_rows.count() for year, (train_rows, _) in folds.items()}

    def error(task: tuple[int, tuple[int, int]]) -> tuple:
        year, (trees, depth) = task
        train_rows, test_rows = folds[year]
        model = forest.build_pipeline(replace(params, num_trees=trees, max_depth=depth)).fit(train_rows)
        scored = forest.predict(model, test_rows).agg(F.count(F.lit(1)), F.avg(F.abs(F.col("label") - F.col("prediction")))).first()
        return (trees, depth, year, training_samples[year], *scored)

    tasks = [(year, setting) for year in folds for setting in settings]
    with ThreadPool(parallel) as pool:
        rows = pool.map(inheritable_thread_target(spark)(error), tasks)
    mean = F.avg("mae").over(Window.partitionBy("trees", "max_depth"))
    errors = spark.createDataFrame(rows, ERRORS).withColumn("mean", mean)
    best = errors.agg(F.min_by(F.struct("trees", "max_depth"), F.struct("mean", "trees", "max_depth"))).scalar()
    return errors.withColumn("chosen", F.struct("trees", "max_depth") == best).drop("mean")
