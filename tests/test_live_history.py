"""The extended training history, drift of the scoring inputs, and ranges around predictions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.ml import drift, forest, history, ranges
from airshed.ml.features import POLLUTANTS
from airshed.plans import models
from airshed.plans import sql as oracle
from tests.helpers import assert_matches_sql

SMALL = forest.ForestParams(num_trees=5, max_depth=6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["extend_history", "input_drift"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_matches_sql(getattr(models, name)(spark, root), oracle.load(name), root)


def test_days_are_named_by_date(spark):
    # Made-up stations and names.
    day = lambda n: dt.date(2026, 3, n)
    days = spark.createDataFrame([(s, day(n), *[1.0] * 6) for s in ("a", "b", "c", "d") for n in (1, 5, 9)],
                                 "station string, day date, " + ", ".join(f"{p} double" for p in [*POLLUTANTS, "max_index"]))
    aliases = spark.createDataFrame([("a", "A2", day(5)), ("a", "A2", day(5)), ("a", None, day(9)), ("b", "B2", day(20))],
                                    "site string, alias string, valid_from date")
    sites = spark.createDataFrame([("a", "station", "A1"), ("b", "station", "B1"), ("c", "station", None), ("d", "corridor", "D1")],
                                  "site string, kind string, alias string")
    named = {(r.station, r.day.day, r.station_name) for r in history.named_days(days, aliases, sites).collect()}
    assert named == {("a", 1, "A1"), ("a", 5, "A2"), ("b", 1, "B1"), ("b", 5, "B1"), ("b", 9, "B1")}


def test_extended_history_can_be_rewritten_and_trained_on(spark, sf0001, scratch_dir):
    first = models.extend_history(spark, sf0001, scratch_dir).count()
    assert models.extend_history(spark, sf0001, scratch_dir).count() == first
    rows = models.history_features(spark, scratch_dir)
    assert rows.count() == first > models.history_features(spark, sf0001).count()
    predicted = models.train_aqi_forest(spark, scratch_dir, f"{scratch_dir}/model", SMALL)
    assert predicted.where("prediction is null").isEmpty() and not predicted.isEmpty()


def test_drift_of_known_distributions(spark):
    def rows(values):
        return spark.createDataFrame([(float(v),) * 5 for v in values], ", ".join(f"{p} double" for p in POLLUTANTS))
    none = rows([1]).limit(0)
    found = drift.input_drift(rows(range(100)).repartition(7), {
        "same": rows(range(100)), "above": rows([200, 300]), "half": rows([*range(50)]), "none": none}).collect()
    assert len(found) == 20
    by_source = {r.source: (r.stations, r.outside, None if r.distance is None else round(r.distance, 9)) for r in found}
    assert by_source == {"same": (100, 0.0, 0.0), "above": (2, 1.0, 1.0), "half": (50, 0.0, 0.5), "none": (0, None, None)}
    assert {(r.stations, r.training_mean, r.outside, r.distance) for r in drift.input_drift(none, {"x": rows([1])}).collect()} == {(1, None, None, None)}
    assert drift.input_drift(none, {"x": none}).count() == 5


def test_ranges_hold_their_share_of_test_labels(spark, sf001):
    rows = models.prediction_ranges(spark, sf001, params=SMALL).collect()
    train_rows, test_rows = forest.split(models.history_features(spark, sf001))
    lowest, highest = train_rows.agg(F.min("label"), F.max("label")).first()
    assert len(rows) == test_rows.count()
    assert all(lowest <= r.lower <= r.prediction <= r.upper <= highest for r in rows)
    assert sum(r.lower <= r.label <= r.upper for r in rows) > 0.7 * len(rows)
    low, high = train_rows.approxQuantile("label", [0.1, 0.9], 0.0)
    assert sum(r.upper - r.lower for r in rows) / len(rows) < (high - low) / 2
    wider = {(r.day, r.station_name, r.prediction): (r.lower, r.upper) for r in models.prediction_ranges(spark, sf001, 0.95, SMALL).collect()}
    assert all(wider[r.day, r.station_name, r.prediction][0] <= r.lower and r.upper <= wider[r.day, r.station_name, r.prediction][1] for r in rows)


def test_range_without_known_errors_spans_all_labels(spark):
    train = spark.createDataFrame([(3.0,), (90.0,)], "label double")
    predicted = spark.createDataFrame([(40.0,)], "prediction double")
    row = ranges.with_ranges(predicted, spark.createDataFrame([], ranges.ERRORS), train).first()
    assert (row.lower, row.upper) == (3.0, 90.0)
