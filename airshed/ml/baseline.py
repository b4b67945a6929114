"""An exact yardstick for the forest: predict each test row by its station's mean
training label (or the overall mean for a station without training rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airshed.ml.forest import regression_metrics


def station_mean_predictions(train_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    means = train_rows.groupBy("station_name").agg(F.avg("label").alias("_station_mean"))
    overall = train_rows.agg(F.avg("label")).scalar()
    return test_rows.join(means, "station_name", "left").withColumn(
        "prediction", F.coalesce(F.col("_station_mean"), overall))


def baseline_metrics(train_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    metrics = regression_metrics(station_mean_predictions(train_rows, test_rows))
    training = train_rows.agg(F.count(F.lit(1))).scalar()
    return metrics.select("mae", "rmse", "r2", training.alias("training_samples"),
                          "test_samples")
