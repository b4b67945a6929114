"""Operators over the prediction history and the model metadata documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


LOG_COLUMNS = ["run_id", "station", "current_aqi", "ml_predicted_aqi", "ml_category", "lat", "lon",
               "timestamp"]


def latest_run(history: DataFrame) -> DataFrame:
    """Every row of the run with the greatest run id: the newest run, not the newest row
    per station, so a station missing from that run is not returned.

    The newest id is a one-row aggregate joined back as a broadcast semi-join,
    which also lets Spark prune ``run_id`` partitions of a partitioned history.
    """
    newest = history.agg(F.max("run_id").alias("_newest"))
    return history.join(F.broadcast(newest), F.col("run_id") == F.col("_newest"), "left_semi")


def current_model(metadata: DataFrame) -> DataFrame:
    """The metadata row with the greatest timestamp text (one row, or none when empty)."""
    newest = metadata.agg(F.max("timestamp").alias("_newest"))
    return metadata.join(F.broadcast(newest), F.col("timestamp") == F.col("_newest"), "left_semi")


def ml_report(history: DataFrame, metadata: DataFrame) -> DataFrame:
    """Newest run's rows with the current model's metrics and importances.

    The current model is a one-row aggregate entering the plan as a scalar
    subquery; no rows come back when either input is empty.
    """
    model = metadata.agg(F.max_by(
        F.struct(F.col("model_metrics.mae").alias("mae"),
                 F.col("model_metrics.rmse").alias("rmse"),
                 F.col("model_metrics.r2").alias("r2"),
                 F.col("feature_importance").alias("importances")),
        F.col("timestamp")).alias("m"))
    rows = latest_run(history).select(*LOG_COLUMNS).withColumn("_m", model.scalar())
    return rows.where(F.col("_m").isNotNull()).select(
        *LOG_COLUMNS, "_m.mae", "_m.rmse", "_m.r2", "_m.importances")


def metadata_record(history: DataFrame, metadata: DataFrame, run_ts) -> DataFrame:
    """The metadata record of a scoring run: run time, current model, newest run size."""
    model = metadata.agg(F.max_by(F.struct("model_metrics", "feature_importance"),
                                  F.col("timestamp")).alias("m"))
    run_size = latest_run(history).agg(F.count(F.lit(1)).alias("n"))
    return model.select(
        F.lit(run_ts).cast("timestamp").alias("timestamp"),
        F.col("m.model_metrics").alias("model_metrics"),
        F.col("m.feature_importance").alias("feature_importance"),
        run_size.scalar().alias("total_predictions"))


def run_time(run_id: F.Column) -> F.Column:
    return F.try_to_timestamp(run_id, F.lit("yyyyMMdd_HHmmss"))


def prediction_accuracy(history: DataFrame, clean_aqi: DataFrame,
                        horizon_minutes: int = 60) -> DataFrame:
    """Per station: how past predictions matched the AQI observed in the hour after each run.

    Runs are few compared with readings.  Each run's window
    ``[run time, run time + horizon)`` touches at most two UTC hours, so runs
    are keyed by those hour buckets and readings join them on (station, hour)
    as an equi-join; the exact window test follows.  Observed means are
    aggregated per (run, station) before meeting the predictions.
    """
    horizon = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(horizon_minutes))
    preds = history.select("run_id", "station", "ml_predicted_aqi").dropDuplicates(
        ["run_id", "station"]).withColumn("_start", run_time(F.col("run_id")))
    n_buckets = (horizon_minutes + 59) // 60 + 1
    keyed = preds.withColumn("_hour", F.explode(F.sequence(
        F.date_trunc("hour", F.col("_start")),
        F.date_trunc("hour", F.col("_start")) + F.make_dt_interval(F.lit(0), F.lit(n_buckets - 1)),
        F.make_dt_interval(F.lit(0), F.lit(1)))))
    readings = clean_aqi.select("station", "timestamp", "aqi").withColumn(
        "_hour", F.date_trunc("hour", F.col("timestamp")))
    matched = keyed.join(readings, ["station", "_hour"]).where(
        (F.col("timestamp") >= F.col("_start")) & (F.col("timestamp") < F.col("_start") + horizon))
    observed = matched.groupBy("run_id", "station", "ml_predicted_aqi").agg(
        F.avg("aqi").alias("observed"))
    err = F.col("ml_predicted_aqi") - F.col("observed")
    return observed.groupBy("station").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))
