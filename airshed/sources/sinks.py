"""Writers: processed tables, the prediction history and the model metadata record."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RUN_ID_FORMAT = "yyyyMMdd_HHmmss"

# Columns of the six processed tables, as the refresh writes them.
PROCESSED_SCHEMAS = {
    "station_summary": "station string, avg_aqi double, max_aqi int, min_aqi int, "
                       "avg_pm25 double, avg_temp double, avg_humidity double, "
                       "total_records bigint",
    "traffic_summary": "point string, avg_congestion double, max_congestion float, "
                       "avg_speed double, free_flow_speed double, total_records bigint, "
                       "traffic_status string",
    "uv_summary": "avg_uv double, max_uv float, avg_ozone double, total_records bigint",
    "weather_summary": "station string, avg_temp double, avg_feels_like double, "
                       "avg_humidity double, avg_wind_speed double, avg_clouds double, "
                       "avg_rain double, weather_desc string, total_records bigint",
    "predictions": "station string, current_avg_aqi double, avg_humidity double, "
                   "avg_wind double, lat double, lon double, predicted_aqi_next_hour int, "
                   "prediction_category string",
    "timeseries": "hour_bucket string, avg_aqi double, max_aqi int, min_aqi int, "
                  "avg_pm25 double, total_records bigint",
}
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Overwrite one table.  Adaptive execution sizes the write to the data."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def run_id(run_ts) -> F.Column:
    return F.date_format(F.lit(run_ts).cast("timestamp"), RUN_ID_FORMAT)


def append_run(run: DataFrame, history_path: str, run_ts) -> bool:
    """Add one scoring run to the prediction history, partitioned by ``run_id``.

    Dynamic partition overwrite replaces only this run's partition, so a
    retried run replaces itself instead of appending twice.  An empty run
    writes nothing at all.  Returns whether the run was written.
    """
    if run.isEmpty():
        return False
    rows = run.select(
        run_id(run_ts).alias("run_id"), "station", "current_aqi", "ml_predicted_aqi",
        "ml_category", "lat", "lon", F.date_format("timestamp", ISO_UTC).alias("timestamp"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(history_path))
    return True


def metadata_frame(metrics: DataFrame, importances: DataFrame, history: DataFrame,
                   run_ts) -> DataFrame:
    """The one-row metadata record: run time, metrics, importances, size of this run."""
    imp = importances.agg(F.sort_array(F.collect_list(F.struct(
        F.col("feature"), (F.col("importance_pct") / 100).alias("importance"))))
        .alias("feature_importance"))
    run_size = history.where(F.col("run_id") == run_id(run_ts)).agg(F.count(F.lit(1)))
    return metrics.select(
        F.date_format(F.lit(run_ts).cast("timestamp"), ISO_UTC).alias("timestamp"),
        F.struct("mae", "rmse", "r2", "training_samples", "test_samples", "features")
        .alias("model_metrics"),
        imp.scalar().alias("feature_importance"),
        run_size.scalar().alias("total_predictions"))


def write_metadata(metrics: DataFrame, importances: DataFrame, history: DataFrame, run_ts,
                   path: str) -> None:
    """Overwrite the single metadata record."""
    metadata_frame(metrics, importances, history, run_ts).coalesce(1).write.mode(
        "overwrite").parquet(path)


def read_processed(spark: SparkSession, root: str, name: str, fmt: str = "parquet"):
    """Read one processed table with its declared columns; empty when it was never written."""
    schema = PROCESSED_SCHEMAS[name]
    try:
        df = spark.read.schema(schema).format(fmt).load(f"{root.rstrip('/')}/{name}")
        df.schema
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or ""):
            return spark.createDataFrame([], schema)
        raise
