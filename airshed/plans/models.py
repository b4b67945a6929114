"""Model jobs: features, training, evaluation, importances and scoring runs.

A trained forest is saved with its station codes and test metrics, by default in
a folder under the checkpoint root named for the history it was trained on, so
scoring jobs of any process load it instead of retraining.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.ml import baseline, drift, features, forest, history as live_history, ranges, tuning
from airshed.operators import clean, replay
from airshed.plans import batch
from airshed.session import checkpoint_root, path_exists, pin_utc, work_dir
from airshed.sources import sinks
from airshed.sources.tables import read_table, table_path

DEFAULT_RUN_TS = "2026-06-01 00:00:00"


def _history(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, "aqi_history")


def station_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer code of each history station name."""
    return features.station_codes(_history(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features of each history day."""
    return features.calendar_features(_history(spark, root))


def history_features(spark: SparkSession, root: str) -> DataFrame:
    """The ten model features and the label for every history row."""
    history = _history(spark, root)
    return features.history_features(history, features.station_codes(history))


def station_lookup(spark: SparkSession, root: str, default_alias: str | None = None) -> DataFrame:
    """Live stations mapped to training alias, alias code and coordinates."""
    pin_utc(spark)
    return features.station_lookup(read_table(spark, root, "aqi_readings"),
                                   read_table(spark, root, "sites"),
                                   features.station_codes(_history(spark, root)), default_alias)


def alias_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    """Per training alias, the live stations scored with it and how many fell back to the default."""
    pin_utc(spark)
    raw = read_table(spark, root, "aqi_readings")
    return features.alias_fallbacks(raw, clean.clean_aqi(raw), read_table(spark, root, "sites"),
                                    features.station_codes(_history(spark, root)))


def proxy_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in pollutant inputs per station from the station summary."""
    return features.proxy_inputs(batch.station_summary(spark, root))


def _lookup_for(spark: SparkSession, root: str, stations: DataFrame,
                folder: str | None = None) -> DataFrame:
    """Alias lookup for the stations of an input table (no second scan of the readings).

    With a model ``folder`` the codes are those that the model was trained with.
    """
    codes = (spark.read.parquet(f"{folder}/codes") if folder
             else features.station_codes(_history(spark, root)))
    return features.station_lookup(stations.select("station"), read_table(spark, root, "sites"), codes)


def _once(df: DataFrame) -> DataFrame:
    """One row per station, computed from the readings once and then reused."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scoring_features(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per station, the ten ordered model features for one scoring time."""
    inputs = _once(proxy_model_inputs(spark, root))
    return features.scoring_features(inputs, _lookup_for(spark, root, inputs), run_ts)


def _split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return forest.split(history_features(spark, root))


def fit_and_save(spark: SparkSession, root: str, model_dir: str,
                 params: forest.ForestParams = forest.ForestParams()) -> PipelineModel:
    """Train on the 80 % split; save the model, its station codes and test metrics under ``model_dir``."""
    checkpoint_root(spark)
    history = _history(spark, root)
    codes = features.station_codes(history).checkpoint(eager=True)
    rows = features.history_features(history, codes).checkpoint(eager=True)
    return _fit(spark, codes, *forest.split(rows), model_dir, params)


def _fit(spark: SparkSession, codes: DataFrame, train_rows: DataFrame, test_rows: DataFrame,
         model_dir: str, params: forest.ForestParams) -> PipelineModel:
    codes.coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/codes")
    model = forest.train(train_rows, params)
    model.write().overwrite().save(f"{model_dir}/forest")
    metrics = forest.regression_metrics(forest.predict(model, test_rows))
    training = train_rows.agg(F.count(F.lit(1))).scalar()
    (metrics.select("mae", "rmse", "r2", training.alias("training_samples"), "test_samples",
                    F.array(*[F.lit(f) for f in features.FEATURES]).alias("features"))
     .coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/metrics"))
    (forest.importances(spark, model).coalesce(1).write.mode("overwrite")
     .parquet(f"{model_dir}/importances"))
    return model


def default_folder(spark: SparkSession, root: str, params: forest.ForestParams) -> str:
    """The shared folder for the model of this history and these parameters.

    Its name is a digest of the parameters and of the history's files (path, size and
    time), so every process finds the same model, and a changed history gets a new
    one.  No column of the history is read.
    """
    files = _history(spark, root).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    digest = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    name = hashlib.sha256(f"{digest} {params}".encode()).hexdigest()[:24]
    return f"{checkpoint_root(spark).rstrip('/')}/airshed/models/{name}"


def model_folder(spark: SparkSession, root: str, model_dir: str | None = None,
                 params: forest.ForestParams = forest.ForestParams()) -> str:
    """A folder holding a model trained on ``root``'s history, training it if needed."""
    if model_dir is not None:
        return _chosen(spark, model_dir) or model_dir
    folder = default_folder(spark, root, params)
    # Importances are written last.
    if not path_exists(spark, f"{folder}/importances/_SUCCESS"):
        fit_and_save(spark, root, folder, params)
    return folder


def serving_folder(spark: SparkSession, root: str, model_dir: str | None = None) -> str:
    """The folder of the model that scoring uses: the one that was trained or chosen last.

    Where there is none yet, a model is trained on ``root``'s history.
    """
    chosen = _chosen(spark, model_dir or default_folder(spark, root, forest.ForestParams()))
    return chosen or model_folder(spark, root, model_dir)


def _chosen(spark: SparkSession, model_dir: str) -> str | None:
    """The model that the last training or retraining under ``model_dir`` chose, if there was one."""
    if not path_exists(spark, f"{model_dir}/serving"):
        return None
    choices = spark.read.schema("chosen_at timestamp, folder string").parquet(f"{model_dir}/serving")
    return choices.agg(F.max_by("folder", "chosen_at")).first()[0]


def _serve(spark: SparkSession, model_dir: str, folder: str) -> None:
    """Let scoring jobs given ``model_dir`` use the model in ``folder`` from now on."""
    (spark.range(1).select(F.current_timestamp().alias("chosen_at"), F.lit(folder).alias("folder"))
     .write.mode("append").parquet(f"{model_dir}/serving"))


def load_model(folder: str) -> PipelineModel:
    return PipelineModel.load(f"{folder}/forest")


def train_aqi_forest(spark: SparkSession, root: str, model_dir: str | None = None,
                     params: forest.ForestParams = forest.ForestParams()) -> DataFrame:
    """Fit the forest with a fixed seed, save it for scoring and return its test-set predictions."""
    folder = model_dir or default_folder(spark, root, params)
    model = fit_and_save(spark, root, folder, params)
    _serve(spark, folder, folder)
    _, test_rows = _split(spark, root)
    return forest.predict(model, test_rows).select("day", "station_name", "label", "prediction")


def evaluate_forest(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Test-set MAE, RMSE and R² of the trained forest, with sample counts."""
    folder = model_folder(spark, root, model_dir)
    return spark.read.parquet(f"{folder}/metrics").select(
        "mae", "rmse", "r2", "training_samples", "test_samples")


def feature_importance(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Feature importances of the trained forest in percent, largest first."""
    folder = model_folder(spark, root, model_dir)
    return spark.read.parquet(f"{folder}/importances").orderBy(F.desc("importance_pct"),
                                                               "feature")


def baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the per-station mean-label predictor on the forest's test split."""
    train_rows, test_rows = _split(spark, root)
    return baseline.baseline_metrics(train_rows, test_rows)


def score_summary(spark: SparkSession, root: str, summary: DataFrame, run_ts,
                  folder: str) -> DataFrame:
    """Score stations of a summary: current AQI, forest prediction, category, coordinates.

    The summary's own stations are looked up in ``root``'s sites and the codes saved
    with the model, so scoring needs no raw readings.
    """
    lookup = _lookup_for(spark, root, summary, folder)
    inputs = features.scoring_features(features.proxy_inputs(summary), lookup, run_ts)
    scored = forest.score(load_model(folder), inputs)
    current = summary.select("station", F.bround("avg_aqi", 2).alias("current_aqi"))
    return (scored.select("station", "ml_predicted_aqi", "ml_category")
            .join(current, "station")
            .join(lookup.select("station", "lat", "lon"), "station", "left")
            .select("station", "current_aqi", "ml_predicted_aqi", "ml_category", "lat", "lon",
                    F.lit(run_ts).cast("timestamp").alias("timestamp")))


def score_stations_run(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS,
                       model_dir: str | None = None, history_path: str | None = None,
                       metadata_path: str | None = None,
                       summary: DataFrame | None = None) -> DataFrame:
    """One scoring run: predict each station, append the run, rewrite the metadata record.

    ``summary`` defaults to the station summary of ``root``.  The run is
    appended to the prediction history under its run id (a retry replaces
    the same run); nothing is written for an empty summary.
    """
    folder = serving_folder(spark, root, model_dir)
    summary = _once(batch.station_summary(spark, root)) if summary is None else summary
    # One row per station: checkpointed once, then tested, appended and returned
    # without recomputing the summary from the readings.
    checkpoint_root(spark)
    run = score_summary(spark, root, summary, run_ts, folder).checkpoint(eager=True)
    scratch = work_dir(spark, "scoring")
    history_path = history_path or f"{scratch}/prediction_history"
    metadata_path = metadata_path or f"{scratch}/model_metadata"
    written = sinks.append_run(run, history_path, run_ts)
    if written:
        metrics = spark.read.parquet(f"{folder}/metrics")
        importances = spark.read.parquet(f"{folder}/importances")
        sinks.write_metadata(metrics, importances, spark.read.parquet(history_path), run_ts,
                             metadata_path)
    return run


def score_live_pollutants(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS,
                          model_dir: str | None = None) -> DataFrame:
    """Score each station on its real mean pollutant readings."""
    folder = serving_folder(spark, root, model_dir)
    rows = clean.clean_aqi(read_table(spark, root, "aqi_readings"),
                           extra_columns=["pm10", "so2", "co", "o3", "no2"])
    means = _once(features.live_pollutant_inputs(rows))
    inputs = features.scoring_features(means, _lookup_for(spark, root, means, folder), run_ts)
    scored = forest.score(load_model(folder), inputs)
    return scored.select("station", *features.POLLUTANTS, "ml_predicted_aqi", "ml_category")


def tune_forest(spark: SparkSession, root: str, settings=tuning.SETTINGS, out_path: str | None = None) -> DataFrame:
    """Choose the forest's number and depth of trees by how well each setting predicts later years.

    Returns one row per setting and test year, saved under ``out_path``; ``chosen``
    marks the best setting, which :func:`tuned_params` reads back for training.
    """
    out_path = out_path or f"{work_dir(spark, 'tuning')}/errors"
    tuning.yearly_errors(_history(spark, root), settings).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(f"{tuning.ERRORS}, chosen boolean").parquet(out_path)


def tuned_params(spark: SparkSession, path: str) -> forest.ForestParams:
    """Forest parameters with the setting that :func:`tune_forest` saved as chosen."""
    best = spark.read.parquet(path).where("chosen").first()
    return forest.ForestParams(num_trees=best.trees, max_depth=best.max_depth) if best else forest.ForestParams()


def backfill_predictions(spark: SparkSession, root: str, model_dir: str | None = None,
                         out_path: str | None = None) -> DataFrame:
    """Replay every logged scoring run with one saved forest, on the readings landed by then.

    Returns run_id, station, current_aqi, ml_predicted_aqi, ml_category and
    logged_prediction, what the log has for that run and station.  Run ids that are no
    time are left out.  The replayed runs are stored under ``out_path`` by run id,
    apart from the log; replaying again replaces them.
    """
    folder = model_folder(spark, root, model_dir)
    log = read_table(spark, root, "prediction_log")
    run_ts = F.when(F.col("run_id").rlike("^[0-9]{8}_[0-9]{6}$"), F.try_to_timestamp("run_id", F.lit(sinks.RUN_ID_FORMAT)))
    runs = _once(log.select("run_id").distinct().select("run_id", run_ts.alias("time")).where("time is not null"))
    readings = clean.clean_aqi(read_table(spark, root, "aqi_readings"))
    known = _once(replay.station_means_at(readings, runs))
    lookup = _lookup_for(spark, root, known.select("station").distinct(), folder)
    inputs = features.scoring_features(features.proxy_inputs(known, "time", "avg_aqi"), lookup, F.col("time"), "time", "avg_aqi")
    logged = log.groupBy("run_id", "station").agg(F.max("ml_predicted_aqi").alias("logged_prediction"))
    replayed = (forest.score(load_model(folder), inputs).join(runs, "time")
                .select("run_id", "station", F.bround("avg_aqi", 2).alias("current_aqi"), "ml_predicted_aqi", "ml_category")
                .join(logged, ["run_id", "station"], "left"))
    out_path = out_path or f"{work_dir(spark, 'replayed')}/runs"
    (replayed.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(out_path))
    columns = [f"{c} {t}" for c, t in replayed.dtypes]
    return spark.read.schema(", ".join(columns)).parquet(out_path).select(*replayed.columns)


def _fit_until(spark: SparkSession, history: DataFrame, until: str, test_from: str, folder: str,
               params: forest.ForestParams) -> DataFrame:
    """Fit on the labelled days before ``until``, then test the saved model on those from ``test_from``.

    Returns one row: training_samples, test_samples, unseen_rows and mae.
    """
    labelled = history.where(F.col("max_index").isNotNull())
    training = labelled.where(F.col("day") < F.lit(until).cast("date"))
    codes = features.station_codes(training).checkpoint()
    train_rows = features.history_features(training, codes).checkpoint()
    later = labelled.where(F.col("day") >= F.lit(test_from).cast("date"))
    test_rows = features.history_features(later, codes).checkpoint()
    training_samples = train_rows.count()
    if training_samples:
        _fit(spark, codes, train_rows, test_rows, folder, params)
        scored = forest.predict(load_model(folder), test_rows)
    else:
        scored = test_rows.withColumn("prediction", F.lit(None).cast("double"))
    seen = codes.select(F.col("station_name").alias("seen_name"), F.lit(True).alias("seen"))
    return (scored.join(seen, F.col("station_name").eqNullSafe(F.col("seen_name")), "left")
            .agg(F.lit(training_samples).cast("long").alias("training_samples"),
                 F.count(F.lit(1)).alias("test_samples"), F.count_if(F.col("seen").isNull()).alias("unseen_rows"),
                 F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae")))


def retrain_forest(spark: SparkSession, root: str, saved_until: str = "2024-01-01",
                   retrain_until: str = "2025-01-01", model_dir: str | None = None,
                   params: forest.ForestParams = forest.ForestParams()) -> DataFrame:
    """Retrain on newer history, and serve the new model only if it predicts the following period better.

    The ``saved`` model knows the days before ``saved_until``, the ``candidate`` those
    before ``retrain_until``.  Both are tested on the days from then on.  Each keeps
    the station codes of its own training rows.  The choice is appended to
    ``<model_dir>/serving``, by default beside the model trained on this history.
    Scoring jobs given the same ``model_dir``, or none, load the chosen model.
    """
    checkpoint_root(spark)
    model_dir = model_dir or default_folder(spark, root, forest.ForestParams())
    history = _history(spark, root)
    run = work_dir(spark, "forests")
    tested = None
    for name, until in (("saved", saved_until), ("candidate", retrain_until)):
        row = _fit_until(spark, history, until, retrain_until, f"{run}/{name}", params).select(
            F.lit(name).alias("model"), "*")
        tested = row if tested is None else tested.unionByName(row)
    tested = tested.checkpoint()
    errors = {r.model: r.mae for r in tested.collect()}
    saved, candidate = errors["saved"], errors["candidate"]
    better = candidate is not None and saved is not None and candidate < saved
    serving = "candidate" if better else "saved"
    # Without labelled days before the bound there is no saved model to serve.
    if path_exists(spark, f"{run}/{serving}/forest"):
        _serve(spark, model_dir, f"{run}/{serving}")
    return tested.withColumn("serving", F.col("model") == serving)


def prediction_ranges(spark: SparkSession, root: str, coverage: float = 0.8,
                      params: forest.ForestParams = forest.ForestParams()) -> DataFrame:
    """The forest's test predictions, each with a range that holds the true value with probability ``coverage``.

    The errors behind the ranges are measured once per history and saved beside the model.
    """
    folder = model_folder(spark, root, params=params)
    train_rows, test_rows = _split(spark, root)
    if not path_exists(spark, f"{folder}/errors/_SUCCESS"):
        ranges.held_out_errors(train_rows, params).write.mode("overwrite").parquet(f"{folder}/errors")
    errors = spark.read.schema(ranges.ERRORS).parquet(f"{folder}/errors")
    predicted = forest.predict(load_model(folder), test_rows)
    return ranges.with_ranges(predicted, errors, train_rows, coverage).select(
        "day", "station_name", "label", "prediction", "lower", "upper")


def input_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the pollutant values at scoring stray from the training values, for proxies and real readings."""
    known = _history(spark, root).where(F.col("max_index").isNotNull())
    training = known.select(*[F.coalesce(p, F.lit(0.0)).alias(p) for p in features.POLLUTANTS])
    rows = clean.clean_aqi(read_table(spark, root, "aqi_readings"), extra_columns=features.POLLUTANTS)
    # One pass over the readings for both kinds of inputs.
    means = _once(rows.groupBy("station").agg(
        F.avg("aqi").alias("avg_aqi"), F.avg("pm25").alias("avg_pm25"),
        *[F.coalesce(F.avg(p), F.lit(0.0)).alias(p) for p in features.POLLUTANTS]))
    return drift.input_drift(training, {"proxy": features.proxy_inputs(means), "live": means})


def extend_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The training history with the live stations' days added, each under the station's name on that day.

    It is written as the ``aqi_history`` table of ``out_root``, a folder that training jobs
    take as their ``root``.  Each run starts from ``root``'s history and replaces that table,
    so live days are never repeated.
    """
    out_root = out_root or work_dir(spark, "extended")
    rows = clean.clean_aqi(read_table(spark, root, "aqi_readings"), extra_columns=features.POLLUTANTS)
    live = live_history.named_days(live_history.live_days(rows), read_table(spark, root, "site_aliases"),
                                   read_table(spark, root, "sites"))
    extended = live_history.extended_history(_history(spark, root), live)
    path = table_path(out_root, "aqi_history")
    extended.write.mode("overwrite").parquet(path)
    return spark.read.schema(extended.schema).parquet(path)
