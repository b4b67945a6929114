"""Random-forest regression of the daily maximum index, trained and scored with MLlib.

Training uses MLlib's distributed tree induction (per-partition histogram
statistics merged across the cluster); scoring is a ``transform`` over a
whole DataFrame, so nothing is predicted row by row on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from airshed.functions.bands import aqi_category
from airshed.ml.features import FEATURES

TEST_MODULUS = 5        # a row is a test row when its day number is divisible by 5 (20 %)
EPOCH = "1970-01-01"


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 40
    max_depth: int = 10
    max_bins: int = 64
    min_instances_per_node: int = 2
    subsampling_rate: float = 1.0
    feature_subset: str = "onethird"
    seed: int = 42
    # Memory for split statistics per pass: more nodes per pass, fewer passes over the data.
    max_memory_mb: int = 1024
    # Rows are dealt into this many sorted partitions, whatever the cluster, so that the
    # same rows and seed give the same model.
    partitions: int = 32


def is_test_row(day: Column) -> Column:
    return (F.datediff(day, F.lit(EPOCH).cast("date")) % TEST_MODULUS) == 0


def split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deterministic 80/20 split by day number; rows without a label are left out."""
    labelled = features.where(F.col("label").isNotNull())
    return labelled.where(~is_test_row(F.col("day"))), labelled.where(is_test_row(F.col("day")))


def build_pipeline(params: ForestParams = ForestParams()) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="label", predictionCol="prediction",
        numTrees=params.num_trees, maxDepth=params.max_depth, maxBins=params.max_bins,
        minInstancesPerNode=params.min_instances_per_node,
        subsamplingRate=params.subsampling_rate,
        featureSubsetStrategy=params.feature_subset, seed=params.seed,
        maxMemoryInMB=params.max_memory_mb,
        # Each row's place in every tree is kept from level to level, not looked up from the root again.
        cacheNodeIds=True)
    return Pipeline(stages=[assembler, forest])


def deal(train_rows: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Training rows in the sorted partitions that :func:`train` draws each tree's sample from."""
    return (train_rows.repartition(params.partitions, "day", "station_name")
            .sortWithinPartitions(*train_rows.columns))


def train(train_rows: DataFrame, params: ForestParams = ForestParams()) -> PipelineModel:
    return build_pipeline(params).fit(deal(train_rows, params))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Model output for every row, keeping the input columns."""
    return model.transform(features).drop("features")


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """One row: MAE, RMSE and R² with the test-set count, in one aggregation."""
    err = F.col(prediction) - F.col(label)
    # The total sum of squares is n times the population variance, which Spark
    # accumulates with a numerically stable single-pass update.
    stats = scored.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
        F.count(F.lit(1)).alias("test_samples"))
    return stats.select("mae", "rmse", (F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
                        "test_samples")


def importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The forest's normalised impurity importances as percentages, largest first."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    total = sum(values) or 1.0
    rows = [(name, float(v) / total) for name, v in zip(FEATURES, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return (df.select("feature", F.round(F.col("importance") * 100, 2).alias("importance_pct"))
            .orderBy(F.desc("importance_pct"), "feature"))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted AQI (half-even to 2 places) and its health category per row."""
    scored = predict(model, features)
    rounded = F.bround(F.col("prediction"), 2)
    return scored.withColumn("ml_predicted_aqi", rounded).withColumn(
        "ml_category", aqi_category(F.col("ml_predicted_aqi"))).drop("prediction")
