"""How far the values that the forest scores stray from those it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from airshed.ml.features import POLLUTANTS
from airshed.session import checkpoint_root

PLACES = 6       # values that agree to this many decimal places are the same


def value_counts(rows: DataFrame, source: str) -> DataFrame:
    """Per pollutant and rounded value, how many of ``rows`` have it, in a column named ``source``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(p).alias("feature"), F.round(p, PLACES).alias("x")) for p in POLLUTANTS]))
    return rows.select(pairs.alias("pair")).groupBy("pair.feature", "pair.x").agg(F.count(F.lit(1)).alias(source))


def _running_counts(counts: DataFrame, sources: list[str]) -> DataFrame:
    """Replace each count by that of all values up to this one.

    The values are sorted over all partitions and summed within each.  The sums of
    earlier partitions come from one row per partition, so no task holds all values
    of a pollutant.
    """
    ordered = counts.orderBy("feature", "x").withColumn("part", F.spark_partition_id()).checkpoint()
    slices = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ordered.groupBy("feature", "part").agg(*[F.sum(s).alias(s) for s in sources]).select(
        "feature", "part", *[F.coalesce(F.sum(s).over(slices), F.lit(0)).alias(f"before_{s}") for s in sources])
    within = Window.partitionBy("feature", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    return (ordered.withColumns({s: F.sum(s).over(within) for s in sources}).join(earlier, ["feature", "part"])
            .select("feature", *[(F.col(s) + F.col(f"before_{s}")).alias(s) for s in sources]))


def input_drift(training: DataFrame, scored: dict[str, DataFrame]) -> DataFrame:
    """Per source of scoring inputs and pollutant, how its values compare with the training values.

    ``training`` and each table in ``scored`` have the pollutant columns.  Returns source,
    feature, stations (scoring values), both means, ``outside``, the share of scoring
    values beyond the training range, and ``distance``, the greatest difference between
    the two cumulative distributions (0: alike, 1: apart).  There is always a row per
    source and pollutant.
    """
    checkpoint_root(training.sparkSession)
    # Prefixed, so that a source may have any name.
    tables = {"of_training": training, **{f"of_{source}": rows for source, rows in scored.items()}}
    sources = list(tables)[1:]
    parts = [value_counts(rows, name).select("feature", "x", *[(F.col(name) if n == name else F.lit(0).cast("long")).alias(n) for n in tables])
             for name, rows in tables.items()]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    counts = counts.groupBy("feature", "x").agg(*[F.sum(n).alias(n) for n in tables]).checkpoint()

    def total(name: str) -> Column:
        return F.sum(name).alias(f"n_{name}")

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(F.col("x") * F.col(name)), F.sum(name)).alias(f"mean_{name}")
    trained = F.when(F.col("of_training") > 0, F.col("x"))
    totals = counts.groupBy("feature").agg(*[f(n) for n in tables for f in (total, mean)],
                                           F.min(trained).alias("lowest"), F.max(trained).alias("highest"))
    beyond = (F.col("x") < F.col("lowest")) | (F.col("x") > F.col("highest"))
    outside = counts.join(totals.select("feature", "lowest", "highest"), "feature").groupBy("feature").agg(
        *[F.sum(F.when(beyond, F.col(s)).otherwise(0)).alias(f"outside_{s}") for s in sources])
    apart = _running_counts(counts, list(tables)).join(totals.select("feature", *[f"n_{n}" for n in tables]), "feature").groupBy("feature").agg(
        *[F.max(F.abs(F.try_divide("of_training", "n_of_training") - F.try_divide(s, f"n_{s}"))).alias(f"distance_{s}") for s in sources])
    # Without any values a pollutant still has its rows.
    every = training.sparkSession.range(1).select(F.explode(F.array(*[F.lit(p) for p in POLLUTANTS])).alias("feature"))

    def row(source: str) -> Column:
        comparable = (F.col("n_of_training") > 0) & (F.col(f"n_of_{source}") > 0)
        return F.struct(F.lit(source).alias("source"), "feature", F.coalesce(f"n_of_{source}", F.lit(0)).alias("stations"),
                        F.col("mean_of_training").alias("training_mean"), F.col(f"mean_of_{source}").alias("scoring_mean"),
                        F.when(comparable, F.col(f"outside_of_{source}") / F.col(f"n_of_{source}")).alias("outside"),
                        F.when(comparable, F.col(f"distance_of_{source}")).alias("distance"))
    joined = every.join(totals, "feature", "left").join(outside, "feature", "left").join(apart, "feature", "left")
    return joined.select(F.inline(F.array(*[row(s) for s in scored])))
