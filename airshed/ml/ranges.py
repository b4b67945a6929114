"""Ranges around forest predictions that hold the true value with a stated probability.

A second forest, trained without every fourth training day, shows how far such a
forest errs on days it has not seen.  A prediction's range spans the usual errors of
predictions of similar height.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from airshed.ml import forest
from airshed.session import checkpoint_root

ERRORS = "prediction double, error double"
MOST_BANDS = 10
ERRORS_PER_BAND = 100     # fewer errors say too little about the ends of a range
ACCURACY = 10000


def held_out_errors(train_rows: DataFrame, params: forest.ForestParams = forest.ForestParams()) -> DataFrame:
    """Predictions for every fourth training day by a forest that was fitted on the others, and their errors."""
    number = F.datediff("day", F.lit(forest.EPOCH).cast("date"))
    held = F.pmod(number, F.lit(forest.TEST_MODULUS)) == 1     # 0 marks the test days
    fitted, unseen = train_rows.where(~held), train_rows.where(held)
    if fitted.isEmpty():
        return train_rows.sparkSession.createDataFrame([], ERRORS)
    scored = forest.predict(forest.train(fitted, params), unseen)
    return scored.select("prediction", (F.col("label") - F.col("prediction")).alias("error"))


def with_ranges(predicted: DataFrame, errors: DataFrame, train_rows: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Add ``lower`` and ``upper`` to rows with a ``prediction``.

    Predictions are put into up to ten bands of equally many ``errors``.  The range holds
    the middle ``coverage`` of the band's errors, and the prediction itself.  It stays
    within the training labels, and spans all of them when there are no errors to learn from.
    """
    if not 0 <= coverage <= 1:
        raise ValueError("coverage must lie between 0 and 1")
    checkpoint_root(predicted.sparkSession)
    bands = max(1, min(MOST_BANDS, errors.count() // ERRORS_PER_BAND))
    edges = errors.approxQuantile("prediction", [i / bands for i in range(1, bands)], 1 / ACCURACY) if bands > 1 else []

    def band() -> Column:
        return sum((F.when(F.col("prediction") > edge, 1).otherwise(0) for edge in edges), F.lit(0))
    ends = F.percentile_approx("error", [(1 - coverage) / 2, (1 + coverage) / 2], ACCURACY)
    usual = errors.groupBy(band().alias("band")).agg(ends.alias("ends"))
    labels = train_rows.agg(F.min("label").alias("lowest"), F.max("label").alias("highest")).checkpoint()
    lowest, highest = labels.select("lowest").scalar(), labels.select("highest").scalar()
    low = F.greatest(lowest, F.col("prediction") + F.col("ends")[0])
    high = F.least(highest, F.col("prediction") + F.col("ends")[1])
    return (predicted.withColumn("band", band()).join(usual, "band", "left")
            .withColumns({"lower": F.when(F.col("ends").isNull(), lowest).otherwise(F.least("prediction", low)),
                          "upper": F.when(F.col("ends").isNull(), highest).otherwise(F.greatest("prediction", high))})
            .drop("band", "ends"))
