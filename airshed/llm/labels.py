"""Labelled training rows: which documents may be learned from, and a bounded sample of them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Fold:
    """Rows whose id hashes to ``held_out`` modulo ``parts`` are kept from training."""

    parts: int
    held_out: int

    def holds(self, doc_id: str = "doc_id") -> Column:
        """True for held-out rows; a row without an id is none."""
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % self.parts == self.held_out, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, fold: Fold, most: dict[int, int]) -> DataFrame:
    """About ``most[y]`` labelled documents of each class y: doc_id, text and y.

    The rows are drawn by a hash of their id, so a rerun draws the same, whatever
    the length of their texts.  Of several labels of one document the greatest
    counts.  Held-out rows and rows with a null label are not drawn.  Only the drawn
    ids are broadcast.
    """
    known = (labels.where(~fold.holds() & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col(label).cast("int")).alias("y")))
    counts = {y: n for y, n in known.groupBy("y").count().collect() if y in most}
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000))
    drawn = F.lit(False)
    for y, n in counts.items():
        drawn = drawn | ((F.col("y") == y) & (place < 1_000_000 * most[y] / n))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
            .join(F.broadcast(known.where(drawn)), "doc_id"))
