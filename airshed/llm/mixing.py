"""Mixing sources to target weights by fitting a word budget to document lengths.

Only counts of documents per source and exact length are planned with; one row
per distinct length, however many documents a source has.  Documents of equal
length are then taken in a seeded order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from airshed.llm.tables import free_name, read, settle, small_side


@dataclass(frozen=True)
class Mixture:
    """Source weights by code point order of their names (null last), the total budget and the repeat limit."""

    weights: tuple[int, ...] = (3, 1, 2)
    budget_percent: int = 150
    most_repeats: int = 2
    seed: int = 42


def n_words(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    squeezed = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(squeezed, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def _positions(sources: DataFrame) -> DataFrame:
    """Number sources from 0 in code point order, null last, over a distributed sort."""
    line = F.monotonically_increasing_id()
    ordered = settle(sources.orderBy(F.col("source").asc_nulls_last())
                     .withColumn("part", F.shiftright(line, 33)).withColumn("line", line.bitwiseAND(F.lit((1 << 33) - 1))))
    parts = (ordered.groupBy("part").agg(F.count("*").alias("n"))
             .withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")))
    return ordered.join(parts.drop("n"), "part").withColumn("position", F.col("before") + F.col("line"))


def share_budget(sources: DataFrame, how: Mixture) -> DataFrame:
    """Add each source's target words to a table of source and source_size.

    The budget is shared by weight.  A source whose share exceeds its repeat
    limit stops there and the rest is shared again, until no share is above.
    """
    weights = F.array(*[F.lit(float(w)) for w in how.weights])
    known = settle(_positions(sources).select(
        "source", "source_size", F.get(weights, (F.col("position") % len(how.weights)).cast("int")).alias("weight"),
        (F.col("source_size") * float(how.most_repeats)).alias("most")))
    budget = (known.agg(F.sum("source_size")).first()[0] or 0) * how.budget_percent / 100
    level, before = 0.0, None
    while level != before:
        full = F.col("most") <= F.col("weight") * level
        used, open_ = known.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (budget - (used or 0.0)) / open_ if open_ else level
    return known.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest below the budget.

    An even share of every length comes first, which keeps the mix of lengths.
    What remains is filled from the longest length down, and the last stretch by a
    bounded knapsack over the lengths that are left.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        if left <= lengths.max():
            break
        more = min(int(counts[i] - taken[i]), (left - int(lengths.max())) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    return taken + _knapsack(lengths, counts - taken, left)


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded subset sum: bit s of ``reached`` tells that the lengths seen so far can sum to s."""
    mask, reached, steps = (1 << (budget + 1)) - 1, 1, []
    for i in np.flatnonzero((counts > 0) & (lengths <= budget)):
        left, size = min(int(counts[i]), budget // int(lengths[i])), 1
        while left and not reached >> budget & 1:
            size = min(size, left)
            grown = (reached | reached << size * int(lengths[i])) & mask
            if grown != reached:
                steps.append((i, size, reached))
            reached, left, size = grown, left - size, size * 2
        if reached >> budget & 1:
            break
    at, taken = reached.bit_length() - 1, np.zeros(len(lengths), np.int64)
    for i, size, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += size
            at -= size * int(lengths[i])
    return taken


def _fit(one: pd.DataFrame, how: Mixture) -> pd.DataFrame:
    """Plan one source: whole rounds over all of its documents, then extra ones of each length."""
    lengths, counts = one["size"].to_numpy(), one["n"].to_numpy()
    total, target = int(one["source_size"].iloc[0]), float(one["target"].iloc[0])
    rounds = min(int(target // total), how.most_repeats) if total else 0
    extra = np.zeros(len(one), np.int64)
    if total and rounds < how.most_repeats:
        some = lengths > 0
        extra[some] = fit_counts(lengths[some], counts[some], round(target) - rounds * total)
    return one.assign(rounds=rounds, extra=extra)


def _cut(counts: DataFrame, by: str) -> DataFrame:
    """Where each group's running count reaches ``wanted``: the value there, and how many rows of it are still wanted."""
    upto = F.sum("n").over(Window.partitionBy("group").orderBy(by))
    return (counts.withColumn("before", upto - F.col("n")).where("before < wanted and wanted <= before + n")
            .select(F.col("group").alias("cut_group"), F.col(by).alias(f"cut_{by}"), (F.col("wanted") - F.col("before")).alias("wanted")))


def _choose(rows: DataFrame) -> DataFrame:
    """Take the ``extra`` first of each group's ``n`` documents, in draw order.

    The cut is found from counts, first of ranges of draws, then of the draws in
    the range that holds it.  Only documents that share the draw at the cut are
    ranked.
    """
    rows = settle(rows.withColumn("range", F.shiftright("draw", 56)))
    partial = rows.where("extra between 1 and n - 1")
    ranges = small_side(settle(_cut(partial.groupBy("group", F.col("extra").alias("wanted"), "range").agg(F.count("*").alias("n")), "range")))
    inside = partial.join(ranges, (F.col("group") == F.col("cut_group")) & (F.col("range") == F.col("cut_range")))
    cuts = small_side(settle(_cut(inside.groupBy("group", "wanted", "draw").agg(F.count("*").alias("n")), "draw")))
    placed = rows.join(cuts, F.col("group") == F.col("cut_group"), "left")
    at_cut = F.coalesce(F.col("draw") == F.col("cut_draw"), F.lit(False))
    clear = placed.where(~at_cut).withColumn("chosen", F.coalesce(F.col("draw") < F.col("cut_draw"), F.col("extra") > 0))
    tied = (placed.where(at_cut).withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy("doc_id")))
            .withColumn("chosen", F.col("rank") <= F.col("wanted")))
    keep = ["doc_id", "source", "size", "source_size", "target",
            (F.col("rounds") + F.col("chosen").cast("int")).alias("copies"), "draw"]
    return clear.select(*keep).unionByName(tied.select(*keep))


def _draw(how: Mixture) -> Column:
    """A seeded number for each document; only equal rows share one."""
    return F.xxhash64(F.lit(how.seed), F.col("doc_id").cast("long"), "source", "text")


def _mixed(docs: DataFrame, how: Mixture) -> DataFrame:
    """The columns of ``mix`` and each document's draw."""
    rows = settle(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", n_words().alias("size"),
                              _draw(how).alias("draw")))
    lengths = settle(rows.groupBy("source", "size").agg(F.count("*").alias("n")))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    shares = share_budget(sources, how).withColumnRenamed("source", "of")
    plan = settle(lengths.join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("of").groupBy("source")
                  .applyInPandas(lambda one: _fit(one, how), "source string, size long, n long, source_size long, "
                                 "target double, rounds int, extra long")
                  .withColumn("group", F.monotonically_increasing_id())
                  .withColumnsRenamed({"source": "of", "size": "length"}))
    return _choose(rows.join(small_side(plan), F.col("source").eqNullSafe(F.col("of"))
                             & (F.col("size") == F.col("length"))).drop("of", "length"))


def mix(docs: DataFrame, how: Mixture = Mixture()) -> DataFrame:
    """Decide how often the mix repeats each document.

    Returns doc_id, source, size (words of the text), source_size, target and
    copies.  Sources in code point order, null last, share ``how.budget_percent``
    per cent of all words by weight, each up to ``how.most_repeats`` times its own
    size.  A source is taken whole as often as it fits; the remaining words come
    from a seeded choice fitted to the budget.

    Null and empty texts have size 0 and no extra copies.  Repeated rows are
    separate documents.  An empty table gives an empty result; other columns are
    ignored.
    """
    return _mixed(docs, how).drop("draw")


def mixed_documents(docs: DataFrame, how: Mixture = Mixture()) -> DataFrame:
    """The documents that the mix takes, with all their columns, and how often each is repeated.

    The number is in ``copies``, or ``copies_`` where the documents have a column of
    that name.
    """
    taken = settle(_mixed(docs, how).groupBy(F.col("draw").alias("taken_draw"))
                   .agg(F.max("copies").alias("most"), F.min("copies").alias("fewest"), F.sum("copies").alias("total"),
                        F.count("*").alias("n")).where("most > 0")
                   .select("taken_draw", "most", "fewest", F.expr("total - n * fewest").alias("more")))
    # The document travels as one column, so its own column names meet no others.
    drawn = docs.select(F.struct("*").alias("document"), _draw(how).alias("draw"))
    alike = drawn.join(taken.where("fewest = most"), F.col("draw") == F.col("taken_draw")).withColumn("copies", F.col("most"))
    place = F.row_number().over(Window.partitionBy("taken_draw").orderBy("taken_draw"))
    # Equal rows of which only some are taken once more.
    split = (drawn.join(small_side(taken.where("fewest < most")), F.col("draw") == F.col("taken_draw"))
             .withColumn("copies", F.col("fewest") + (place <= F.col("more")).cast("int"))
             .where("copies > 0"))
    return alike.select("document", "copies").unionByName(split.select("document", "copies")).select(
        "document.*", F.col("copies").alias(free_name(docs, "copies")))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each row of the whole ``documents`` table."""
    return (mix(read(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "source", "copies"))
