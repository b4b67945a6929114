"""Exact top-k inner-product search by columnar branch and bound.

Queries and candidates are dealt into blocks of bounded size, and each pair of
blocks is searched by one task.  Within it, scores grow dimension block by
dimension block; the mass that a vector has left bounds what it can still gain,
and candidates that can no longer reach the k-th best score are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from airshed.llm.tables import read

LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class Search:
    """``k`` results per query over vectors scaled to whole numbers, in blocks of rows and dimensions."""

    k: int = 10
    scale: int = 1024
    query_rows: int = 4096
    candidate_rows: int = 8192
    dimensions: int = 16


def _whole(table: pa.Table, how: Search) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(how.scale * flat.astype(np.float64)).reshape(table.num_rows, -1)


def _masses(x: np.ndarray, cuts: range) -> np.ndarray:
    """Norm of what each row has from each cut on."""
    return np.stack([np.sqrt((x[:, c:] ** 2).sum(axis=1)) for c in cuts])


def best_rows(query: np.ndarray, columns: list[np.ndarray], rows: np.ndarray, masses: np.ndarray,
              query_masses: np.ndarray, cuts: range, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be among the k best for one query, with their full scores."""
    if not len(cuts):
        return np.arange(len(rows)), np.zeros(len(rows))
    alive, score = np.arange(len(rows)), np.zeros(len(rows))
    least = -np.inf
    for i, cut in enumerate(cuts):
        part = columns[i] if len(alive) == len(rows) else columns[i][alive]
        score = score + part @ query[cut:cut + cuts.step]
        if i + 1 == len(cuts):
            break
        if i == 0 and len(rows) > k:
            lead = np.argpartition(-score, k - 1)[:k]
            least = (rows[lead] @ query).min()
        reach = score + masses[i + 1][alive] * query_masses[i + 1]
        stays = reach * (1 + 1e-9 * np.sign(reach)) + 1 >= least
        alive, score = alive[stays], score[stays]
    return alive, score


def _search(queries: pa.Table, candidates: pa.Table, how: Search) -> pa.Table:
    """The k best candidates of one block for each query of another."""
    found: list[tuple] = []
    if queries.num_rows and candidates.num_rows:
        q, c = _whole(queries, how), _whole(candidates, how)
        ids = candidates.column("vec_id").to_numpy()
        exact = np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * max(1, q.shape[1]) < 2.0 ** 53
        cuts = range(0, q.shape[1], how.dimensions)
        columns = [np.ascontiguousarray(c[:, at:at + how.dimensions]) for at in cuts]
        masses, query_masses = (_masses(x, cuts) if exact and len(cuts) else None for x in (c, q))
        big = None if exact else np.array([[int(x) for x in row] for row in c], object)
        for i, (own, key) in enumerate(zip(queries.column("vec_id").to_pylist(), queries.column("copy").to_pylist())):
            if exact:
                # One more than k, as the query's own row may be among them.
                at, score = best_rows(q[i], columns, c, masses, query_masses[:, i] if masses is not None else q[i],
                                      cuts, how.k + int((ids == own).sum()))
            else:
                at = np.arange(len(ids))
                score = np.clip(big @ np.array([int(x) for x in q[i]], object), LONG.min, LONG.max)
            other = ids[at] != own
            at, score = at[other], score[other].astype(np.int64)
            first = np.lexsort((ids[at], -score.astype(object) if not exact else -score))[:how.k]
            found += [(own, key, int(ids[at[j]]), int(score[j])) for j in first]
    return pa.table([pa.array(list(x), pa.int64()) for x in (zip(*found) if found else ((), (), (), ()))],
                    ["query_id", "copy", "vec_id", "score"])


def _usable(vectors: DataFrame) -> DataFrame:
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .withColumn("size", F.size("vector")))


def top_k(queries: DataFrame, candidates: DataFrame, how: Search = Search()) -> DataFrame:
    """The ``how.k`` candidates with the highest inner product for each query.

    Both tables have vec_id and embedding.  Components count as
    floor(``how.scale`` * x).  Returns query_id, rank from 1, vec_id and score,
    ties to the smaller vec_id; a query with fewer candidates has them all.  A
    row is no candidate of a query with its vec_id.

    Rows with a null vec_id, a null vector or a null or non-finite component take
    no part.  Vectors are compared with those of equal length only.  Repeated
    candidate rows are separate results; repeated queries are answered once.
    Scores beyond the long range stop at its ends.  Other columns are ignored.
    """
    asked = _usable(queries).withColumn("copy", F.xxhash64("vector")).dropDuplicates(["vec_id", "copy"])
    rows = _usable(candidates)
    n_asked, n_rows = (max(1, -(-df.count() // most)) for df, most in ((asked, how.query_rows), (rows, how.candidate_rows)))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Rows in ``n_own`` blocks, each sent to every block of the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))))

    keys = ["size", "asked_block", "row_block"]
    found = (dealt(asked, "asked_block", n_asked, "row_block", n_rows).groupBy(*keys)
             .cogroup(dealt(rows, "row_block", n_rows, "asked_block", n_asked).groupBy(*keys))
             .applyInArrow(lambda left, right: _search(left, right, how), "query_id long, copy long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= how.k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """Top ten of the whole ``embeddings`` table for each vector whose id is divisible by ``every``."""
    vectors = read(spark, root, "embeddings")
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors)
