"""Connected components of a link table: union-find per task, then star contractions between tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from airshed.llm.tables import settle

LINKS_PER_TASK = 1_000_000


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one task by one link from each node to the least node that it reaches there."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    nodes = list(parent)
    yield pa.RecordBatch.from_pydict({"a": pa.array(nodes, pa.int64()), "b": pa.array(map(root, nodes), pa.int64())})


def _toward_least(links: DataFrame) -> DataFrame:
    """Pair every link with the least node next to its left end."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def _contract(stars: DataFrame) -> DataFrame:
    """Hang the neighbours of each node under the least of them, first the larger ones, then the smaller."""
    both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
    smaller = _toward_least(larger)
    return (smaller.select("a", F.col("least").alias("b"))
            .unionByName(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct())


def components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Root of each linked node: columns ``node`` and ``root``, the least node that it reaches.

    ``links`` has long columns a and b.  Each task first reduces a bounded number
    of links to a forest.  Where there is more than one task, contractions join
    the forests; the link count never grows, and the depth shrinks by a factor per
    pass.  Nodes without a link to another node are not in the result.
    """
    links = settle(links.where("a <> b").select("a", "b"))
    tasks = -(-links.count() // links_per_task)
    stars = settle(links.coalesce(max(1, tasks)).mapInArrow(_union_find, "a long, b long"))
    before = None
    while tasks > 1:
        stars = settle(_contract(stars.where("a <> b")))
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            stars = stars.unionByName(stars.select(F.col("b").alias("a"), "b").distinct())
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
