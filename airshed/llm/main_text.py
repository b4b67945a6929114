"""Main text of web pages by gradient-boosted trees over DOM nodes.

The trees give each node the chance that it holds main text.  A node can only
hold some if its parent does, so the choice for a whole page is the likeliest one
under that rule, found by one pass up and one pass down the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.llm.html_examples import example_pages
from airshed.llm.html_tree import FEATURES, Node, Tree, features
from airshed.llm.tables import read

SLICE_CHARS = 4 << 20


@dataclass(frozen=True)
class TextModel:
    """Number of example pages, and number, depth and step of the boosted trees."""

    pages: int = 400
    trees: int = 15
    depth: int = 5
    step: float = 0.3
    seed: int = 3


@dataclass
class Forest:
    """Boosted trees as arrays: a leaf has no feature and holds a value."""

    weights: list[float]
    trees: list[np.ndarray]

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Probability of main text for each row of features."""
        total = np.zeros(len(x))
        for weight, tree in zip(self.weights, self.trees):
            at = np.zeros(len(x), np.int64)
            while (tree[at, 0] >= 0).any():
                feature, leaf = tree[at, 0].astype(np.int64), tree[at, 0] < 0
                below = x[np.arange(len(x)), feature] <= tree[at, 1]
                at = np.where(leaf, at, np.where(below, tree[at, 2], tree[at, 3]).astype(np.int64))
            total += weight * tree[at, 1]
        return 1 / (1 + np.exp(-2 * total))


def _as_array(tree: object) -> np.ndarray:
    """Rows of (feature, threshold, left, right) for a trained tree, (-1, value, 0, 0) for leaves."""
    rows: list[list[float]] = []

    def add(node: object) -> int:
        own = len(rows)
        rows.append([-1, node.prediction(), 0, 0])
        if node.subtreeDepth():
            split = node.split()
            rows[own] = [split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild())]
        return own

    add(tree._call_java("rootNode"))
    return np.array(rows)


def train(spark: SparkSession, how: TextModel = TextModel()) -> Forest:
    """Fit the trees on labelled example pages; a node is positive if main text is in or below it."""
    rows = []
    for html in example_pages(how.pages, how.seed):
        nodes = Tree(html).nodes
        holds = [x.label and bool(x.text()) for x in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            holds[nodes[i].parent] |= holds[i]
        rows += [[*map(float, x), float(y)] for x, y in zip(features(nodes), holds)]
    table = spark.createDataFrame(rows, [*FEATURES, "label"]).coalesce(1)
    model = GBTClassifier(maxIter=how.trees, maxDepth=how.depth, stepSize=how.step, seed=how.seed).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table).select("features", "label"))
    return Forest(list(model.treeWeights), [_as_array(tree) for tree in model.trees])


def decode(nodes: list[Node], chance: np.ndarray) -> list[bool]:
    """The likeliest choice of nodes in which each chosen node has a chosen parent."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    chosen, left = (-np.log(chance)).tolist(), (-np.log(1 - chance)).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        chosen[nodes[i].parent] += min(chosen[i], left[i])
        left[nodes[i].parent] += left[i]
    out = [chosen[0] < left[0]]
    for i in range(1, len(nodes)):
        out.append(out[nodes[i].parent] and chosen[i] < left[i])
    return out


def _texts(pages: list[str], forest: Forest) -> list[str]:
    trees = [Tree(html).nodes for html in pages]
    rows = [features(nodes) for nodes in trees]
    chance, at, out = forest.chance(np.array([x for page in rows for x in page], float)), 0, []
    for nodes in trees:
        keep = decode(nodes, chance[at:at + len(nodes)])
        at += len(nodes)
        blocks = (node.text() for node, kept in zip(nodes, keep) if kept)
        out.append("\n".join(block for block in blocks if block))
    return out


def extract(pages: DataFrame, forest: Forest) -> DataFrame:
    """Add the main text of ``html`` as ``text``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a newline in page order.  A null or empty html,
    and a page without main text, give an empty text.  Repeated rows give equal
    texts.  Other columns stay, and an earlier ``text`` column is replaced.
    """
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out: list[str] = []
            ready: list[str] = []
            size = 0
            for html in batch:
                ready.append(html.as_py() or "")
                size += len(ready[-1])
                if size > SLICE_CHARS:
                    out += _texts(ready, forest)
                    ready, size = [], 0
            yield pa.array(out + (_texts(ready, forest) if ready else []), pa.string())

    return pages.withColumn("text", texts("html"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return (extract(read(spark, root, "pages").select("page_id", "url", "html"), train(spark))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
