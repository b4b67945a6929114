"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages with one label.  Every passage is encoded from
its byte classes and word repetition; gated attention, learned from document
labels alone, weighs the passages, and the weighted encoding is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from airshed.llm import words
from airshed.llm.labels import Fold, training_sample
from airshed.llm.tables import read


@dataclass(frozen=True)
class QualityModel:
    """Passage length in words, bounds of the labelled sample, network size and training steps."""

    passage_words: int = 64
    good_rows: int = 2500
    poor_rows: int = 2500
    hidden: int = 16
    gates: int = 8
    steps: int = 400
    bags_per_step: int = 256
    rate: float = 0.01
    seed: int = 5
    good_from: float = 0.3


def _byte_classes() -> np.ndarray:
    """Letters by case, digits, white space, non-ASCII bytes, and each punctuation mark by itself."""
    classes = np.full(256, 4, np.int32)
    for i, group in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9, 10, 11, 12, 13))):
        classes[list(group)] = i
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    classes[marks] = np.arange(5, 5 + len(marks))
    return classes


_CLASSES = _byte_classes()
N_CLASSES = int(_CLASSES.max()) + 1
N_FEATURES = N_CLASSES + 6


def passages(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and per text its first passage.  A text without words has one empty passage."""
    found = words.scan(texts)
    count = np.diff(found.first)
    bags = np.maximum(1, -(-count // length))
    first = np.concatenate([[0], np.cumsum(bags)])
    out = np.zeros((first[-1], N_FEATURES), np.float32)
    if not len(found.start):
        return out, first
    row = found.rows()
    passage = first[row] + (np.arange(len(row)) - found.first[row]) // length
    size = found.end - found.start
    n = np.bincount(passage, minlength=first[-1])
    some = np.maximum(n, 1)
    # Bytes of words only; each belongs to its word's passage.
    inside = np.repeat(found.start - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
    cell = np.repeat(passage * N_CLASSES, size) + _CLASSES[found.data[inside]]
    share = np.bincount(cell, minlength=first[-1] * N_CLASSES).reshape(-1, N_CLASSES)
    out[:, :N_CLASSES] = np.sqrt(share / np.maximum(1, share.sum(axis=1, keepdims=True)))
    code = words.hashes(found)
    for k in (1, 2, 3):
        same = np.zeros(len(code), bool)
        same[k:] = (code[k:] == code[:-k]) & (passage[k:] == passage[:-k])
        out[:, N_CLASSES + k - 1] = np.bincount(passage, same, first[-1]) / some
    out[:, N_CLASSES + 3] = np.bincount(passage, size, first[-1]) / some / 10
    out[:, N_CLASSES + 4] = np.bincount(passage, size == 1, first[-1]) / some
    out[:, N_CLASSES + 5] = np.minimum(n, length) / length
    return out, first


class AttentionNetwork:
    """Passage encoder, gated attention and document scorer in plain numpy."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, how: QualityModel):
        draw = np.random.default_rng(how.seed)
        self.mean, self.spread = mean, spread
        shapes = {"encode": (N_FEATURES + 1, how.hidden), "view": (how.hidden, how.gates), "gate": (how.hidden, how.gates),
                  "weigh": (how.gates,), "judge": (how.hidden + 1,)}
        self.weights = {k: draw.normal(0, 1 / np.sqrt(shape[0]), shape) for k, shape in shapes.items()}

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Document probabilities with all that the gradient needs."""
        w, bag = self.weights, np.repeat(np.arange(len(first) - 1), np.diff(first))
        x = np.column_stack([np.clip((features - self.mean) / self.spread, -5, 5), np.ones(len(features))])
        code = np.tanh(x @ w["encode"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-code @ w["gate"]))
        mark = (view * gate) @ w["weigh"]
        attention = np.exp(mark - np.maximum.reduceat(mark, first[:-1])[bag])
        attention /= np.add.reduceat(attention, first[:-1])[bag]
        document = np.add.reduceat(attention[:, None] * code, first[:-1])
        logit = document @ w["judge"][:-1] + w["judge"][-1]
        return {"x": x, "bag": bag, "code": code, "view": view, "gate": gate, "attention": attention,
                "document": document, "score": 1 / (1 + np.exp(-np.clip(logit, -30, 30)))}

    def gradient(self, at: dict[str, np.ndarray], first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w, bag = self.weights, at["bag"]
        error = (at["score"] - y) / len(y)
        pull = (error[:, None] * w["judge"][:-1])[bag]
        gain = (at["code"] * pull).sum(axis=1)
        mark = at["attention"] * (gain - np.add.reduceat(at["attention"] * gain, first[:-1])[bag])
        both = mark[:, None] * w["weigh"]
        view = both * at["gate"] * (1 - at["view"] ** 2)
        gate = both * at["view"] * at["gate"] * (1 - at["gate"])
        code = at["attention"][:, None] * pull + view @ w["view"].T + gate @ w["gate"].T
        return {"judge": np.append(at["document"].T @ error, error.sum()), "weigh": (at["view"] * at["gate"]).T @ mark,
                "view": at["code"].T @ view, "gate": at["code"].T @ gate,
                "encode": at["x"].T @ (code * (1 - at["code"] ** 2))}


def fit(bags: list[np.ndarray], y: np.ndarray, how: QualityModel = QualityModel()) -> AttentionNetwork:
    """Train on passage features per document with Adam."""
    rows = np.concatenate(bags) if bags else np.zeros((1, N_FEATURES))
    net, draw = AttentionNetwork(rows.mean(axis=0), rows.std(axis=0) + 0.02, how), np.random.default_rng(how.seed)
    fast, slow = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))
    for step in range(1, how.steps + 1 if bags else 1):
        chosen = draw.integers(0, len(bags), how.bags_per_step)
        first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in chosen])])
        at = net.forward(np.concatenate([bags[i] for i in chosen]), first)
        for k, g in net.gradient(at, first, y[chosen]).items():
            fast[k] += 0.1 * (g - fast[k])
            slow[k] += 0.001 * (g * g - slow[k])
            net.weights[k] -= how.rate * (fast[k] / (1 - 0.9 ** step)) / (np.sqrt(slow[k] / (1 - 0.999 ** step)) + 1e-8)
    return net


def train(docs: DataFrame, labels: DataFrame, fold: Fold, how: QualityModel = QualityModel()) -> AttentionNetwork:
    """Learn from a bounded sample of labelled rows outside the held-out fold.

    Without labelled rows of both classes every document scores about the same.
    """
    sample = training_sample(docs, labels, "quality", fold, {1: how.good_rows, 0: how.poor_rows})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                x, first = passages(part.column("text"), how.passage_words)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "y": part.column("y"),
                    "x": pa.array([x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())})

    rows = sorted(sample.mapInArrow(features, "doc_id long, y int, x binary").collect())
    return fit([np.frombuffer(r["x"], np.float32).reshape(-1, N_FEATURES) for r in rows],
               np.array([r["y"] for r in rows], float), how)


def quality_of(net: AttentionNetwork, how: QualityModel = QualityModel()) -> Callable[[str], Column]:
    """A function from a text column to its quality, 0 to 1; null and empty texts count as one empty passage."""
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = words.slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
            found = [net.forward(*passages(part.column("text"), how.passage_words))["score"] for part in parts]
            yield pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return scores


FOLD = Fold(5, 0)


def drop_poor(docs: DataFrame, labels: DataFrame, fold: Fold = FOLD, how: QualityModel = QualityModel()) -> DataFrame:
    """Keep the documents that score at least the limit, with all their columns unchanged.

    Repeated rows are judged alike.
    """
    return docs.where(quality_of(train(docs, labels, fold, how), how)("text") >= how.good_from)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every row of the ``documents`` table."""
    docs, how = read(spark, root, "documents"), QualityModel()
    score = quality_of(train(docs, read(spark, root, "labels"), FOLD, how), how)
    return (docs.select("doc_id", FOLD.holds().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= how.good_from).cast("int")))
