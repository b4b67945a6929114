"""Benchmark contamination: documents streamed through a suffix automaton of test items.

The automaton knows every word sequence of the items.  Reading a document, it
keeps the longest suffix that occurs in an item; where that suffix ends in a
whole window, the window's words are contaminated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.llm import words
from airshed.llm.tables import read, settle

#: Everything in ASCII but letters and digits separates words.
NOT_ALPHANUMERIC = words.byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass(frozen=True)
class Limits:
    """Length of a matching window, the covered share from which a document goes, and words per automaton."""

    window: int = 10
    most_covered: float = 0.8
    automaton_words: int = 500_000


@dataclass
class Automaton:
    """Generalised suffix automaton over word codes.

    ``marks`` gives, for the state that a window ends in, the window's length and
    items; ``marked`` leads from a state to its nearest marked suffix state.
    """

    vocabulary: np.ndarray
    pairs: np.ndarray
    shortest: int
    follow: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    marks: dict[int, dict[int, set]] = field(default_factory=dict)
    marked: list[int] = field(default_factory=list)

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.follow.append(follow)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, code: int, goal: int) -> int:
        """The state for what ``state`` followed by ``code`` spells, cloned out of ``goal`` if that spells more."""
        if self.length[goal] == self.length[state] + 1:
            return goal
        clone = self._state(self.length[state] + 1, dict(self.follow[goal]), self.link[goal])
        self.link[goal] = clone
        while state >= 0 and self.follow[state].get(code) == goal:
            self.follow[state][code] = clone
            state = self.link[state]
        return clone

    def add(self, last: int, code: int) -> int:
        """Extend an item that has led to ``last`` by one word."""
        if code in self.follow[last]:
            return self._split(last, code, self.follow[last][code])
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and code not in self.follow[state]:
            self.follow[state][code] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, code, self.follow[state][code])
        return new

    def step(self, state: int, matched: int, code: int) -> tuple[int, int]:
        """Read a word: the state and length of the longest suffix that some item contains."""
        while state and code not in self.follow[state]:
            state = self.link[state]
            matched = self.length[state]
        goal = self.follow[state].get(code)
        return (goal, matched + 1) if goal is not None else (0, 0)

    def windows(self, codes: list[int]) -> Iterator[tuple[int, int, set]]:
        """Every window that ends in a word of a document: its bounds and its items."""
        state = matched = 0
        for at, code in enumerate(codes):
            state, matched = self.step(state, matched, code)
            found = self.marked[state]
            while found > 0:
                for size, items in self.marks[found].items():
                    if size <= matched:
                        yield at + 1 - size, at + 1, items
                found = self.marked[self.link[found]]


def build(items: list[tuple[object, str | None]], window: int) -> Automaton:
    """The automaton of (id, text) items; without words in them it matches nothing."""
    found = words.scan(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
    vocabulary, codes = np.unique(words.hashes(found), return_inverse=True)
    if not len(codes):
        return Automaton(np.zeros(1, np.uint64), np.zeros(0, np.int64), window, marked=[-1])
    sizes = np.diff(found.first)
    inner = np.diff(found.rows()) == 0
    pairs = np.unique((codes[:-1] * len(vocabulary) + codes[1:])[inner])
    machine = Automaton(vocabulary, pairs, int(min(window, sizes[sizes > 0].min())))
    spelled = [codes[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:])]
    for sequence in spelled:
        last = 0
        for code in sequence:
            last = machine.add(last, code)
    for (item, _), sequence in zip(items, spelled):
        size, state, matched = min(window, len(sequence)), 0, 0
        for at, code in enumerate(sequence):
            state, matched = machine.step(state, matched, code)
            if at + 1 >= size:
                # The suffix of window length may belong to a state further up.
                own = state
                while machine.length[machine.link[own]] >= size:
                    own = machine.link[own]
                machine.marks.setdefault(own, {}).setdefault(size, set()).add(item)
    machine.marked = [-1] * len(machine.length)
    for state in sorted(range(1, len(machine.length)), key=machine.length.__getitem__):
        machine.marked[state] = state if state in machine.marks else machine.marked[machine.link[state]]
    return machine


def matches(texts: pa.Array, machine: Automaton) -> tuple[words.Words, np.ndarray, dict[int, set]]:
    """Words of the texts, which of them are inside a window, and the items found in each text."""
    found = words.scan(texts, NOT_ALPHANUMERIC)
    code = words.hashes(found)
    at = np.minimum(np.searchsorted(machine.vocabulary, code), len(machine.vocabulary) - 1)
    known = machine.vocabulary[at] == code
    row = found.rows()
    hit, items = np.zeros(len(code), bool), {}
    # Only runs of words that follow each other in some item can hold a window.
    joined = known[:-1] & known[1:] & (row[:-1] == row[1:])
    joined[joined] = np.isin((at[:-1] * len(machine.vocabulary) + at[1:])[joined], machine.pairs)
    breaks = np.flatnonzero(np.concatenate([[True], ~joined])) if len(code) else np.zeros(0, np.int64)
    ends = np.append(breaks[1:], len(code))
    long_enough = (ends - breaks >= machine.shortest) & known[breaks]
    for low, high in zip(breaks[long_enough].tolist(), ends[long_enough].tolist()):
        for start, end, ids in machine.windows(at[low:high].tolist()):
            hit[low + start:low + end] = True
            items.setdefault(int(row[low]), set()).update(ids)
    return found, hit, items


def _blocks(benchmark: DataFrame, most_words: int) -> Iterator[list[tuple]]:
    """Items in lists of bounded total length, read one after the other."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        n = len(text or "") // 2 + 1
        if block and size + n > most_words:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += n
    yield block


def _scan(docs: DataFrame, benchmark: DataFrame, limits: Limits,
          read_batch: Callable[[pa.RecordBatch, Automaton], pa.RecordBatch], schema: str) -> DataFrame:
    """Pass documents by the automaton of each block of items; more than one block settles in between."""
    for i, block in enumerate(_blocks(benchmark, limits.automaton_words)):
        shared = docs.sparkSession.sparkContext.broadcast(build(block, limits.window))
        docs = settle(docs) if i else docs

        def scan_all(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in words.slices(batch, "text"):
                    yield read_batch(part, shared.value)

        docs = docs.mapInArrow(scan_all, schema)
    return docs


def _mark(part: pa.RecordBatch, machine: Automaton) -> pa.RecordBatch:
    found, hit, items = matches(part.column("text"), machine)
    row, bounds = found.rows(), found.first
    spans = []
    for i, old in enumerate(part.column("hits").to_pylist()):
        own = np.flatnonzero(hit[bounds[i]:bounds[i + 1]]) if i in items else ()
        spans.append(sorted(set(old).union(own)) if old else list(own))
    ids = [sorted({*old, *(x for x in items.get(i, ()) if x is not None)})
           for i, old in enumerate(part.column("items").to_pylist())]
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), part.column("text"), pa.array(np.bincount(row, minlength=part.num_rows), pa.int64()),
         pa.array(spans, pa.list_(pa.int64())), pa.array(ids, pa.list_(pa.int64()))],
        ["doc_id", "text", "n_words", "hits", "items"])


def contamination(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Words of each document that lie in a benchmark window: doc_id, n_words, hits and items.

    A window is ``limits.window`` consecutive words of an item, or the whole of a
    shorter item.  ``hits`` lists the positions of contaminated words and
    ``items`` the ids of the items whose windows occur, ascending.

    Null and empty texts have no words, on either side.  Repeated rows give
    repeated results.  Items without an id count as hits but are not listed.  An
    empty benchmark hits nothing.  Other columns are ignored.
    """
    none = F.array().cast("array<bigint>")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.lit(0).cast("long").alias("n_words"), none.alias("hits"), none.alias("items"))
    benchmark = benchmark.withColumn("item_id", F.col("item_id").cast("long"))
    no_items = benchmark.sparkSession.createDataFrame([(None, " ")], "item_id long, text string")
    # The closing item matches no ordinary text, so an empty benchmark still counts words.
    return _scan(rows, benchmark.select("item_id", "text").unionByName(no_items), limits, _mark,
                 "doc_id long, text string, n_words long, hits array<long>, items array<long>").drop("text")


def _cut(part: pa.RecordBatch, machine: Automaton, limits: Limits) -> pa.RecordBatch:
    """Remove contaminated spans until none is left; drop documents that are mostly contaminated."""
    texts, keep = part.column("text"), np.ones(part.num_rows, bool)
    total = removed = None
    while True:
        found, hit, items = matches(texts, machine)
        if total is None:
            total, removed = np.diff(found.first), np.zeros(part.num_rows, np.int64)
        if not items:
            break
        new = texts.to_pylist()
        for i in items:
            low, high = found.first[i], found.first[i + 1]
            removed[i] += hit[low:high].sum()
            text, at, pieces = new[i].encode(), 0, []
            base = words.buffers(texts)[1][i]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[low:high], [False]]).astype(np.int8)))
            for a, b in edges.reshape(-1, 2):
                pieces.append(text[at:found.start[low + a] - base])
                at = int(found.end[low + b - 1] - base)
            new[i] = b"\n".join([*pieces, text[at:]]).decode()
            keep[i] = removed[i] <= limits.most_covered * total[i]
        texts = pa.array(new, pa.string())
    at = part.schema.get_field_index("text")
    return part.set_column(at, part.schema.field(at), texts.cast(part.schema.field(at).type)).filter(pa.array(keep))


def decontaminate(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Documents without their contaminated spans, all columns kept.

    A span goes if it is as long as a window; a document goes if spans cover more
    than ``limits.most_covered`` of its words.  Other texts stay as they are.
    """
    def cut(rows: DataFrame) -> DataFrame:
        return _scan(rows, benchmark, limits, lambda part, machine: _cut(part, machine, limits), docs.schema)

    clean = cut(docs)
    if sum(1 for _ in _blocks(benchmark, limits.automaton_words)) > 1:
        # A cut by one automaton can bring words together that another one knows.
        clean = settle(clean)
        while not contamination(clean, benchmark, limits).where(F.size("hits") > 0).isEmpty():
            clean = settle(cut(clean))
    return clean


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by the ``benchmark`` items."""
    ids = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return (contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
            .select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
                    (F.size("hits") > 0).alias("contaminated")))
