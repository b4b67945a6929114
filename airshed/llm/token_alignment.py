"""Alignment of two tokenizers over the same texts.

Both token sequences of a text end at byte offsets.  Merging the two sorted lists
of ends gives every pair of tokens that overlap, and the offsets where both end
cut them into groups.  The merge of a batch of texts is divided along diagonals
into pieces of equal work, however the tokens are spread over texts; pieces are
merged independently and joined at their borders.

How many documents link a pair of tokens is counted in two steps: per chunk of
texts within a task, then over all chunks.  Only the pairs of a chunk, not those
of each text, are shuffled.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from airshed.llm import token_files, words
from airshed.llm.tables import read, settle


@dataclass(frozen=True)
class Tokenizers:
    """Contents of a byte-level vocabulary (A) and of a sentence piece model (B), and sizes of the work.

    ``slice_bytes`` of text are merged at a time, in pieces of ``piece_ends`` token
    ends; token pairs are counted per ``chunk_bytes`` of text.
    """

    a: bytes
    b: bytes
    slice_bytes: int = 2 << 20
    piece_ends: int = 1 << 16
    chunk_bytes: int = 32 << 20


class Aligned(NamedTuple):
    """Tokens of a batch of texts: ids and each text's first token, for A and B; the overlapping
    pairs as token places in text order; and whether a group ends with a pair."""

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    closes: np.ndarray


def diagonals(a: np.ndarray, b: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many of the first ``at`` values of the merged lists come from ``a``, by binary search for all at once.

    Of equal values, that of ``a`` comes first.
    """
    low, high = np.maximum(at - len(b), 0), np.minimum(at, len(a))
    while (open_ := low < high).any():
        middle = (low[open_] + high[open_]) // 2
        more = a[middle] <= b[at[open_] - middle - 1]
        low[open_], high[open_] = np.where(more, middle + 1, low[open_]), np.where(more, high[open_], middle)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece_ends: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending lists of token ends of every pair of tokens that overlap, in text order."""
    at = np.append(np.arange(0, len(a) + len(b), piece_ends), len(a) + len(b))
    a_cut = diagonals(a, b, at)
    found, last = [], -1
    for i, i_to, j, j_to in zip(a_cut, a_cut[1:], at - a_cut, (at - a_cut)[1:]):
        ends = np.union1d(a[i:i_to], b[j:j_to])
        # A pair of equal ends may lie on both sides of a border.
        ends = ends[1:] if len(ends) and ends[0] == last else ends
        last = ends[-1] if len(ends) else last
        found.append((i + np.searchsorted(a[i:i_to], ends), j + np.searchsorted(b[j:j_to], ends)))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int),) * 2


def _encoded(text: str | None, a: token_files.Tokenizer, b: token_files.Tokenizer) -> tuple[list[int], list[int]]:
    """Tokens of a text with a space before it; none where either tokenizer changes its bytes."""
    if not text:
        return [], []
    spaced = " " + text
    ours, theirs = a.encode(spaced), b.encode(text)
    whole = spaced.encode()
    same = b"".join([a.tokens[i] for i in ours]) == whole == b"".join([b.tokens[i] for i in theirs])
    return (ours, theirs) if same else ([], [])


def align_texts(texts: list[str | None], a: token_files.Tokenizer, b: token_files.Tokenizer, piece_ends: int) -> Aligned:
    """Merge the token ends of a batch of texts as one pair of lists."""
    both = [[np.array(ids, np.int64) for ids in _encoded(text, a, b)] for text in texts]
    ids, first, ends = [], [], []
    for side, tokenizer in enumerate((a, b)):
        ids.append(np.concatenate([np.zeros(0, np.int64), *(row[side] for row in both)]))
        first.append(np.cumsum([0, *(len(row[side]) for row in both)]))
        ends.append(np.cumsum(tokenizer.lengths[ids[-1]]))
    a_at, b_at = overlaps(*ends, piece_ends)
    return Aligned(*ids, *first, a_at, b_at, ends[0][a_at] == ends[1][b_at])


def _written(found: Aligned, names: list[np.ndarray]) -> np.ndarray:
    """All tokens as text, group by group: ``a1,a2|b1;``.  ``names`` holds A's ids followed by a
    comma and by a bar, and B's followed by a comma and by a semicolon."""
    a_to, b_to = found.a_at[found.closes] + 1, found.b_at[found.closes] + 1
    out = np.empty(len(found.a) + len(found.b), object)
    for ids, inside, closing, to, others in ((found.a, *names[:2], a_to, np.append(0, b_to)), (found.b, *names[2:], b_to, a_to)):
        last = np.zeros(len(ids), bool)
        last[to - 1] = True
        text = inside[ids]
        text[last] = closing[ids[last]]
        out[np.arange(len(ids)) + others[np.cumsum(last) - last]] = text
    return out


def align(docs: DataFrame, how: Tokenizers) -> DataFrame:
    """Groups of tokens that cover the same bytes of each text: doc_id and groups, an array of (a, b) id lists.

    A text that is null, empty or changed by a tokenizer has no groups.  Repeated
    rows are aligned alike, an empty table gives an empty result, and other
    columns are ignored.
    """
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = token_files.byte_level(how.a), token_files.pieces(how.b)
        for batch in batches:
            for part in words.slices(batch, "text", how.slice_bytes):
                found = align_texts(part.column("text").to_pylist(), a, b, how.piece_ends)
                sides = [pa.ListArray.from_arrays(pa.array(np.append(0, at[found.closes] + 1), pa.int32()), pa.array(ids, pa.int32()))
                         for at, ids in ((found.a_at, found.a), (found.b_at, found.b))]
                first = np.searchsorted(found.a_at[found.closes], found.a_first)
                pairs = pa.StructArray.from_arrays(sides, ["a", "b"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pairs)], ["doc_id", "groups"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(groups, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>"))


def _per_text(found: Aligned, n_b: int, names: list[np.ndarray]) -> Iterator[tuple]:
    """Counts, group digest, and distinct linked pairs with their number, of each text of a batch."""
    text = _written(found, names)
    cut = np.searchsorted(found.a_at, found.a_first)
    groups = np.append(0, np.cumsum(found.closes))
    code = found.a[found.a_at] * n_b + found.b[found.b_at]
    for k, (i, i_to, j, j_to, x, x_to) in enumerate(zip(found.a_first, found.a_first[1:], found.b_first, found.b_first[1:], cut, cut[1:])):
        digest = hashlib.sha256(b"".join(text[i + j:i_to + j_to])[:-1]).hexdigest() if i < i_to else ""
        yield (i_to - i, j_to - j, groups[x_to] - groups[x], x_to - x, digest, *np.unique(code[x:x_to], return_counts=True))


def _chunks(batches: Iterator[pa.RecordBatch], how: Tokenizers) -> Iterator[pa.RecordBatch]:
    """A row per text, with its links packed as places in the chunk's list of pairs, and a row per chunk with that list."""
    a, b = token_files.byte_level(how.a), token_files.pieces(how.b)
    names = [np.array([b"%d%s" % (i, mark) for i in range(len(t.tokens))], object) for t, mark in ((a, b","), (a, b"|"), (b, b","), (b, b";"))]
    packer, number, rows, size = zstandard.ZstdCompressor(1), TaskContext.get().partitionId() << 32, [], 0

    def packed() -> Iterator[pa.RecordBatch]:
        pairs, docs = np.unique(np.concatenate([np.zeros(0, np.int64), *(r[6] for r in rows)]), return_counts=True)
        links = [packer.compress(np.concatenate([np.diff(np.searchsorted(pairs, r[6]), prepend=0), r[7]]).astype(np.int32).tobytes())
                 for r in rows]
        columns = [*zip(*(r[:6] for r in rows))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([number] * (len(rows) + 1), pa.int64()),
             *(pa.array([*column, None], kind) for column, kind in zip(columns, [*[pa.int64()] * 5, pa.string()])),
             pa.array([*links, None], pa.binary()), pa.array([*[None] * len(rows), pairs], pa.list_(pa.int64())),
             pa.array([*[None] * len(rows), docs], pa.list_(pa.int64()))],
            ["chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "pairs", "docs"])

    for batch in batches:
        for part in words.slices(batch, "text", how.slice_bytes):
            found = align_texts(part.column("text").to_pylist(), a, b, how.piece_ends)
            rows += [(doc_id, *row) for doc_id, row in zip(part.column("doc_id").to_pylist(), _per_text(found, len(b.tokens), names))]
            size += words.buffers(part.column("text"))[1][-1]
            if size >= how.chunk_bytes:
                yield from packed()
                number, rows, size = number + 1, [], 0
    if rows:
        yield from packed()


def _weigh(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up the corpus counts of the links of each text of a chunk."""
    order = np.argsort(pairs.column("place").to_numpy())
    count, best = pairs.column("n").to_numpy()[order], pairs.column("best").to_numpy()[order]
    unpack, sums = zstandard.ZstdDecompressor().decompress, []
    for row in texts.column("links").to_pylist():
        step, times = np.frombuffer(unpack(row), np.int32).astype(np.int64).reshape(2, -1)
        place = np.cumsum(step)
        sums.append((int(times @ best[place]), int(times @ count[place])))
    n_best, total = zip(*sums) if sums else ((), ())
    return (texts.drop_columns(["chunk", "links"]).append_column("n_best", pa.array(n_best, pa.int64()))
            .append_column("count_sum", pa.array(total, pa.int64())))


def link_statistics(docs: DataFrame, how: Tokenizers) -> DataFrame:
    """How two tokenizers meet in each text, and how common its links are in the corpus.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping token
    pairs), groups_sha256, n_best (links that no other pair with the same A token
    beats in documents) and count_sum (documents that hold each link's pair, over
    all links).

    A text that is null, empty or changed by a tokenizer has zeros and an empty
    digest.  Repeated rows count as documents of their own.  An empty table gives
    an empty result; other columns are ignored.
    """
    n_b = len(token_files.pieces(how.b).tokens)
    counts = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    rows = settle(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _chunks(batches, how), f"chunk long, {counts}, links binary, pairs array<long>, docs array<long>"))
    held = rows.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "pair"))
    held = held.select("chunk", "place", F.col("pair.pairs").alias("pair"), F.col("pair.docs").alias("n"))
    corpus = held.groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.expr(f"pair div {n_b}")))
    corpus = corpus.select("pair", "n", (F.col("n") == most).cast("long").alias("best"))
    weights = held.select("chunk", "place", "pair").join(corpus, "pair").select(F.col("chunk").alias("of"), "place", "n", "best")
    texts = rows.where("links is not null").drop("pairs", "docs")
    return texts.groupBy("chunk").cogroup(weights.groupBy("of")).applyInArrow(_weigh, f"{counts}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Link statistics of the whole ``documents`` table for the tokenizers in ``folder`` (default: TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    how = Tokenizers(*(token_files.file_bytes(spark, f"{folder}/{name}") for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    return link_statistics(read(spark, root, "documents"), how).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
