"""Near-duplicate grouping with SuperMinHash signatures, banding and verified links.

Texts with equal shingle sets collapse into one class first, so a text copied a
million times is compared once.  Classes that share a band of their signatures
become candidates through the first and last class of the band in four orders.
Links are confirmed on full shingle sets.  Where a band still holds classes of
several components, those outside its largest component are then compared with
all of its classes, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from airshed.llm import shingles, words
from airshed.llm.components import components
from airshed.llm.tables import read, settle, small_side


#: Turns of a node's bits that order nodes by partition, by row, and by the low bits of either.
ORDERS = (0, 40, 58, 28)

#: Shingles in one side of a block, where each class counts as at least CLASS_COST of them.
BLOCK_SHINGLES = 1 << 20
CLASS_COST = 1 << 10


@dataclass(frozen=True)
class Similarity:
    """When two texts count as near duplicates, and how finely candidates are searched.

    A pair at the threshold shares a band of four slots with probability
    1 - (1 - 0.75^4)^32, all but five in a million.
    """

    width: int = 5
    percent: int = 75
    bands: int = 32
    band_slots: int = 4

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_estimate(self) -> float:
        """Five standard errors of the signature estimate below the threshold."""
        share = self.percent / 100
        return share - 5 * (share * (1 - share) / self.slots) ** 0.5


def _sketch(batches: Iterator[pa.RecordBatch], how: Similarity) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, "text"):
            sets = shingles.shingle_sets(part.column("text"), how.width)
            marks = shingles.prints(shingles.super_minhash(sets, how.slots))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "row_key": part.column("row_key"),
                "n_shingles": pa.array(np.diff(sets.first), pa.int64()),
                "set_key": pa.array(shingles.set_keys(sets), pa.binary()),
                "bands": pa.array([row.tobytes() for row in marks], pa.binary()),
                "signature": pa.array([row.tobytes() for row in marks.astype(np.uint8)], pa.binary())})


def _sets(batches: Iterator[pa.RecordBatch], how: Similarity) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, "text"):
            sets = shingles.shingle_sets(part.column("text"), how.width)
            yield pa.RecordBatch.from_pydict({
                "row_key": part.column("row_key"),
                "set_key": pa.array(shingles.set_keys(sets), pa.binary()),
                "shingles": pa.ListArray.from_arrays(pa.array(sets.first, pa.int32()),
                                                     pa.array(sets.values.view(np.int64)))})


def _alike(batches: Iterator[pa.RecordBatch], how: Similarity) -> Iterator[pa.RecordBatch]:
    """Compare each node with the hubs of one band and keep the pairs whose signatures agree often enough."""
    def signatures(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, how.slots)

    for batch in batches:
        hubs = batch.column("hubs")
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(hubs))
        hub, hub_signature = hubs.flatten().flatten()
        node, hub = batch.column("node").to_numpy()[row], hub.to_numpy()
        estimate = (signatures(batch.column("signature"))[row] == signatures(hub_signature)).mean(axis=1)
        kept = (estimate >= how.least_estimate) & (node != hub)
        yield pa.RecordBatch.from_pydict({
            "a": pa.array(np.minimum(node, hub)[kept]), "b": pa.array(np.maximum(node, hub)[kept]),
            "estimate": pa.array(estimate[kept])})


def _spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Places of all entries of several spans, one span after the other."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _joining(block: pa.Table, how: Similarity) -> pa.Table:
    """Links that join components: each ``outside`` class of a block against all of its classes, on full sets.

    Linked sets share at least ``how.percent`` per cent of either one.  Sort both by how
    rare their shingles are in the block.  What follows the first ``head`` shingles of a
    set is less than that share, so linked sets have a shingle in common within their
    heads, and only such classes are compared in full.  Text that fills a band without
    making links is common and comes last.
    """
    root, sets = block.column("root").to_numpy().copy(), block.column("shingles").combine_chunks()
    size = pc.list_value_length(sets).to_numpy().astype(np.int64)
    first = np.cumsum(size) - size
    known, code = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    owner = np.repeat(np.arange(len(size)), size)
    code = code[np.lexsort((code, np.bincount(code, minlength=len(known))[code], owner))]
    head = size - -(-how.percent * size // 100) + 1
    heads = _spans(first, head)
    by_code = np.argsort(code[heads], kind="stable")
    holder = owner[heads][by_code]
    start = np.searchsorted(code[heads][by_code], np.arange(len(known) + 1))
    own, links = np.zeros(len(known), bool), []
    for i in np.flatnonzero(block.column("outside").to_numpy()):
        rare = code[first[i]:first[i] + head[i]]
        meets = np.zeros(len(size), bool)
        meets[holder[_spans(start[rare], start[rare + 1] - start[rare])]] = True
        near = np.flatnonzero(meets & (root != root[i]))
        if not len(near):
            continue
        mine = code[first[i]:first[i] + size[i]]
        own[mine] = True
        shared = np.add.reduceat(own[code[_spans(first[near], size[near])]], np.cumsum(size[near]) - size[near], dtype=np.int64)
        own[mine] = False
        linked = near[100 * shared >= how.percent * (size[near] + size[i] - shared)]
        for other in np.unique(root[linked]):
            links.append((root[i], other))
            root[root == other] = root[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def _renamed(df: DataFrame, end: str, *names: str) -> DataFrame:
    return df.select(F.col("node").alias(end), *[F.col(n).alias(f"{n}_{end}") for n in names])


def _rotated(name: str, bits: int) -> Column:
    """Bits of a long moved round: another order of the same nodes, undone by the remaining turn."""
    return F.shiftleft(name, bits).bitwiseOR(F.shiftrightunsigned(name, 64 - bits)) if bits else F.col(name)


def _members(classes: DataFrame, how: Similarity) -> DataFrame:
    """Each class once for each of its bands: node and bucket, the band's key."""
    band = F.explode(F.sequence(F.lit(0), F.lit(how.bands - 1))).alias("band")
    size = 2 * how.band_slots
    return (classes.select("node", "bands", band)
            .select("node", F.xxhash64("band", F.expr(f"substring(bands, band * {size} + 1, {size})")).alias("bucket")))


def _shared_bands(classes: DataFrame, how: Similarity) -> DataFrame:
    """Buckets of more than one class: their number ``n`` and the ends of each order."""
    ends = [f(_rotated("node", bits)).alias(f"{name}_{bits}") for bits in ORDERS for name, f in (("low", F.min), ("high", F.max))]
    return _members(classes, how).groupBy("bucket").agg(*ends, F.count("*").alias("n")).where("n > 1")


def _candidates(classes: DataFrame, shared: DataFrame, how: Similarity) -> DataFrame:
    """Pairs of classes that share a band and look alike by signature: a < b and the estimate.

    Signatures are fetched by node, once for each band that a node is in or is a
    hub of, so a class with very many partners is no hot key.
    """
    named = [_rotated(f"{name}_{bits}", -bits % 64) for bits in ORDERS for name in ("low", "high")]
    signatures = classes.select("node", "signature")
    hubs = (shared.select("bucket", F.explode(F.array_distinct(F.array(*named))).alias("node"))
            .join(signatures, "node").groupBy("bucket").agg(F.collect_list(F.struct("node", "signature")).alias("hubs")))
    return (_members(classes, how).join(hubs, "bucket").join(signatures, "node").select("node", "signature", "hubs")
            .mapInArrow(lambda x: _alike(x, how), "a long, b long, estimate double").distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, how: Similarity) -> DataFrame:
    """Pairs whose full shingle sets overlap enough."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    either = F.size("shingles_a") + F.size("shingles_b") - F.col("shared")
    return (pairs.select("a", "b").join(_renamed(sets, "a", "shingles"), "a")
            .join(_renamed(sets, "b", "shingles"), "b").withColumn("shared", shared)
            .where(100 * F.col("shared") >= how.percent * either).select("a", "b"))


def _rooted(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs whose ends are not yet in one component."""
    root: dict[str, Column] = {end: F.coalesce(f"root_{end}", end) for end in "ab"}
    return (pairs.join(_renamed(roots, "a", "root"), "a", "left").join(_renamed(roots, "b", "root"), "b", "left")
            .where(root["a"] != root["b"]).select("a", "b"))


def _full_sets(docs: DataFrame, classes: DataFrame, nodes: DataFrame, how: Similarity) -> DataFrame:
    """Shingle sets of some nodes, read again from one text of each class."""
    wanted = small_side(settle(classes.join(nodes, "node", "left_semi")
                               .select("node", F.col("first_row").alias("row_key"), "set_key")))
    texts = docs.join(wanted.select("row_key").distinct(), "row_key", "left_semi")
    return settle(texts.mapInArrow(lambda x: _sets(x, how), "row_key long, set_key binary, shingles array<long>")
                  .join(wanted, ["row_key", "set_key"]).select("node", "shingles").dropDuplicates(["node"]))


def _missed(docs: DataFrame, classes: DataFrame, shared: DataFrame, roots: DataFrame, how: Similarity) -> DataFrame:
    """Links between components that share a band but were not joined through its hubs.

    Two classes of different components are never both in the band's largest
    one, so comparing the classes outside it with all classes covers every pair.
    Up to three classes are all compared with the hubs already.
    """
    crowded = small_side(settle(shared.where("n > 3").select("bucket")))
    cost = F.greatest("n_shingles", F.lit(CLASS_COST)).alias("cost")
    members = settle(_members(classes, how).join(crowded, "bucket").join(roots, "node", "left")
                     .join(classes.select("node", cost), "node")
                     .select("node", "bucket", F.coalesce("root", "node").alias("root"), "cost"))
    blocks = (members.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("cost").alias("cost"))
              .groupBy("bucket").agg(F.count("*").alias("roots"), F.sum("cost").alias("cost"),
                                     F.max(F.struct("n", "cost", "root")).alias("largest"))
              .where("roots > 1")
              .select("bucket", F.col("largest.root").alias("largest"),
                      F.ceil(F.col("cost") / BLOCK_SHINGLES).alias("n_all"),
                      F.ceil((F.col("cost") - F.col("largest.cost")) / BLOCK_SHINGLES).alias("n_outside")))
    open_ = settle(members.drop("cost").join(small_side(settle(blocks)), "bucket"))
    sets = _full_sets(docs, classes, open_.select("node").distinct(), how)

    def side(rows: DataFrame, outside: bool, own: str, other: str) -> DataFrame:
        """Copies of one side's rows, one for each block of the other side."""
        return rows.select("node", "root", "bucket", F.lit(outside).alias("outside"),
                           F.pmod(F.xxhash64("node"), own).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    rows = side(open_.where("root <> largest"), True, "n_outside", "n_all").unionByName(side(open_, False, "n_all", "n_outside"))
    return (rows.join(sets, "node").select("bucket", "n_all", "n_outside", "root", "outside", "shingles")
            .groupBy("bucket", "n_all", "n_outside").applyInArrow(lambda block: _joining(block, how), "a long, b long"))


def _links(docs: DataFrame, classes: DataFrame, how: Similarity) -> DataFrame:
    """Components of classes: node and root.

    Each class is first tested against its most similar candidate.  What those
    links leave apart is then tested pair by pair, so no candidate goes untested
    unless its ends are already in one component.  Last come the pairs that share
    a band but were no candidates.
    """
    shared = settle(_shared_bands(classes, how))
    pairs = settle(_candidates(classes, shared, how))
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = _full_sets(docs, classes, ends, how)
    best = (pairs.select("a", "b", "estimate", F.explode(F.array("a", "b")).alias("node"))
            .groupBy("node").agg(F.max(F.struct("estimate", "a", "b")).alias("best"))
            .select("best.a", "best.b").distinct())
    roots = components(_confirmed(best, sets, how))
    late = _confirmed(_rooted(pairs, roots), sets, how)
    known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    roots = components(known.union(late))
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
                      .union(_missed(docs, classes, shared, roots, how)))


def _row_key() -> Column:
    """Key of a row by id and text, also where the id is null."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _grouped(docs: DataFrame, how: Similarity) -> DataFrame:
    """The columns of ``near_duplicates`` and each row's key."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _row_key().alias("row_key"))
    sketches = settle(docs.mapInArrow(
        lambda x: _sketch(x, how),
        "doc_id long, row_key long, n_shingles long, set_key binary, bands binary, signature binary"))
    classes = settle(sketches.where("n_shingles > 0").groupBy("set_key", "bands", "signature")
                     .agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("first_row"),
                          F.first("n_shingles").alias("n_shingles"))
                     .withColumn("node", F.monotonically_increasing_id()))
    roots = _links(docs, classes, how)
    named = (classes.select("node", "set_key", "first_id", "first_row").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"), F.min("first_row").alias("least_row"))
    groups = named.join(least, "root").select("set_key", "component_id", "least_row")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    chosen = F.col("doc_id").isNotNull() | (F.col("n_shingles") == 0) | (F.col("row_key") == F.col("least_row"))
    return (sketches.select("doc_id", "row_key", "n_shingles", "set_key").join(groups, "set_key", "left")
            .withColumn("component_id", component)
            .select("row_key", "doc_id", "n_shingles", "component_id",
                    (F.col("doc_id").eqNullSafe(F.col("component_id")) & chosen).alias("kept")))


def near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Group near-duplicate documents: doc_id, n_shingles, component_id and kept.

    Two texts are linked if their sets of distinct ``how.width``-word shingles,
    A-Z lower-cased, overlap by at least ``how.percent`` per cent of their union.
    A text with fewer words has one shingle, its whole word sequence.
    ``component_id`` is the least doc_id that a row reaches over links, its own
    included; ``kept`` marks the rows with that doc_id.

    Null and empty texts have no shingles and stay alone.  Repeated rows are
    equal texts and share a component.  Rows that share a doc_id but not a text
    are separate.  A group in which no row has a doc_id has a null component, and
    one of its texts is kept.  Other columns are ignored.
    """
    return _grouped(docs, how).drop("row_key")


def drop_near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Keep one document of each near-duplicate group, with all columns; of exact repeats of a row, one stays."""
    kept = _grouped(docs, how).where("kept").select(F.col("row_key").alias("kept_row")).distinct()
    # The document travels as one column, so its own column names meet no others.
    rows = docs.select(F.struct("*").alias("document"), "doc_id", _row_key().alias("row_key"))
    return (rows.join(kept, F.col("row_key") == F.col("kept_row"), "left_semi")
            .dropDuplicates(["doc_id", "row_key"]).select("document.*"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read(spark, root, "documents"))
