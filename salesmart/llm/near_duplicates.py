"""Near-duplicate documents by word shingles: MinHash signatures joined under a Hamming distance.

Every text gives a signature of ``SLOTS`` minimum hashes, cut to 16 bits each. Signatures are split
into ``CHUNKS`` chunks. Two signatures that differ in fewer than ``2 * CHUNKS`` slots must, by the
pigeonhole principle, have a chunk with one differing slot at most, so a document is filed under
every chunk with each of its slots left out in turn, and all such pairs share a file. Pairs beyond
that distance are mostly found too: at a similarity of 0.8 one pair in a million shares no file.

Candidates are confirmed on the full shingle sets. Texts with equal sets are one candidate. Each
file's members are first compared with its best-connected member, which joins families of copies
without comparing all their pairs. Members still apart are then paired with members of other
components in their files, if their sketches allow a link. A sketch holds, for ``64 * SKETCH`` bins,
whether a set has an odd number of shingles in the bin. Two sets differ in at least as many shingles
as their sketches differ in bins, so this rules out pairs but never a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.words import NOT_SPACE, mix, words
from salesmart.llm.workspace import Workspace

SLOTS = 50
CHUNKS = 10
_WIDTH = SLOTS // CHUNKS
_FACTORS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, SLOTS + 1001, dtype=np.uint64))
SKETCH = 16


def _file_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text with shingles, its ``SLOTS`` file keys: one per chunk and left-out slot."""
    spread = mix(values)
    signature = np.stack([
        mix(np.minimum.reduceat((spread ^ shift) * factor, first)) >> np.uint64(48)
        for factor, shift in zip(_FACTORS, _SHIFTS, strict=True)], axis=1)
    coded = mix(signature + (np.arange(SLOTS, dtype=np.uint64) << np.uint64(16)))
    chunks = coded.reshape(len(first), CHUNKS, _WIDTH)
    without = chunks.sum(axis=2, dtype=np.uint64)[:, :, None] - chunks
    return mix(without.reshape(len(first), SLOTS) + np.arange(SLOTS, dtype=np.uint64)).view(np.int64)


def _sketches(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text with shingles, ``SKETCH`` words of bits: the parity of its shingles in each bin."""
    spread = mix(values + np.uint64(11))
    word, bit = (spread >> np.uint64(32)) % np.uint64(SKETCH), np.uint64(1) << (spread & np.uint64(63))
    return np.stack([np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), first)
                     for k in range(SKETCH)], axis=1).view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(1), NOT_SPACE):
                values, bounds = part.shingle_sets(size)
                counts = np.diff(bounds)
                some = np.flatnonzero(counts)
                digest = np.zeros((2, len(counts)), dtype=np.uint64)
                keys = sketches = np.zeros(0, dtype=np.int64)
                ends = np.zeros(len(counts) + 1, dtype=np.int32)
                if len(some):
                    first = bounds[some]
                    spread = mix(values + np.uint64(7))
                    digest[0, some] = np.add.reduceat(spread, first)
                    digest[1, some] = np.bitwise_xor.reduceat(mix(spread), first)
                    keys = _file_keys(values, first).ravel()
                    sketches = _sketches(values, first).ravel()
                    ends[1:] = np.cumsum(counts > 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.row, len(counts)), pa.array(counts),
                    pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends * SLOTS), pa.array(keys)),
                    pa.ListArray.from_arrays(pa.array(ends * SKETCH), pa.array(sketches)),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(1), NOT_SPACE):
                values, bounds = part.shingle_sets(size)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.row, part.texts()),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64))),
                ], ["node", "shingles"])
    return run


def _confirmed(space: Workspace, texts: DataFrame, pairs: DataFrame, size: int, percent: int,
               name: str) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""
    nodes = space.write_side(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), f"{name}-nodes")
    involved = texts.join(nodes, texts.doc_id == nodes.node, "left_semi")
    sets = space.write(
        involved.mapInArrow(_sets(size), "node long, shingles array<long>"), f"{name}-sets")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right_set"))
    both = F.size(F.array_intersect("left_set", "right_set"))
    found = space.write(
        pairs.select("a", "b").join(left, "a").join(right, "b")
        .where(100 * both >= percent * (F.size("left_set") + F.size("right_set") - both))
        .select("a", "b"), f"{name}-links")
    space.drop(f"{name}-sets")
    return found


def _open_files(space: Workspace, filed: DataFrame, labels: DataFrame) -> DataFrame:
    """The files that hold members of more than one component."""
    placed = filed.join(labels, "node", "left").select(
        "key", "node", "size", F.coalesce("component", "node").alias("component"))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    return space.write(placed.join(mixed, "key", "left_semi"), "open-files")


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = 5,
                    percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id``
    (the smallest id reachable over links, itself included) and ``kept`` (it is that smallest one).

    Words are separated by white space and lower-cased in ASCII. A text with fewer words than a
    shingle has one shingle, all of its words. A null, empty or blank text has none and links with
    nothing. Rows that share an id are one document with several texts. A row without an id links
    with nothing: its component is null and it is kept. Other columns of the table are ignored.
    """
    space = Workspace(spark, "near-duplicates")
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                             F.col(text_column).alias("text"))
    signed = space.write(texts.mapInArrow(
        _signatures(shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch array<long>"), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = space.write(
        linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "classes")
    filed = (linkable.join(classes.select("set_a", "set_b", F.col("node").alias("doc_id")),
                           ["doc_id", "set_a", "set_b"], "left_semi")
             .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"),
                     F.explode("keys").alias("key")))
    shared = filed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    filed = space.write(filed.join(shared, "key"), "files")

    degree = filed.groupBy("node").agg(F.sum("members").alias("degree"))
    centres = space.write(
        filed.join(degree, "node").groupBy("key")
        .agg(F.max(F.struct("degree", -F.col("node"), "size")).alias("best"))
        .select("key", (-F.col("best.col2")).alias("centre"), F.col("best.size").alias("centre_size")),
        "centres")
    alike = f"100 * least(size, {{0}}) >= {percent} * greatest(size, {{0}})"
    first_pairs = space.write(
        filed.join(centres, "key").where("node <> centre").where(alike.format("centre_size"))
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
        .distinct(), "first-pairs")
    links = _confirmed(space, texts, first_pairs, shingle_words, percent, "first")
    labels = connected_components(space, links, "first-components")

    opened = _open_files(space, filed, labels)
    sketches = linkable.select(F.col("doc_id").alias("node"), "sketch").join(
        opened.select("node").distinct(), "node", "left_semi").distinct()
    opened = space.write(opened.join(sketches, "node"), "sketched-files")
    other = opened.select("key", F.col("node").alias("node_b"), F.col("size").alias("size_b"),
                          F.col("component").alias("component_b"), F.col("sketch").alias("sketch_b"))
    differ = sum((F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH)), F.lit(0))
    possible = (100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("size_b"))
    rest = space.write(
        opened.join(other, "key").where("component < component_b").where(possible)
        .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))
        .distinct(), "other-pairs")
    more = _confirmed(space, texts, rest, shingle_words, percent, "other")
    labels = connected_components(space, links.union(more), "components")

    groups = classes.join(labels, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component"))
    result = space.write(
        signed.drop("keys", "sketch").join(groups, ["set_a", "set_b"], "left").select(
            "doc_id", "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))), "result")
    space.drop(*(space.tables - {"result"}))
    return result
