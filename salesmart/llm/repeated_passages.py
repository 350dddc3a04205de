"""Remove passages that occur more than once in a corpus, to the byte.

A string of ``length`` bytes is repeated when it also starts anywhere else. Ordering every suffix
through that depth would find these strings as groups of equals; here the suffixes are refined by
passes from the most significant part, and each pass handles a block of neighbouring starts at once:

* ``core``: the bytes that all windows of the block share. A core found nowhere else rules out the
  whole block.
* ``hull``: the bytes that they span together. A hull found twice makes every window in it repeated.

Only blocks with a repeated core and a hull of their own are split for the next, finer pass. The
last pass has blocks of one start, where core and hull are the window itself. Blocks of the first
pass hang on the smallest hash among the window's ``length - BLOCKS[0] + 1``-byte grams, which is the
same wherever the window stands. Only hashes are shuffled, combined before they move, so a passage
shared by very many documents is one row per task. Hulls are compared by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import text_chunks
from salesmart.llm.workspace import Workspace

#: Starts per block in each pass, for the usual length of 400 bytes; shorter lengths use less.
BLOCKS = (200, 14, 1)
_NODE = ("row long, anchor int, low int, own_low int, own_high int, start int, stop int, "
         "core long, hull_a long, hull_b long")
_COLUMNS = [c.split()[0] for c in _NODE.split(", ")]
_U = np.uint64


def _join_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = (left * _U(0x9E3779B97F4A7C15)) ^ right
    x = (x ^ (x >> _U(29))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(32))


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every position, by joining hashes of halves."""
    if size < 8:
        hashes = data[: len(data) - size + 1].astype(np.uint64)
        for k in range(1, size):
            hashes = (hashes << _U(8)) | data[k : len(hashes) + k]
        return _join_hash(hashes, hashes)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = np.ndarray((len(data) - 7,), np.uint64, padded, 0, (1,)).copy()
    have = 8
    while 2 * have <= size:
        hashes = _join_hash(hashes[:-have], hashes[have:])
        have *= 2
    rest = size - have
    return _join_hash(hashes[: len(hashes) - rest], hashes[rest:])


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    have = 1
    while 2 * have <= size:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = size - have
    return np.minimum(values[: len(values) - rest], values[rest:])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] + [pa.int32()] * 6 + [pa.int64()] * 3
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(c, dtype=np.int64)).cast(k) for c, k in zip(columns, kinds, strict=True)], _COLUMNS)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _node(text: memoryview, length: int, row: int, anchor: int, low: int, block: int,
          own: tuple[int, int], core: int | None = None) -> tuple:
    """A block of windows starting ``low`` to ``low + block - 1`` bytes before the anchor."""
    last, first = anchor - low, anchor - low - block + 1
    start, stop = max(0, first), min(len(text), last + length)
    if core is None:
        core = _signed(xxhash.xxh3_64_intdigest(text[last : first + length]))
    hull = xxhash.xxh3_128_intdigest(text[start:stop], seed=anchor - start)
    return (row, anchor, low, *own, start, stop, core, _signed(hull >> 64), _signed(hull & (1 << 64) - 1))


def _anchored(length: int, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = length - block + 1
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, bounds in text_chunks(batch.column(1)):
                if len(data) < length:
                    continue
                hashes = _gram_hashes(data, gram)
                bits = _U(int(len(data)).bit_length())
                places = np.arange(len(hashes), dtype=np.uint64)
                chosen = _sliding_min((hashes >> bits << bits) | places, block) & ((_U(1) << bits) - _U(1))
                text = np.searchsorted(bounds, np.arange(len(chosen)), "right") - 1
                starts = np.flatnonzero(np.arange(len(chosen)) + length <= bounds[text + 1])
                if not len(starts):
                    continue
                anchors, text = chosen[starts].astype(np.int64), text[starts]
                new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1])]))
                ends = np.append(new[1:], len(starts)) - 1
                view, cores = memoryview(data), hashes.view(np.int64)
                rows = []
                for a, t, p, q in zip(anchors[new].tolist(), text[new].tolist(), starts[new].tolist(),
                                      starts[ends].tolist(), strict=True):
                    begin = int(bounds[t])
                    rows.append(_node(view[begin : int(bounds[t + 1])], length, int(ids[row + t]), a - begin, 0,
                                      block, (a - q, a - p), int(cores[a])))
                yield _batch(rows)
    return run


def _split(length: int, parent: int, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, text, nodes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                view = memoryview(text.encode())
                for node in nodes:
                    own = node["own_low"], node["own_high"]
                    for low in range(node["low"], node["low"] + parent, block):
                        if low <= own[1] and low + block > own[0]:
                            rows.append(_node(view, length, row, node["anchor"], low, block, own))
                if len(rows) > 50_000:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            data, merged = (text or "").encode(), []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            kept, at = hashlib.sha256(), 0
            parts = []
            for start, stop in [*merged, [len(data), len(data)]]:
                parts.append(data[at:start])
                at = stop
            kept.update(b"".join(parts))
            out.append((len(data), sum(b - a for a, b in merged), merged, kept.hexdigest(),
                        b"".join(parts).decode(errors="ignore")))
        n_bytes, removed, spans, digest, text = zip(*out, strict=True) if out else ([],) * 5
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
            pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(digest, pa.string()),
            pa.array(text, pa.string()),
        ], ["doc_id", "n_bytes", "n_removed", "spans", "kept_sha256", "kept_text"])


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, length: int = 400,
                             keep_text: bool = True, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts elsewhere.

    Strings are compared as UTF-8 bytes within single texts, in all texts and within each, and are
    judged on the input, so no copy of a passage stays. Returns per document ``doc_id``,
    ``n_bytes``, ``n_removed``, ``spans`` (removed runs as start and end), ``kept_sha256`` of the
    bytes left, and with ``keep_text`` also ``kept_text`` (those bytes as text, without characters
    that were cut in half).

    Null and shorter texts lose nothing. Repeated rows are copies of each other and lose whatever
    they share. Ids may repeat or be null: rows are told apart by id and text together.
    """
    space = Workspace(spark, "repeated-passages")
    sizes = [block for block in BLOCKS if block <= length // 2] or [1]
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                             F.xxhash64(F.col(id_column), F.col(text_column)).alias("row"))
    nodes = space.write(
        texts.select("row", "text").mapInArrow(_anchored(length, sizes[0]), _NODE), "blocks-0")
    covered = []
    hull = ["hull_a", "hull_b"]
    for step, block in enumerate(sizes):
        pick = [F.first(c).alias(c) for c in ("row", "anchor", "low", "own_low", "own_high")]
        groups = space.write(nodes.groupBy("core", *hull).agg(F.count("*").alias("copies"), *pick), f"groups-{step}")
        repeated = groups.where("copies > 1").select(*hull)
        covered.append(space.write(
            nodes.join(repeated, hull, "left_semi").select("row", "start", "stop"), f"covered-{step}"))
        if block > 1:
            mixed = groups.groupBy("core").agg(F.count("*").alias("hulls")).where("hulls > 1").select("core")
            opened = space.write(
                groups.join(mixed, "core", "left_semi").groupBy("row")
                .agg(F.collect_list(F.struct("anchor", "low", "own_low", "own_high")).alias("nodes")), f"open-{step}")
            space.drop(f"blocks-{step}", f"groups-{step}")
            nodes = space.write(
                texts.select("row", "text").join(opened, "row")
                .mapInArrow(_split(length, block, sizes[step + 1]), _NODE), f"blocks-{step + 1}")
    spans = covered[0]
    for more in covered[1:]:
        spans = spans.union(more)
    spans = space.write(spans.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "spans")
    kind = documents.schema[id_column].dataType.simpleString()
    cut = texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, f"doc_id {kind}, n_bytes long, n_removed long, spans array<array<long>>, "
              "kept_sha256 string, kept_text string")
    result = space.write(cut if keep_text else cut.drop("kept_text"), "result")
    space.drop("spans", f"blocks-{len(sizes) - 1}", f"groups-{len(sizes) - 1}",
               *(f"covered-{step}" for step in range(len(sizes))),
               *(f"open-{step}" for step in range(len(sizes) - 1)))
    return result
