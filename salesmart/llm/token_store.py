"""Tokenized documents as succinct shard files that are searched without unpacking them.

Documents are sorted by id, encoded, and written in shards of bounded size. A shard is one file: a
zstd-compressed table of its documents, then a wavelet matrix of all their token ids. Tasks write
files under names of their own and report them in a manifest, so a repeated task does no harm.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm import files
from salesmart.llm.files import one_file_per_task
from salesmart.llm.wavelet import WaveletMatrix
from salesmart.llm.words import NOT_SPACE, words
from salesmart.llm.workspace import Workspace

SHARD_TOKENS = 4 << 20
#: Words that a Python worker remembers between texts and tasks, about 40 bytes each.
CACHED_WORDS = 1 << 19
_MAGIC = b"TOKWM001"
_MARK = "\x01"
_MANIFEST = "path string, first_id long, part int, n_docs long, n_tokens long"


class WordEncoder:
    """Token ids of words that white space separates, each distinct word encoded once.

    The tokenizer must treat such words independently of each other (one that drops white space and
    splits there does). Distinct words go to it in long lines, parted by a control character."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self.size = self._tokenizer.get_vocab_size()
        self._mark = self._encode(_MARK)
        self._known = np.zeros(0, np.uint64)
        self._begin, self._length, self._uses = (np.zeros(0, np.int64) for _ in range(3))
        self._pool = np.zeros(0, np.uint32)

    def _ids(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words one after another, and where each word's end."""
        lengths = self._length[slots]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self._pool[np.arange(total) + np.repeat(self._begin[slots] - ends + lengths, lengths)], ends

    def _forget_rare(self) -> None:
        """Keep the more used half of a full table."""
        kept = np.sort(np.argsort(-self._uses, kind="stable")[: CACHED_WORDS // 2])
        self._pool, ends = self._ids(kept)
        self._known, self._length, self._uses = self._known[kept], self._length[kept], self._uses[kept] // 2
        self._begin = ends - self._length

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _encode_all(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each."""
        ids, lengths = [], []
        for k in range(0, len(new), 2000):
            some = new[k : k + 2000]
            line = self._encode(f" {_MARK} ".join(some))
            cuts = np.flatnonzero(line == self._mark[0])
            if len(self._mark) == 1 and len(cuts) == len(some) - 1:
                lengths.append(np.diff(np.concatenate([[-1], cuts, [len(line)]])) - 1)
                ids.append(np.delete(line, cuts))
            else:
                each = [self._encode(word) for word in some]
                lengths.append(np.array([len(e) for e in each]))
                ids.extend(each)
        return np.concatenate(ids), np.concatenate(lengths)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: the first row, all their ids, and where each text's ids begin."""
        for part in words(column, NOT_SPACE, lower=False):
            if len(self._known) > CACHED_WORDS:
                self._forget_rare()
            distinct, where, back = np.unique(part.hashes, return_index=True, return_inverse=True)
            slot = np.searchsorted(self._known, distinct)
            slot[slot == len(self._known)] = 0
            missing = self._known[slot] != distinct if len(self._known) else np.ones(len(distinct), bool)
            if missing.any():
                raw = part.data.tobytes()
                spans = zip(part.starts[where[missing]].tolist(), part.ends[where[missing]].tolist(), strict=True)
                ids, lengths = self._encode_all([raw[a:b].decode() for a, b in spans])
                known = np.concatenate([self._known, distinct[missing]])
                begin = np.concatenate([self._begin, len(self._pool) + np.cumsum(lengths) - lengths])
                order = np.argsort(known, kind="stable")
                self._known, self._begin = known[order], begin[order]
                self._length = np.concatenate([self._length, lengths])[order]
                self._uses = np.concatenate([self._uses, np.zeros(len(lengths), np.int64)])[order]
                self._pool = np.concatenate([self._pool, ids])
                slot = np.searchsorted(self._known, distinct)
            self._uses[slot] += 1
            ids, ends = self._ids(slot[back])
            yield part.row, ids, np.concatenate([[0], ends])[part.first]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_shard(path: str, doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray, bits: int) -> None:
    """Write one shard; ``doc_ids`` are signed 64-bit, ``lengths`` the token count of each."""
    table = zstandard.compress(np.stack([doc_ids, lengths]).astype("<i8").tobytes())
    with files.create(path) as out:
        out.write(_MAGIC + struct.pack("<QQ", len(doc_ids), len(table)) + table)
        out.write(WaveletMatrix.build(tokens, bits).to_bytes())


def read_shard(path: str) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """The document ids of a shard, the bounds of their tokens, and the token matrix."""
    with files.read(path) as source:
        data = source.read()
    if data[:8] != _MAGIC:
        raise ValueError(f"{path} is not a token shard")
    n_docs, size = struct.unpack_from("<QQ", data, 8)
    table = np.frombuffer(zstandard.decompress(data[24 : 24 + size]), "<i8").reshape(2, n_docs)
    return table[0], np.concatenate([[0], np.cumsum(table[1])]), WaveletMatrix.from_bytes(data[24 + size :])


def _write(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        bits = max(encoder.size - 1, end_id).bit_length()
        ids, lengths, tokens, held, part = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal ids, lengths, tokens, held, part
            path = f"{folder}/{uuid.uuid4().hex}.tokens"
            doc_ids = np.concatenate(ids)
            write_shard(path, doc_ids, np.concatenate(lengths), np.concatenate(tokens), bits)
            row = [path], [int(doc_ids[0])], [part], [len(doc_ids)], [held]
            ids, lengths, tokens, held, part = [], [], [], 0, part + 1
            kinds = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds, strict=True)],
                                              ["path", "first_id", "part", "n_docs", "n_tokens"])

        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, found, bounds in encoder.encode(batch.column(1)):
                ids.append(doc_ids[row : row + len(bounds) - 1])
                lengths.append(np.diff(bounds) + 1)
                tokens.append(np.insert(found, bounds[1:], end_id))
                held += len(tokens[-1])
                if held >= SHARD_TOKENS:
                    yield flush()
        if ids:
            yield flush()
    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            doc_ids, bounds, matrix = read_shard(path)
            raw = matrix.values().astype("<u4").tobytes()
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids), pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)),
                pa.array(sums, pa.int64()), pa.array([path] * len(doc_ids)),
            ], ["doc_id", "start", "n_tokens", "ids_crc32", "path"])


def write_tokens(spark: SparkSession, documents: DataFrame, folder: str, tokenizer: str, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts and write them to shard files under ``folder``, in ascending id order.

    ``end_id`` closes every document, so null and empty texts have one token. Rows without an id are
    left out, as a shard finds documents by id; rows that repeat an id are written one after another.
    Returns the manifest: ``path``, ``first_id``, ``n_docs``, ``n_tokens`` and ``start``, the tokens in
    all shards before. It has one row per shard of about ``SHARD_TOKENS`` tokens.
    """
    space = Workspace(spark, "token-manifest")
    ordered = (documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    manifest = space.write(ordered.mapInArrow(_write(folder, tokenizer, end_id), _MANIFEST), "shards")
    before = Window.orderBy("first_id", "part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Read shard files back: ``doc_id``, ``start`` (tokens before it in the whole store),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and ``path``."""
    return one_file_per_task(manifest.select("path", "start")).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long, path string")
