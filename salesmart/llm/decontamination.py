"""Find benchmark passages in training documents by winnowed fingerprints.

Of every ``window_words`` consecutive words, the smallest hash among their ``GRAM_WORDS``-word grams
is kept as a fingerprint. A window gives the same fingerprint wherever it stands, so every passage
of at least that length which a document shares with a benchmark item shares a fingerprint too.
Fingerprints of both sides are joined; the windows of the items found are then laid over the whole
document to mark each word that a shared window covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import ALPHANUMERIC, Words, words
from salesmart.llm.workspace import Workspace

GRAM_WORDS = 5


def _winnow(part: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all full windows, with the text of each; repeats in a row appear once."""
    gram = min(GRAM_WORDS, window)
    grams, first = part.shingles(gram)
    span = window - gram + 1
    if len(grams) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least = grams[: len(grams) - span + 1].copy()
    for k in range(1, span):
        np.minimum(least, grams[k : len(least) + k], out=least)
    text = np.repeat(np.arange(part.texts()), np.diff(first))
    full = text[: len(least)] == text[span - 1 :]
    full &= np.diff(part.first)[text[: len(least)]] >= window
    least, text = least[full], text[: len(least)][full]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    return least[new], text[new]


def _item_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(1), ALPHANUMERIC):
                hashes, first = part.shingles(window)
                sizes = np.minimum(np.diff(part.first), window)
                marks, text = _winnow(part, window)
                short = np.flatnonzero((sizes > 0) & (sizes < window))
                marks = np.concatenate([marks, hashes[first[short]]])
                text = np.concatenate([text, short])
                order = np.argsort(text, kind="stable")
                ends = np.searchsorted(text[order], np.arange(part.texts() + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.row, part.texts()), pa.array(sizes.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(marks[order].view(np.int64))),
                ], ["item_id", "size", "windows", "marks"])
    return run


def _document_marks(window: int, short_sizes: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(1), ALPHANUMERIC):
                found = [_winnow(part, window)]
                for size in short_sizes:
                    hashes, first = part.shingles(size)
                    found.append((hashes, np.repeat(np.arange(part.texts()), np.diff(first))))
                for marks, text in found:
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(text + part.row)), pa.array(marks.view(np.int64)),
                    ], ["row", "mark"])
    return run


def _covered(part: Words, text: int, items: list[dict]) -> tuple[int, list[str]]:
    """Words of one text inside any window of the items, and the items with such windows."""
    begin, end = part.first[text], part.first[text + 1]
    alone = Words(0, part.data, part.bounds, part.starts, part.ends, part.hashes[begin:end],
                  np.array([0, end - begin]))
    edges = np.zeros(end - begin + 1, dtype=np.int64)
    names = set()
    for size in {item["size"] for item in items}:
        if size > end - begin:
            continue
        here, _ = alone.shingles(size)
        same = [item for item in items if item["size"] == size]
        wanted = np.concatenate([np.asarray(item["windows"], dtype=np.int64) for item in same]).view(np.uint64)
        places = np.flatnonzero(np.isin(here, wanted))
        np.add.at(edges, places, 1)
        np.add.at(edges, places + size, -1)
        present = set(here[places].view(np.int64).tolist())
        names |= {item["item_id"] for item in same if not present.isdisjoint(item["windows"])}
    return int(np.count_nonzero(np.cumsum(edges[:-1]))), sorted(n for n in names if n is not None)


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = batch.column(2)
        for part in words(batch.column(1), ALPHANUMERIC):
            counts = np.diff(part.first)
            n_hit, listed = np.zeros(len(counts), dtype=np.int64), [[] for _ in counts]
            for text in np.flatnonzero(hits.slice(part.row, len(counts)).is_valid().to_numpy(False)):
                n_hit[text], listed[text] = _covered(part, text, hits[part.row + int(text)].as_py())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(part.row, len(counts)), pa.array(counts.astype(np.int64)),
                pa.array(n_hit), pa.array(listed, pa.list_(pa.string())),
            ], ["doc_id", "n_words", "n_hit", "items"])


def benchmark_overlap(spark: SparkSession, documents: DataFrame, benchmark: DataFrame,
                      window_words: int = 10, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Words of each document that stand inside a passage of a benchmark item.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of
    an item's ``window_words`` consecutive words; an item with fewer words counts as one window) and
    ``items`` (sorted ids, as strings, of the items with such windows).

    Words are runs of ASCII letters and digits and of characters beyond ASCII, lower-cased in ASCII.
    Null and empty texts have no words and match nothing. Rows are judged each by their own text,
    also when ids repeat or are null. An item without an id marks words but is not listed.
    """
    space = Workspace(spark, "benchmark-overlap")
    items = space.write(
        benchmark.select(F.col(item_column).cast("string").alias("item_id"), F.col(item_text_column))
        .mapInArrow(_item_windows(window_words),
                    "item_id string, size int, windows array<long>, marks array<long>"), "items")
    items = items.where("size > 0")
    short = sorted(r["size"] for r in items.where(F.col("size") < window_words).select("size").distinct().collect())
    marks = space.write(items.select(F.explode("marks").alias("mark"), "item_id", "windows")
                        .select("mark", "item_id", F.xxhash64("windows").alias("passage")).distinct(), "marks")
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                             F.xxhash64(F.col(id_column), F.col(text_column)).alias("row"))
    pairs = (texts.select("row", "text").mapInArrow(_document_marks(window_words, short), "row long, mark long")
             .join(marks, "mark").select("row", "item_id", "passage").distinct())
    passages = items.dropDuplicates(["item_id", "windows"]).select(
        F.xxhash64("windows").alias("passage"), F.col("item_id").alias("name"), "size", "windows")
    found = (pairs.join(passages, "passage").where(F.col("item_id").eqNullSafe(F.col("name")))
             .groupBy("row").agg(F.collect_list(F.struct("item_id", "size", "windows")).alias("hits")))
    found = space.write_side(found, "found")
    result = space.write(
        texts.join(found, "row", "left").select("doc_id", "text", "hits")
        .mapInArrow(_marked, f"doc_id {documents.schema[id_column].dataType.simpleString()}, "
                             "n_words long, n_hit long, items array<string>"), "result")
    space.drop("items", "marks", "found")
    return result


def items_digest(items: str = "items"):
    """The listed item ids as the SHA-256 of their comma-joined names."""
    return F.sha2(F.array_join(items, ","), 256)
