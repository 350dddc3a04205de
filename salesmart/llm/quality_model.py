"""Perplexity of documents under a word model of trusted text.

The model interpolates triples, pairs and single words with modified Kneser-Ney smoothing. Their counts
stay in tables that grow with the text and are joined to the distinct triples of the documents. The
documents' words then meet the probabilities in shards of triples, and each document adds up its own.

Below single words stands a model of spelling, so a rare word of usual spelling costs less than noise.
Its characters fall into 32 classes (letters, and one class each for white space, letters beyond ASCII,
capitals, digits, punctuation and other symbols), which bounds the table that is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import NOT_SPACE, mix, text_chunks, words
from salesmart.llm.workspace import Workspace

ORDER = 4
_CLASSES = 32
_SKIP = 255
SHARD_WORDS = 1_000_000
_TRIPLE = ["one", "two", "three"]


def _byte_class(byte: int) -> int:
    char = chr(byte)
    if byte >= 0x80:
        return _SKIP if byte < 0xC0 else 27
    if char.islower():
        return byte - 0x60
    if char.isupper():
        return 28
    if char.isdigit():
        return 29
    if byte <= 0x20:
        return 0
    return 30 if char in ".,;:'\"-()?" else 31


_BYTE_CLASSES = np.array([_byte_class(b) for b in range(256)], dtype=np.uint8)


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that end at each character of the texts, and where each text's begin.

    Every text starts after white space."""
    classes = _BYTE_CLASSES[data]
    real = classes != _SKIP
    first = np.concatenate([[0], np.cumsum(real)])[bounds]
    classes = classes[real].astype(np.int32)
    place = np.arange(len(classes)) - np.repeat(first[:-1], np.diff(first))
    grams = classes.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(classes)
        earlier[back:] = classes[:-back] if back < len(classes) else 0
        earlier[place < back] = 0
        grams |= earlier << (5 * back)
    return grams, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CLASSES**ORDER, dtype=np.int64)
    for batch in batches:
        for _, data, bounds in text_chunks(batch.column(0)):
            grams, _ = _grams(data, bounds)
            counts += np.bincount(grams, minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["gram", "n"])


def _discounts(seen: list[int]) -> list[float]:
    """What n-grams seen once, twice and more often give up, from how many were seen one to four times."""
    seen = [max(1, n) for n in seen]
    base = seen[0] / (seen[0] + 2 * seen[1])
    return [min(k, max(0.1, k - (k + 1) * base * seen[k] / seen[k - 1])) for k in (1, 2, 3)]


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Log-probability of the last class given those before, for a table with one axis per position.

    The longest n-grams use their counts and shorter ones the number of different classes seen
    before them; each order has three discounts, from how many n-grams were seen one to four times."""
    shorter = np.full(counts.shape[-1], 1 / counts.shape[-1]) if counts.ndim == 1 else \
        np.exp(kneser_ney((counts > 0).sum(axis=0)))
    discounts = np.array([0, *_discounts([int(np.count_nonzero(counts == k)) for k in range(1, 5)])])
    taken = discounts[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        own = np.where(total > 0, (counts - taken) / total, 0)
        left = np.where(total > 0, taken.sum(axis=-1, keepdims=True) / total, 1)
    return np.log(own + left * shorter)


def train(spark: SparkSession, trusted: DataFrame, text_column: str = "text") -> np.ndarray:
    """Log-probabilities of all n-grams, flat, from every text of ``trusted``. Without any text all
    classes are equally likely."""
    space = Workspace(spark, "character-counts")
    sums = space.write(trusted.select(text_column).mapInArrow(_count, "gram int, n long")
                       .groupBy("gram").agg(F.sum("n").alias("n")), "counts").toPandas()
    space.drop("counts")
    counts = np.zeros(_CLASSES**ORDER, dtype=np.int64)
    counts[sums["gram"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return kneser_ney(counts.reshape((_CLASSES,) * ORDER)).astype(np.float32).ravel()


def _triples(column: pa.Array) -> Iterator[tuple]:
    """Runs of texts with the triple that ends at each word, its hash, and each word's text. Zeros stand
    before the first word."""
    for run in words(column, NOT_SPACE, lower=False):
        counts = np.diff(run.first)
        place = np.arange(len(run.hashes)) - np.repeat(run.first[:-1], counts)
        triple = [np.where(place >= back, np.roll(run.hashes, back), np.uint64(0)) for back in (2, 1, 0)]
        gram = mix(mix(mix(triple[0]) + triple[1]) + triple[2])
        yield run, [t.view(np.int64) for t in triple], gram.view(np.int64), run.row + np.repeat(np.arange(run.texts()), counts)


def _distinct_triples(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each run's distinct triples, how often they occur, and the log-probability of the last word's spelling."""
        for batch in batches:
            for found, triple, gram, _ in _triples(batch.column(0)):
                gram, at, n = np.unique(gram, return_index=True, return_counts=True)
                sizes = found.ends[at] - found.starts[at]
                bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
                letters = np.full(bounds[-1], 0x20, dtype=np.uint8)
                inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                letters[np.repeat(bounds[:-1], sizes) + inside] = found.data[np.repeat(found.starts[at], sizes) + inside]
                grams, first = _grams(letters, bounds)
                spelling = np.diff(np.concatenate([[0.0], np.cumsum(model.value[grams], dtype=np.float64)])[first])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram), *(pa.array(t[at]) for t in triple), pa.array(n), pa.array(spelling)],
                    ["gram", *_TRIPLE, "n", "spelling"])
    return run


def _deal(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The triples of each run of texts, with their texts' keys, as one row per shard."""
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for _, _, gram, text in _triples(batch.column(1)):
                shard = gram % shards
                order = np.argsort(shard, kind="stable")
                present, starts = np.unique(shard[order], return_index=True)
                offsets = pa.array(np.append(starts, len(gram)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(present), pa.ListArray.from_arrays(offsets, pa.array(keys[text][order])),
                     pa.ListArray.from_arrays(offsets, pa.array(gram[order]))], ["shard", "keys", "grams"])
    return run


def _add_up(dealt: pa.Table, known: pa.Table) -> pa.Table:
    """Sums of log-probabilities by text for one shard of triples."""
    gram, value = known.column("gram").to_numpy(), known.column("value").to_numpy()
    order = np.argsort(gram)
    wanted = np.concatenate([c.flatten().to_numpy() for c in dealt.column("grams").chunks] or [gram[:0]])
    keys = np.concatenate([c.flatten().to_numpy() for c in dealt.column("keys").chunks] or [gram[:0]])
    keys, back = np.unique(keys, return_inverse=True)
    values = value[order][np.searchsorted(gram[order], wanted)]
    return pa.table({"key": keys, "total": np.bincount(back, values, len(keys)), "n": np.bincount(back, minlength=len(keys))})


def _word_values(space: Workspace, counts: DataFrame, triples: DataFrame) -> DataFrame:
    """Log-probability of every distinct triple's last word, from counts of triples in trusted text."""
    own, left = F.lit(0.0), F.lit(1.0)
    for size in (3, 2, 1):
        gram, context = _TRIPLE[3 - size:], _TRIPLE[3 - size:2]
        if size < 3:  # Shorter n-grams count the different words seen before them.
            counts = space.write(counts.groupBy(*gram).agg(F.count("*").alias("n")), f"counts-{size}")
        seen = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
        once, twice, more = _discounts([seen.get(k, 0) for k in range(1, 5)])
        taken = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        totals = counts.groupBy(*context).agg(F.sum("n").alias(f"total_{size}"), F.sum(taken).alias(f"taken_{size}"))
        totals = space.write_side(totals, f"totals-{size}")
        rest = space.write_side(counts.select(*gram, (F.col("n") - taken).alias(f"rest_{size}")), f"rest-{size}")
        triples = triples.join(rest, gram, "left")
        triples = triples.join(totals, context, "left") if context else triples.crossJoin(totals)
        own += left * F.coalesce(F.col(f"rest_{size}") / F.col(f"total_{size}"), F.lit(0.0))
        left *= F.coalesce(F.col(f"taken_{size}") / F.col(f"total_{size}"), F.lit(1.0))
    return triples.select("shard", "gram", F.log(own + left * F.exp("spelling")).alias("value"))


def word_perplexity(spark: SparkSession, texts: DataFrame, trusted: DataFrame, spelling: np.ndarray) -> DataFrame:
    """``key`` and ``perplexity`` of every distinct text with words; ``texts`` has the columns key and text.

    Equal texts share a key. Their sums grow together, which leaves their mean as it is."""
    space = Workspace(spark, "word-model")
    model = spark.sparkContext.broadcast(spelling)
    schema = "gram long, one long, two long, three long, n long, spelling double"
    counts = space.write(trusted.select("text").mapInArrow(_distinct_triples(model), schema)
                         .groupBy(*_TRIPLE).agg(F.sum("n").alias("n")), "counts-3")
    triples = space.write(texts.select("text").mapInArrow(_distinct_triples(model), schema).groupBy("gram").agg(
        *(F.min(c).alias(c) for c in _TRIPLE), F.sum("n").alias("n"), F.min("spelling").alias("spelling")), "triples")
    shards = 1 + (triples.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS
    values = space.write(_word_values(space, counts, triples.drop("n").withColumn(
        "shard", F.pmod("gram", F.lit(shards)))), "values")
    dealt = texts.select("key", "text").mapInArrow(_deal(shards), "shard long, keys array<long>, grams array<long>")
    sums = space.write(dealt.groupBy("shard").cogroup(values.groupBy("shard")).applyInArrow(
        _add_up, "key long, total double, n long"), "sums")
    return sums.groupBy("key").agg(F.exp(-F.sum("total") / F.sum("n")).alias("perplexity"))


def filter_by_perplexity(spark: SparkSession, documents: DataFrame, trusted: DataFrame, quantile: float = 0.99,
                         id_column: str = "doc_id", text_column: str = "text",
                         lang_column: str = "lang") -> DataFrame:
    """Keep documents that read like the trusted text of their language.

    ``trusted`` has the ids of trusted documents. Returns ``doc_id``, ``lang``, ``perplexity``,
    ``threshold`` (that quantile of the language's trusted documents) and ``kept``. A language
    without trusted text takes the quantile over all languages, and rows without a language are one
    of their own. A text without words has no perplexity and is not kept. Repeated rows are scored
    each. Without trusted text at all, every document with words is kept.

    A fifth of the trusted documents sets the thresholds and is left out of the word counts, since
    text that was counted reads better than equally good text that was not.
    """
    space = Workspace(spark, "perplexity")
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(lang_column).cast("string").alias("lang"),
                             F.col(text_column).alias("text"))
    ids = space.write_side(trusted.select(F.col(id_column).alias("doc_id")).distinct(), "trusted")
    texts = texts.withColumn("key", F.xxhash64("text"))
    known = texts.join(ids, "doc_id", "left_semi")
    sets_limits = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    found = space.write_side(word_perplexity(spark, texts, known.where(~sets_limits), train(spark, known)), "perplexity")
    scored = space.write(texts.select("doc_id", "lang", "key").join(found, "key", "left").drop("key"), "scores")
    cut = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10000))
    good = scored.where(F.col("perplexity").isNotNull() & sets_limits).join(ids, "doc_id", "left_semi")
    overall = good.agg(cut.alias("t")).first()["t"]
    limits = space.write(good.groupBy(F.coalesce("lang", F.lit("")).alias("code")).agg(cut.alias("threshold")), "limits")
    return (scored.join(limits, F.coalesce("lang", F.lit("")) == limits.code, "left")
            .withColumn("threshold", F.coalesce("threshold", F.lit(float("inf") if overall is None else overall)))
            .select("doc_id", "lang", "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept")))
