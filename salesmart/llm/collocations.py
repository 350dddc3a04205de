"""Phrases whose words occur together far more often than apart.

Phrases are counted one length after the other. A phrase can only be frequent if the phrases one word
shorter at its start and end are, so each pass over the texts counts just those; a bit array of fixed size
tells them apart. A hash collision in it costs a row and never a phrase. Tasks count in a trie with a bounded
number of entries and hand out subtrees as sorted runs when it is full. Runs are merged by whole phrases:
what follows one very frequent word would be too much for a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.phrase_trie import PhraseTrie
from salesmart.llm.words import Words, mix, words
from salesmart.llm.workspace import Workspace

#: Bits of the array that marks frequent phrases, as a power of two (2**26 bits are 8 MB).
FILTER_BITS = 26
#: Phrases that a task holds before it hands out half of them.
TRIE_PHRASES = 400_000
_BITMAP_BITS = 8 * 4096
_TURN = 13

_BREAK = np.array([chr(b) in ".,;:!?\n\x0b\f\r" for b in range(256)])
_WORD = ~_BREAK & np.array([chr(b) not in " \t" for b in range(256)])


def _word_ids(run: Words, languages: np.ndarray) -> np.ndarray:
    """Word hashes that differ by language, so that counts never mix."""
    return mix(run.hashes ^ np.repeat(languages[run.row : run.row + run.texts()], np.diff(run.first)))


def _words_left(run: Words) -> np.ndarray:
    """How many words follow each word's start up to the end of its piece, itself included."""
    count = len(run.starts)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[run.data])])
    last = np.ones(count, dtype=bool)
    last[:-1] = breaks[run.starts[1:]] > breaks[run.ends[:-1]]
    last[run.first[1:][np.diff(run.first) > 0] - 1] = True
    ends = np.flatnonzero(last)
    return ends[np.searchsorted(ends, np.arange(count))] - np.arange(count) + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    low = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)
    for batch in batches:
        languages = batch["language"].to_numpy().view(np.uint64)
        for run in words(batch["text"], _WORD):
            ids, at, counts = np.unique(_word_ids(run, languages), return_index=True, return_counts=True)
            lengths = run.ends[at] - run.starts[at]
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            data = low[run.data[np.arange(offsets[-1]) + np.repeat(run.starts[at] - offsets[:-1], lengths)]]
            spelled = pa.LargeStringArray.from_buffers(
                len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
            text = run.row + np.searchsorted(run.first, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(text)), pa.array(ids.view(np.int64)), spelled, pa.array(counts)],
                ["lang", "id", "word", "count"])


def _marks(ids: np.ndarray, size: int) -> np.ndarray:
    """The place in the bit array of the phrase that starts at each word."""
    out = ids.copy()
    for k in range(1, size):
        turn = np.uint64(_TURN * k)
        out[:-k] ^= (ids[k:] << turn) | (ids[k:] >> (np.uint64(64) - turn))
    return out & np.uint64((1 << FILTER_BITS) - 1)


def _mark(phrase: Column, size: int) -> Column:
    out = phrase[0]
    for k in range(1, size):
        out = out.bitwiseXOR(F.shiftleft(phrase[k], _TURN * k).bitwiseOR(
            F.shiftrightunsigned(phrase[k], 64 - _TURN * k)))
    return out.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))


def _bit_array(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit for every phrase of the table; its length never depends on the table's."""
    place = _mark(F.col("phrase"), size) + 1
    parts = phrases.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    out = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for part, bits in parts:
        start = (part - 1) * _BITMAP_BITS // 8
        out[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _count_phrases(texts: DataFrame, size: int, frequent: np.ndarray) -> DataFrame:
    """``phrase, count`` for phrases of ``size`` words whose two shorter phrases are marked as frequent."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def rows(run: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
        phrases, counts = run
        for k in range(0, len(counts), 50_000):
            part = phrases[k : k + 50_000]
            listed = pa.ListArray.from_arrays(
                pa.array(np.arange(len(part) + 1, dtype=np.int32) * size), pa.array(part.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([listed, pa.array(counts[k : k + 50_000])], ["phrase", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, trie = shared.value, PhraseTrie(size)
        for batch in batches:
            languages = batch["language"].to_numpy().view(np.uint64)
            for run in words(batch["text"], _WORD):
                if len(run.starts) < size:
                    continue
                ids = _word_ids(run, languages)
                marks = _marks(ids, size - 1)
                known = (bits[marks >> np.uint64(3)] >> (marks & np.uint64(7)).astype(np.uint8)) & 1 == 1
                starts = np.flatnonzero((_words_left(run)[:-1] >= size) & known[:-1] & known[1:])
                trie.add(np.stack([ids[starts + k] for k in range(size)], axis=1))
                if trie.entries > TRIE_PHRASES:
                    yield from rows(trie.spill(TRIE_PHRASES // 2))
        yield from rows(trie.spill())

    return texts.mapInArrow(count, "phrase array<bigint>, count bigint").groupBy("phrase").agg(
        F.sum("count").alias("count"))


def _weakest_cuts(phrases: DataFrame, vocabulary: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its language, its lowest-scoring cut and that score."""
    counts = phrases.select("phrase", "count", F.lit(None).cast("string").alias("lang")).union(
        vocabulary.select(F.array("id"), "count", "lang"))
    cuts = phrases.select("phrase", F.col("count").alias("a"),
                          F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("head"),
                       F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k")).alias("tail"))
    heads = counts.select(F.col("phrase").alias("head"), F.col("count").alias("l"), "lang")
    tails = counts.select(F.col("phrase").alias("tail"), F.col("count").alias("r"))
    found = cuts.join(heads, "head").join(tails, "tail").groupBy("phrase", "a").agg(
        F.max("lang").alias("lang"), F.collect_list(F.struct("k", "l", "r")).alias("cuts"))
    whole = lambda c, digits: c.cast(f"decimal({digits},0)")
    score = lambda c: F.call_function(
        "div", whole(F.lit(1000), 4) * whole(F.col("a"), 16) * whole(F.col("n"), 16), whole(c["l"], 18) * whole(c["r"], 18))
    lowest = F.array_min(F.transform("cuts", lambda c: F.struct(
        score(c).alias("score"), c["k"].alias("k"), c["l"].alias("l"), c["r"].alias("r"))))
    return found.join(totals, "lang").select("lang", "phrase", "a", "n", lowest.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(spark: SparkSession, documents: DataFrame, least: int = 100, longest: int = 5,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how far their words attract each other.

    ``documents`` needs ``lang`` and ``text``. Texts are cut into pieces at punctuation and line ends, and
    ASCII letters are lower-cased. A phrase has 2 to ``longest`` consecutive words of a piece and occurs
    ``least`` times or more. Its score is ``floor(1000 * a * n / (l * r))`` at its weakest cut, from the counts
    of the phrase, all words, and both parts. A phrase that only occurs inside one longer phrase is dropped.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A null text has no words, a null language is ``und``,
    repeated rows each count, other columns are ignored, and an empty table gives no rows. Texts of any length
    are read whole; a word that alone fills a text is held in memory once.
    """
    space = Workspace(spark, "collocations")
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    texts = documents.where(F.col("text").isNotNull()).select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")
    spelled = space.write(
        texts.mapInArrow(_count_words, "lang string, id bigint, word string, count bigint")
        .groupBy("lang", "id", "word").agg(F.sum("count").alias("count")), "words")
    totals = spelled.groupBy("lang").agg(F.sum("count").alias("n"))
    vocabulary = spelled.where(F.col("count") >= least)
    texts = texts.select("language", "text")

    shorter, phrases = vocabulary.select(F.array("id").alias("phrase")), None
    for size in range(2, longest + 1):
        counted = _count_phrases(texts, size, _bit_array(shorter, size - 1))
        shorter = space.write(counted.where(F.col("count") >= least), f"phrases-{size}")
        phrases = shorter if phrases is None else phrases.union(shorter)

    # A longer phrase that is as frequent leaves every phrase in between as frequent too.
    inner = phrases.where(F.size("phrase") > 2).select("count", F.explode(F.array(
        F.slice("phrase", F.lit(1), F.size("phrase") - 1), F.slice("phrase", F.lit(2), F.size("phrase") - 1))).alias("phrase"))
    covered = inner.groupBy("phrase").agg(F.max("count").alias("longer"))
    scored = _weakest_cuts(phrases, vocabulary, totals).join(covered, "phrase", "left").where(
        F.coalesce(F.col("longer") < F.col("a"), F.lit(True))).drop("longer")
    order = [F.desc("score"), F.desc("a")]
    # The best of each part first, so that no task ranks a whole language.
    part = F.pmod(F.hash("phrase"), F.lit(64))
    best = scored.withColumn("place", F.rank().over(Window.partitionBy("lang", part).orderBy(*order))).where(
        F.col("place") <= top)
    best = best.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("place") <= top).drop("place")
    best = space.write(best, "best")
    spelling = best.select("phrase", F.posexplode("phrase").alias("k", "id")).join(
        vocabulary.select("id", "word"), "id").groupBy("phrase").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", "word"))), lambda w: w["word"]), " ").alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text"))
    return best.join(spelling, "phrase").select(
        "lang", rank.cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score").where(
            F.col("rank") <= top)
