"""Operators on texts against brute force, over small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm.decontamination import benchmark_overlap
from salesmart.llm.near_duplicates import near_duplicates
from salesmart.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, size int, component_id string"


def _documents(spark):
    # Made-up texts: near copies, exact copies, a shared passage, and odd rows.
    rng = random.Random(7)
    vocabulary = [f"w{k}" for k in range(400)] + ["Éa", "ß", "ÀB"]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 160))) for _ in range(25)]
    texts = [*base, None, "", "  \t\n", "one", "one", "One", "two words", "x" * 900, "ab" * 700]
    for text in base[:12]:
        words = text.split()
        for _ in range(3):
            edited = words.copy()
            for _ in range(rng.randint(0, max(1, len(words) // 12))):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(" ".join(edited))
    texts += [base[3], base[3], f"{base[20]} {base[5]} {base[21]}", f"{base[22]}\n{base[5]}"]
    return texts, spark.createDataFrame(
        [(k, t, None if k % 5 else "en", k, "clash") for k, t in enumerate(texts)], SCHEMA).repartition(5)


def _low(text):
    return (text or "").translate({k: k + 32 for k in range(65, 91)})


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    texts, documents = _documents(spark)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", _low(text))
        count = max(1, len(words) - size + 1) if words else 0
        sets.append({tuple(words[k : k + size]) for k in range(count)})
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates(spark, documents, shingle_words=size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))}


def test_benchmark_words_equal_a_window_search(spark):
    texts, documents = _documents(spark)
    items = [("a", " ".join(texts[0].split()[:30])), ("b", "two words"), ("c", None), (None, texts[5]), ("d", "  ,;")]
    expected = {}
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _low(t))
    for k, text in enumerate(texts):
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            wanted = words_of(item)
            size = min(10, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            places = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
            hit |= {i + j for i in places for j in range(size)}
            names |= {name} if places and name else set()
        expected[k] = (len(words), len(hit), sorted(names))
    found = benchmark_overlap(spark, documents, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_bytes_equal_a_count_of_all_strings(spark, length):
    texts, documents = _documents(spark)
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    expected = {}
    for number, d in enumerate(data):
        cut = set()
        for k in range(len(d) - length + 1):
            if counts[d[k : k + length]] > 1:
                cut.update(range(k, k + length))
        kept = bytes(b for k, b in enumerate(d) if k not in cut)
        expected[number] = (len(d), len(cut), hashlib.sha256(kept).hexdigest())
    found = remove_repeated_passages(spark, documents, length).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in found} == expected


def test_empty_tables_and_repeated_rows(spark):
    _, documents = _documents(spark)
    none = documents.where("false")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert near_duplicates(spark, none).count() == remove_repeated_passages(spark, none).count() == 0
    assert benchmark_overlap(spark, none, items).count() == 0
    assert benchmark_overlap(spark, documents, items.where("false")).where("n_hit > 0").count() == 0
    twice = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "x" * 500), (3, "x" * 500)],
                                  "doc_id long, text string")
    found = near_duplicates(spark, twice)
    assert found.count() == 4 and found.where(F.col("kept")).count() == 4
    assert remove_repeated_passages(spark, twice).where("n_removed = 500").count() == 2
