"""Phrase mining and centroid clustering against plain Python over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm import collocations as phrases
from salesmart.llm.centroids import cluster_embeddings
from salesmart.llm.phrase_trie import PhraseTrie


def _texts():
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(12)] + ["New", "york", "Éa", "|"]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(
        rng.choices(vocabulary, k=rng.randint(1, 90)))) for _ in range(60)]
    rows = [(lang, text.replace("New", "new york city hall").replace("w3 ", "w3, ").replace("w5 ", "w5\n"))
            for lang, text in rows]
    return [*rows, ("en", None), ("en", ""), ("en", " ., ;"), ("fr", "one"), ("en", "new\tyork  city hall " * 400),
            ("en", "x" * 5000), rows[0], rows[0]]


def _expected(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({k: k + 32 for k in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.mark.parametrize(("longest", "top"), [(5, 2000), (3, 4)])
def test_phrases_equal_a_count_of_all(spark, longest, top):
    rows = _texts()
    documents = spark.createDataFrame([(lang, text, "clash") for lang, text in rows],
                                      "lang string, text string, phrase string").repartition(4)
    found = phrases.collocations(spark, documents, least=5, longest=longest, top=top).collect()
    assert len(found) == len({(r["lang"], r["rank"]) for r in found})
    assert set(map(tuple, found)) == _expected(rows, 5, longest, top)


def test_no_texts_no_phrases(spark):
    none = spark.createDataFrame([("en", None)], "lang string, text string")
    assert phrases.collocations(spark, none).count() == phrases.collocations(spark, none.where("false")).count() == 0


@pytest.mark.parametrize("room", [50, 10**6])
def test_a_trie_that_bursts_and_spills_loses_no_count(room):
    rng = np.random.default_rng(5)
    trie, found, expected = PhraseTrie(3, burst=8), Counter(), Counter()
    for _ in range(20):
        batch = rng.integers(0, 6, (100, 3)).astype(np.uint64) * np.uint64(2**61 - 1)
        expected.update(map(tuple, batch.tolist()))
        trie.add(batch)
        if trie.entries > room:
            keys, counts = trie.spill(room // 2)
            assert trie.entries <= room // 2 and keys.tolist() == sorted(keys.tolist())
            found.update(dict(zip(map(tuple, keys.tolist()), counts.tolist(), strict=True)))
    keys, counts = trie.spill()
    for key, count in zip(map(tuple, keys.tolist()), counts.tolist(), strict=True):
        found[key] += count
    assert found == expected and trie.entries == 0


def _clusters(vectors, clusters, rounds):
    kept = [(k, [math.floor(64 * x) for x in v]) for k, v in vectors
            if v is not None and len(v) == 20 and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    start = sorted((hashlib.sha256(f"1:{k}".encode()).hexdigest(), v) for k, v in kept if k is not None)
    centroids = [v for _, v in start[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return sorted((str(k), nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for k, v in kept)


@pytest.mark.parametrize("count", [3, 300])
def test_clusters_equal_plain_k_means(spark, count):
    # Made-up vectors in 20 dimensions, so that the last block is narrower, with odd rows among them.
    rng = random.Random(count)
    vectors = [(k, [float(np.float32(rng.gauss(k % 5, 1))) for _ in range(20)]) for k in range(count)]
    odd = [(900, None), (901, []), (902, [1.0] * 19), (903, [None] * 20), (904, [float("nan")] * 20),
           (905, [float("-inf")] * 20), (906, [3e30] * 20), (907, [0.0] * 20), (None, [1.0] * 20), vectors[0], vectors[0]]
    rows = [(k, v, k, 1) for k, v in vectors + odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster long, part int").repartition(3)
    found = cluster_embeddings(spark, table, clusters=6, dimensions=20).collect()
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"], r["centroid"]) for r in found) == _clusters(
        vectors + odd, 6, 3)
    assert {r["inertia"] for r in found} == {sum(r["distance"] for r in found)}
    for row in found:
        assert row["cluster_inertia"] == sum(r["distance"] for r in found if r["cluster"] == row["cluster"])
    assert cluster_embeddings(spark, table.where("vec_id is null"), dimensions=20).count() == 0
