"""Near-duplicate vectors searched in several rounds, against all pairs, with little left on disk."""

from __future__ import annotations

import os

import numpy as np

from salesmart.llm import embedding_duplicates as module
from salesmart.session import shared_dir


def test_rounds_find_every_link_and_free_the_tree(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAF", 20)
    monkeypatch.setattr(module, "COPIES", 2)
    rng = np.random.default_rng(5)
    # Made-up vectors: close groups around 40 directions.
    vectors = np.repeat(rng.normal(size=(40, 6)), 5, axis=0) + 0.08 * rng.normal(size=(200, 6))
    df = spark.createDataFrame([(k, "a", v.tolist()) for k, v in enumerate(vectors)],
                               "vec_id long, label string, embedding array<double>")
    folder = f"{shared_dir(spark).removeprefix('file:')}/salesmart"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = {r["vec_id"]: r["n_links"] for r in module.embedding_duplicates(spark, df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert found == dict(enumerate(((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist())) and sum(found.values()) > 100
    (made,) = set(os.listdir(folder)) - before
    tables = os.listdir(f"{folder}/{made}")
    assert sum(t.startswith("found-") for t in tables) > 1
    assert not any(t.startswith(("members-", "centres-")) for t in tables if t != f"centres-{len([t for t in tables if t.startswith('tree-')]) - 1}")
