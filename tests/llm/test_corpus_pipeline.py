"""The whole preparation over small made-up tables."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_every_stage_drops_what_it_should_and_the_rest_is_tokenized(spark):
    # Made-up documents: clean prose, toxic ones, copies, a leaked benchmark item, odd rows, clashing columns.
    rng = random.Random(1)
    words = [f"word{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(400)]
    prose = lambda: " ".join(rng.choices(words, k=80))
    clean = [prose() for _ in range(60)]
    toxic = [f"{prose()}. you {rng.choice(words)} zorbakk {rng.choice(words)} you zorbakk. {prose()}" for _ in range(30)]
    item = prose()
    texts = [*clean, *toxic, clean[0], clean[0] + " end", f"{prose()} {item} {prose()}", None, ""]
    rows = [(k, t, rng.choice(["en", "de", None]), f"src{k % 3}", len(t or ""), "a", 5) for k, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([*rows, (None, prose(), "en", "src0", 9, "a", 5)],
                          "doc_id long, text string, lang string, source string, n_chars long, topic string, toxic int"
                          ).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(60 <= k < 90)) for k in range(90) if k % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("i1", item), ("i2", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert left[0] == set(range(60)) | set(range(90, 95)) | {None}
    assert left[0] - left[1] == {90, 91} and left[1] - left[2] == {92} and left[3] <= left[2]
    assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert found == left[3] - {None}
