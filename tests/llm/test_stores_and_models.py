"""Round trips of the file formats, exact embedding links, and models on made-up rows."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.embedding_duplicates import embedding_duplicates
from salesmart.llm import token_store
from salesmart.llm.mixing import mix_to_targets
from salesmart.llm.quality_model import filter_by_perplexity, kneser_ney
from salesmart.llm.token_store import read_tokens, write_tokens
from salesmart.llm.toxicity import Composed, Reach, Scorer, labelled_texts, learn_grammar, score_toxicity
from salesmart.llm.url_reputation import judge_urls
from salesmart.llm.warc import read_warc, record, records, write_warc
from salesmart.llm.wavelet import WaveletMatrix
from salesmart.session import new_work_path


@pytest.mark.parametrize("length", [0, 1, 511, 5000])
def test_wavelet_matrix_answers_in_place(length):
    values = np.random.default_rng(1).integers(0, 50, length)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 6).to_bytes())
    assert matrix.values().tolist() == values.tolist()
    for place in range(0, length, 97):
        assert matrix.access(place) == values[place]
        assert matrix.count(7, place // 2, place) == int((values[place // 2 : place] == 7).sum())
    assert matrix.places(7).tolist() == np.flatnonzero(values == 7).tolist()
    assert matrix.count(64) == 0


def test_tokens_survive_the_files(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's a TEST, isn't it?", None, "", "a\x01b \x01 c", "<|endoftext|> <|ENDOFTEXT|> é 　x", "ß" * 50]
    rows = spark.createDataFrame([(k * 3 - 5, t) for k, t in enumerate(texts)] + [(None, "lost")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in read_tokens(write_tokens(spark, rows, new_work_path(spark, "t"), path, 2)).collect()}
    start = 0
    for k, text in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        row = found.pop(k * 3 - 5)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found


def test_a_full_word_table_forgets_rare_words_only(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_store, "CACHED_WORDS", 40)
    encoder = token_store.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for k in range(12):
        text = "the same words " + " ".join(f"new{k}x{j}" for j in range(15))
        (_, ids, bounds), = encoder.encode(pa.array([text, None, ""]))
        assert ids.tolist() == encoder._encode(text).tolist() and bounds.tolist() == [0, len(ids), len(ids), len(ids)]
        assert len(encoder._known) <= 40 + 18
    assert encoder._uses.max() > 1


def test_warc_round_trip_and_damage(spark):
    pages = spark.createDataFrame([(1, "http://a/\r\nx", "same"), (2, None, "same"), (3, "u", None), (4, "u", "ü\r\n\r\n")],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r for r in read_warc(write_warc(spark, pages, new_work_path(spark, "w"))).collect()}
    assert (found[1]["record_type"], found[1]["refers_to"], found[1]["payload_bytes"]) == ("revisit", 2, 4)
    assert bytes(found[4]["payload"]).decode() == "ü\r\n\r\n" and found[3]["payload_bytes"] == 0
    good = record(1, "u", b"text", None)
    assert len(list(records(io.BytesIO(good + good)))) == 2
    with pytest.raises(ValueError):
        list(records(io.BytesIO(good[:-9])))


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("salesmart.llm.embedding_duplicates.LEAF", 30)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = [(base[k % 40] + rng.normal(size=8) * 0.08 * (k % 3)).tolist() for k in range(240)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, vectors[0], None), (904, [], 1)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.arange(240)[:, None] % 2 == np.arange(240) % 2)
    reach = linked
    while (wider := reach @ reach).sum() != reach.sum():
        reach = wider
    found = {r["vec_id"]: r for r in embedding_duplicates(
        spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    for k in range(240):
        assert (found[k]["n_links"], found[k]["component_id"]) == (linked[k].sum() - 1, int(np.argmax(reach[k])))
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(900, 905))


def test_multiples_of_one_vector_are_one_group(spark, monkeypatch):
    monkeypatch.setattr("salesmart.llm.embedding_duplicates.LEAF", 30)
    rows = [(k, [0.1 * k, 0.3 * k, -0.7 * k]) for k in range(1, 200)] + [(k, [0.0, float(k), 0.0]) for k in range(200, 300)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("label", F.lit(1))
    found = embedding_duplicates(spark, table).groupBy("component_id", "n_links").count().collect()
    assert {tuple(r) for r in found} == {(1, 198, 199), (200, 99, 100)}


def test_toxicity_learns_stems_and_reads_clauses(spark):
    # Made-up words: "grobnik" and its forms stand for an insult.
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in ("mor", "tel", "vas", "ulm", "pir") for b in ("an", "esh", "ido", "ur", "ok", "int")]
    def text(toxic):
        words = rng.choices(plain, k=40)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(40), "grobnik" + rng.choice(["", "a", "en", "ov"]))
        return " ".join(words)
    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)] + [(900, None, 1), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = learn_grammar(spark, table.where("doc_id < 200 or doc_id >= 900"))
    scored = score_toxicity(table, grammar).join(table, "doc_id").where("doc_id between 200 and 399")
    assert scored.where((F.col("score") >= 0.7) != (F.col("toxic") == 1)).count() == 0
    scorer = Scorer(grammar)
    assert scorer.clause("you grobnik") > scorer.clause("they said it is a grobnik") > 0
    assert scorer.clause("not grobnik") < scorer.clause("grobnik")
    assert learn_grammar(spark, table.where("toxic = 0")).insults == {}


def test_composed_transducers_mark_what_follows():
    rng = random.Random(2)
    roles = [rng.choice(["target", "negation", "report", None, None, None]) for _ in range(60)]
    after = lambda role, reach, i: any(r == role for r in roles[max(0, i - reach) : i])
    found = Composed(Reach("target", 3), Reach("negation", 2), Reach("report", None)).read(roles)
    assert found == [(after("target", 3, i), after("negation", 2, i), after("report", 60, i)) for i in range(60)]


def test_labels_join_documents_with_a_column_of_that_name(spark):
    documents = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (None, 1)], "doc_id long, toxic int")
    assert [tuple(r) for r in labelled_texts(documents, labels).collect()] == [("a", 1)]


def test_probabilities_add_up_and_clean_text_is_kept(spark):
    counts = np.random.default_rng(2).poisson(0.4, (6, 6, 6))
    assert np.allclose(np.exp(kneser_ney(counts)).sum(axis=-1), 1)
    good = [(k, "the cat sat on the mat and ran home " * 5, "en") for k in range(50)]
    odd = [(90, "#%#% $$ 99 !!" * 20, "en"), (91, None, "en"), (92, "", None), (93, "the cat ran home on the mat", None)]
    table = spark.createDataFrame(good + odd, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in filter_by_perplexity(spark, table, table.where("doc_id < 40")).where("kept").collect()}
    assert set(range(50)) <= kept and not kept & {90, 91, 92}


def test_words_in_random_order_are_dropped(spark):
    # Made-up sentences; the shuffled ones hold the same words.
    rng = random.Random(4)
    def text(shuffled):
        said = [f"the {rng.choice(['old', 'red', 'big'])} {rng.choice(['cat', 'dog', 'fox'])} "
                f"{rng.choice(['sat', 'ran', 'hid'])} near my {rng.choice(['house', 'tree', 'barn'])}" for _ in range(12)]
        found = " ".join(said).split()
        return " ".join(rng.sample(found, len(found)) if shuffled else found)
    table = spark.createDataFrame([(k, text(k >= 300), "en") for k in range(400)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in filter_by_perplexity(spark, table, table.where("doc_id < 200")).where("kept").collect()}
    assert len(kept & set(range(200, 300))) > 90 and not kept & set(range(300, 400))


def test_mix_reaches_its_targets(spark):
    rows = [(k, "w " * (1 + k % 7), "big" if k % 3 else "small", None if k % 11 == 0 else "en") for k in range(20000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    drawn = mix_to_targets(spark, table, {"source": {"big": 0.5}, "lang": {"en": 0.9}}).join(table.drop("n_tokens"), "doc_id")
    shares = drawn.agg(*(F.sum(F.when(test, F.col("n_tokens") * F.col("probability")).otherwise(0))
                         / F.sum(F.col("n_tokens") * F.col("probability")) for test in
                         (F.col("source") == "big", F.col("lang") == "en"))).first()
    assert np.allclose(list(shares), [0.5, 0.9], atol=1e-6)
    assert drawn.where("probability > 1").count() == 0
    assert mix_to_targets(spark, table.where("false"), {"source": {"big": 0.5}}).count() == 0


def test_mix_keeps_scarce_languages_whole_and_the_rest_at_its_amount(spark, caplog):
    rows = [(k, "w " * 10, "es" if k % 1000 == 0 else "en") for k in range(5000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    drawn = mix_to_targets(spark, table, {"lang": {"en": 0.8, "es": 0.2}}, token_share=0.6).join(table, "doc_id")
    chances = {r["lang"]: r["p"] for r in drawn.groupBy("lang").agg(F.max("probability").alias("p")).collect()}
    assert chances["es"] == 1 and np.isclose(chances["en"], (0.6 * 5000 - 5) / 4995)
    assert drawn.where("lang = 'es' and wanted > 1").count() == 5
    assert "lang es" in caplog.text


def test_mix_keeps_the_share_of_languages_without_a_target(spark):
    rows = [(k, "w " * 10, ["en", "de", "en", None, "it"][k % 5]) for k in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    drawn = mix_to_targets(spark, table, {"lang": {"en": 0.5, "de": 0.5}}, token_share=0.5).join(table, "doc_id")
    chances = {r["lang"]: r["p"] for r in drawn.groupBy("lang").agg(F.max("probability").alias("p")).collect()}
    assert np.allclose([chances[k] for k in ("en", "de", "it", None)], [0.375, 0.75, 0.5, 0.5])


def test_mix_cuts_back_any_source_that_holds_much(spark):
    rows = [(k, "w " * 10, "c" if k % 10 == 0 else "a" if k % 10 == 1 else None if k % 10 == 2 else "b") for k in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mix_to_targets(spark, table, {"source": {"a": 0.1}}, token_share=0.2, tempered={"source": 0.5}).join(table, "doc_id")
    found = {r["source"]: r["p"] for r in drawn.groupBy("source").agg((F.sum("probability") / 200).alias("p")).collect()}
    roots = 0.9 / (0.7**0.5 + 2 * 0.1**0.5)
    assert np.allclose([found[k] for k in ("a", "b", "c", None)], [0.1, roots * 0.7**0.5, roots * 0.1**0.5, roots * 0.1**0.5])


def test_urls_by_rule_and_reputation(spark):
    rows = [(k, f"http://bad{k % 3}.spam.org/x?{k}", True) for k in range(300)]
    rows += [(1000 + k, f"http://h{k % 20}.fine.org/", k % 50 == 0) for k in range(1000)]
    rows += [(3000, "http://bad0.spam.org/ok/1", None), (3001, None, None), (3002, "HTTP://New.SPAM.org#a", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = {r["page_id"]: r for r in judge_urls(spark, pages, F.col("bad"), [("allow", "spam.org", "/ok/")]).collect()}
    assert found[0]["verdict"] == "block" and found[1000]["verdict"] == "allow"
    assert (found[3000]["rule"], found[3000]["verdict"]) == ("spam.org/ok/", "allow")
    assert (found[3001]["host"], found[3001]["verdict"], found[3002]["host"]) == ("", "allow", "new.spam.org")


def test_hosts_well_above_the_overall_rate_are_blocked(spark):
    rows = [(k, f"http://www.fine{k % 20}.org/", k % 2000 < 100) for k in range(2000)]
    rows += [(5000 + k, "http://www.planted.org/", k % 5 < 2) for k in range(500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    judged = judge_urls(spark, pages, F.col("bad"))
    blocked = judged.where("verdict = 'block'").select("host", (F.col("low") < 0.5).alias("below_half")).distinct().collect()
    assert [tuple(r) for r in blocked] == [("www.planted.org", True)]
