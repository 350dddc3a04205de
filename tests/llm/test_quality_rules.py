"""Quality thresholds against a plain Python count of the same measures."""

from __future__ import annotations

import random
import re
from collections import Counter

from salesmart.llm.quality_rules import PROSE, STOP_WORDS, apply_quality_rules, measure_texts


def _texts():
    # Made-up texts: prose, lists, shouting, repeated lines and windows, and odd rows.
    rng = random.Random(3)
    words = STOP_WORDS["en"].split() + [f"word{k}" for k in range(60)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(20)]
    return [*prose, None, "", " \n\t ", "a b c d e a b c d e", "a a a a a a a", "x " * 4000, "one\none\n\n\none \ntwo",
            " | ".join(words), " ".join(words).upper() + "!!", "a### b$ c d", "Ünï côdé \U0001f600 word",
            "\n".join(prose[:3] * 3), " ".join(prose)]


def _count(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_equal_a_plain_count(spark):
    texts = _texts()
    rows = [(k, t, ["en", "de", None, "xx"][k % 4], "clash") for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, words string")
    found = apply_quality_rules(documents).collect()
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
            for r in found} == {k: _count(t) for k, t in enumerate(texts)}
    for row in found:
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
        assert row["kept"] == (not row["failed_rules"])


def test_prose_stays_and_noise_goes(spark):
    prose = "The cat sat on the mat and it was happy that the sun was out for most of this long day in May."
    noise = [" | ".join(f"item{k}" for k in range(40)), prose.upper() + "!!", prose.replace(" ", "### "), "too short"]
    rows = [(k, text, "en") for k, text in enumerate([prose, *noise])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in apply_quality_rules(documents).where("kept").collect()}
    assert kept == {0}
    assert apply_quality_rules(documents, base=(), rules=()).where("kept").count() == len(rows)


def test_rules_run_in_projections_alone(spark):
    documents = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, None, None)],
                                      "doc_id long, text string, lang string")
    judged = apply_quality_rules(documents, rules=PROSE)
    assert judged.count() == 3
    assert measure_texts(documents.where("false")).count() == 0
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
