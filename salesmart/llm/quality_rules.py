"""Documents kept or dropped by a table of thresholds, evaluated with built-in functions only.

Measures are counted from each whole text: its length, symbols, stop words and lines. Every row of the
threshold table names a measure and the range it must lie in, for all languages or for one. The table
becomes one projection that lists the thresholds a document fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: the space and the control characters from tab to carriage return.
_SPACE = " \t\n\x0b\f\r"
_WINDOW = 5

#: The commonest function words by language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from",
    "de": "der die und in den von zu das sich mit auf des für ist im nicht dem ein eine als",
    "fr": "de la le et les en des un du une que pour est par avec qui dans sur pas au",
    "es": "de la que el en y los las se del un por con no una su para es al lo",
}


@dataclass(frozen=True)
class Threshold:
    """A range that ``measure`` must lie in, bounds included; ``lang`` None means every language."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    lang: str | None = None


#: What any usable text must pass.
BASE = (
    Threshold("few_words", "n_words", low=10),
    Threshold("repeated_words", "repeated_words_pct", high=20),
)

#: What running prose passes and lists, shouting, symbol noise and repeated lines do not.
PROSE = (
    Threshold("short_words", "chars_per_word", low=2),
    Threshold("long_words", "chars_per_word", high=14),
    Threshold("symbols", "symbols_per_word", high=0.1),
    Threshold("capitals", "capitals_per_char", high=0.3),
    Threshold("duplicate_lines", "duplicate_lines_pct", high=50),
    *(Threshold("few_stop_words", "stop_words_pct", low=5, lang=lang) for lang in STOP_WORDS),
)


def _repeated_words(hashes: str) -> Column:
    """Words inside windows that occur twice or more; ``hashes`` holds ``(hash, place)`` in that order.

    Equal neighbours are repeated windows. Back in text order, each adds the words not covered yet."""
    neighbour = lambda j: F.get(F.col(hashes), j)["hash"]
    repeated = F.filter(hashes, lambda x, j: F.coalesce(x["hash"] == neighbour(j + 1), F.lit(False)) | (
        (j > 0) & F.coalesce(x["hash"] == neighbour(F.greatest(j - 1, F.lit(0))), F.lit(False))))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["place"])), start,
        lambda seen, place: F.struct(
            (seen["words"] + place + _WINDOW - F.greatest(place, seen["end"])).alias("words"),
            (place + _WINDOW).alias("end")),
        lambda seen: seen["words"])


def _among(words: str, listed: list[str]) -> Column:
    return F.size(F.filter(words, lambda word: F.lower(word).isin(listed)))


def measure_texts(documents: DataFrame, stop_words: dict[str, str] = STOP_WORDS) -> DataFrame:
    """``doc_id, lang`` and the measures of every row's whole text.

    A null text is an empty one, without words; ratios over nothing are 0. A very long text costs time in
    proportion to its length, or to its sorted length if it repeats itself. Repeated rows each count, and
    other columns are ignored. A language without stop words of its own has a null ``stop_words_pct``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    texts = documents.select(
        "doc_id", "lang", text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"[ \t-\r]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "").alias("lines"))
    window = lambda i: F.xxhash64(*(F.get(F.col("words"), i + k) for k in range(_WINDOW)))
    hashed = texts.withColumn("hashes", F.when(
        F.size("words") > _WINDOW,
        F.transform(F.sequence(F.lit(0), F.size("words") - _WINDOW), window)).otherwise(F.array().cast("array<bigint>")))
    # Most texts repeat no window, so only the others are sorted.
    ordered = hashed.withColumn("hashes", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))))
    removed = lambda chars: F.length("text") - F.length(F.translate("text", chars, ""))
    stops = F.lit(None).cast("int")
    for lang, listed in stop_words.items():
        stops = F.when(F.col("lang") == lang, _among("words", listed.split())).otherwise(stops)
    counted = ordered.select(
        "doc_id", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", _SPACE, "")).cast("long").alias("word_chars"),
        removed("#*$%&|<>").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("hashes").isNull(), 0).otherwise(_repeated_words("hashes")).cast("long").alias("n_repeat_words"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        stops.cast("long").alias("n_stop_words"))
    ratio = lambda part, whole, scale=1: scale * F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counted.select(
        "*",
        ratio("n_repeat_words", "n_words", 100).alias("repeated_words_pct"),
        ratio("word_chars", "n_words").alias("chars_per_word"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_capitals", "word_chars").alias("capitals_per_char"),
        ratio("n_dup_lines", "n_lines", 100).alias("duplicate_lines_pct"),
        ratio("n_stop_words", "n_words", 100).alias("stop_words_pct"))


def failed(thresholds: tuple[Threshold, ...]) -> Column:
    """The names of the thresholds that a measured document fails; a null measure fails none."""
    tests = []
    for t in thresholds:
        outside = F.lit(False)
        if t.low is not None:
            outside |= F.col(t.measure) < t.low
        if t.high is not None:
            outside |= F.col(t.measure) > t.high
        if t.lang is not None:
            outside &= F.col("lang") == t.lang
        tests.append(F.when(outside, F.lit(t.name)))
    return F.array_compact(F.array(*tests)) if tests else F.array().cast("array<string>")


def apply_quality_rules(documents: DataFrame, base: tuple[Threshold, ...] = BASE,
                        rules: tuple[Threshold, ...] = PROSE) -> DataFrame:
    """The measures of every document with ``base_failed``, ``failed_rules`` and ``kept``.

    A document is kept if it passes all thresholds of both tables. See ``measure_texts`` for nulls, empty
    and very long texts.
    """
    judged = measure_texts(documents).select("*", failed(base).alias("base_rules"), failed(rules).alias("rules"))
    return judged.select(
        *(c for c in judged.columns if c not in ("base_rules", "rules")),
        (F.size("base_rules") > 0).alias("base_failed"),
        F.concat("base_rules", "rules").alias("failed_rules"),
        (F.size("base_rules") + F.size("rules") == 0).alias("kept"))
