"""Score toxic language with a weighted finite-state grammar over clauses.

Insults are learned from labelled documents as word stems with weights. An automaton finds them in a
text, and the clause around each match is then read by small transducers for targets, negation and reported
speech, composed into one: a target makes an insult weigh more, a negation shortly before it or a verb of
reported speech weighs it down, and a threat counts when it stands near a target. The clauses' weights add
up to the document's score. Reading takes time in proportion to a text's length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.workspace import Workspace

# Words that the grammar knows, in English, German, French and Spanish.
TARGETS = frozenset("you your he she they them him her this du dich dir ihr er sie dieser tu toi vous il elle "
                    "eux ce tú ti usted ustedes él ella ellos este".split())
NEGATIONS = frozenset("not no never isn't aren't nicht kein keine nie pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset("said says wrote called claimed quoted sagte schrieb nannte behauptete dit écrit appelé "
                    "affirmé dijo escribió llamó afirmó".split())
THREATS = frozenset("kill hurt destroy murder töten umbringen vernichten tuer détruire frapper matar destruir "
                    "golpear".split())

NEGATED, REPORTED, TARGETED, THREAT = 0.4, 0.5, 1.1, 0.8
NEGATION_REACH, TARGET_REACH = 3, 3
_ROLES = {word: role for role, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
          for word in words}
STEM_LENGTHS = (4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:,\n]")


def _features(word: str) -> list[str]:
    """A word itself, marked by a closing blank, and its stems."""
    return [word + " ", *(word[:n] for n in STEM_LENGTHS if len(word) >= n)]


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[str]:
    for value in batch.column(column):
        yield (value.as_py() or "").lower()


def _count(candidates: frozenset[str] | None):
    """Documents per feature, by label, with a bit set of the words seen before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[int]] = {}
            for text, toxic in zip(_texts(batch, 0), batch.column(1).to_pylist(), strict=True):
                before, seen = 0, {}
                for word in _WORD.findall(text):
                    for feature in _features(word) if len(word) > 2 else ():
                        if candidates is None or feature in candidates:
                            seen[feature] = seen.get(feature, 0) | 1 << before
                    before = (len(word) * 31 + ord(word[0]) * 7 + ord(word[-1])) % 63
                for feature, bits in seen.items():
                    row = found.setdefault(feature, [0, 0, 0])
                    row[toxic] += 1
                    row[2] |= bits
            columns = list(zip(*found.values(), strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                ["feature", "clean", "toxic", "bits"])
    return run


@dataclass(frozen=True)
class Grammar:
    """Insult stems, and whole words with a closing blank, with the weight of each."""

    insults: dict[str, float]


def labelled_texts(documents: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents, both tables sharing ``doc_id``.

    Of more than ``most_rows`` labels an even sample of that size is taken, by a hash of the id. That
    bounds what is sent to the tasks, and the texts are not shuffled."""
    some = (labels.where("toxic is not null").select("doc_id", "toxic")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    return documents.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic")


def learn_grammar(spark: SparkSession, labelled: DataFrame, least_share: float = 0.01) -> Grammar:
    """Learn insults from ``labelled (text, toxic)``, where ``toxic`` is 0 or 1.

    A feature is a word or stem found in at least ``least_share`` of the toxic documents, after many
    different words (so that a passage copied into many documents teaches nothing), and in toxic
    documents far more often than chance allows, and in next to no others. Its weight is the share of toxic documents among
    those that hold it. Rows with a null label or text are left out; without toxic rows there are no
    insults, and only threats count.
    """
    space = Workspace(spark, "toxicity-grammar")
    rows = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not totals.get(1):
        return Grammar({})
    schema = "feature string, clean long, toxic long, bits long"
    sums = [F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.bit_count(F.bit_or("bits")).alias("contexts")]
    often = max(3, math.ceil(least_share * totals[1]))
    # At most 1 / least_share times the features of a document can be this frequent.
    common = space.write(
        rows.where("toxic = 1").mapInArrow(_count(None), schema).groupBy("feature").agg(*sums)
        .where((F.col("toxic") >= often) & (F.col("contexts") >= 0.4 * F.least(F.col("toxic"), F.lit(24)))), "common")
    candidates = frozenset(r["feature"] for r in common.select("feature").collect())
    counted = space.write(rows.mapInArrow(_count(candidates), schema).groupBy("feature").agg(*sums), "counted")
    base = totals[1] / (totals[1] + totals.get(0, 0) + 1)
    insults = {}
    for r in counted.where("toxic > 30 * clean").collect():
        share = (r["toxic"] + 0.5) / (r["toxic"] + r["clean"] + 1)
        surprise = r["toxic"] * math.log(share / base) + r["clean"] * math.log((1 - share) / (1 - base))
        if surprise > math.log(len(candidates)) + 2:
            insults[r["feature"]] = min(share, 0.97)
    space.drop("common", "counted")
    return Grammar(insults)


@dataclass(frozen=True)
class Reach:
    """A transducer that marks the ``words`` words after one of its ``role``; None marks all that follow.

    Its state is how many words are still to be marked, or -1 for all."""

    role: str
    words: int | None

    def step(self, state: int, role: str | None) -> tuple[int, bool]:
        if role == self.role:
            return self.words or -1, state != 0
        return state - (state > 0), state != 0


class Composed:
    """Transducers that read the same words side by side, as one. Arcs are built when first taken."""

    def __init__(self, *parts: Reach):
        self._parts = parts
        self._arcs: dict[tuple, tuple[tuple[int, ...], tuple[bool, ...]]] = {}

    def read(self, roles: list[str | None]) -> list[tuple[bool, ...]]:
        """The marks of every word, one from each transducer."""
        state, out = (0,) * len(self._parts), []
        for role in roles:
            arc = self._arcs.get((state, role))
            if arc is None:
                steps = [part.step(s, role) for part, s in zip(self._parts, state, strict=True)]
                arc = self._arcs[state, role] = (tuple(s for s, _ in steps), tuple(m for _, m in steps))
            state, marks = arc
            out.append(marks)
        return out


_AFTER = Composed(Reach("target", TARGET_REACH), Reach("negation", NEGATION_REACH), Reach("report", None))
_BEFORE = Composed(Reach("target", TARGET_REACH))


class Scorer:
    """A grammar compiled for reading texts."""

    def __init__(self, grammar: Grammar):
        self._insults = grammar.insults
        self._automaton = ahocorasick.Automaton()
        for key in {*(f.strip() for f in grammar.insults), *THREATS}:
            self._automaton.add_word(key, len(key))
        self._automaton.make_automaton()

    def _weight(self, word: str) -> float:
        return max((self._insults.get(f, 0.0) for f in _features(word)), default=0.0)

    def clause(self, text: str) -> float:
        """The weight of one clause: how likely its matches, taken together, are toxic."""
        words = _WORD.findall(text)
        roles = [_ROLES.get(word) for word in words]
        left = 1.0
        for word, role, (after, negated, reported), (before,) in zip(
                words, roles, _AFTER.read(roles), reversed(_BEFORE.read(roles[::-1])), strict=True):
            near = after or before or role == "target"
            weight = min(self._weight(word) * (TARGETED if near else 1), 0.98)
            if word in THREATS and near:
                weight = max(weight, THREAT)
            if weight:
                weight *= (NEGATED if negated else 1) * (REPORTED if reported else 1)
                left *= 1 - weight
        return 1 - left

    def clauses(self, text: str) -> list[tuple[str, float]]:
        """Clauses with a match, and the weight of each."""
        text, found, done = text.lower(), [], 0
        for end, size in self._automaton.iter(text):
            start = end - size + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            cut = max(text.rfind(mark, done, start) for mark in ".!?;:,\n") + 1
            stop = _CLAUSE_END.search(text, end + 1)
            clause = text[max(cut, done) : stop.start() if stop else len(text)]
            done = stop.start() if stop else len(text)
            weight = self.clause(clause)
            if weight:
                found.append((clause.strip(), weight))
        return found


def _score(grammar: Grammar):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(grammar)
        for batch in batches:
            scores, clauses = [], []
            for value in batch.column(1):
                found = scorer.clauses(value.as_py() or "")
                scores.append(1 - math.prod(1 - weight for _, weight in found))
                clauses.append([clause for clause, _ in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(clauses, pa.list_(pa.string()))],
                ["doc_id", "score", "clauses"])
    return run


def score_toxicity(documents: DataFrame, grammar: Grammar, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Score whole texts: ``doc_id``, ``score`` from 0 to 1, and the matched ``clauses``.

    Null and empty texts score 0. Every row is scored by its text alone, so repeated rows agree.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        _score(grammar), f"doc_id {kind}, score double, clauses array<string>")
