"""Mix sources, languages and topics to target shares of all tokens.

Token counts per combination are raked: scaled to one column's target shares after another until all
of them hold together. Documents are then drawn with the probability that their combination needs, at most 1.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.workspace import Workspace

REST = "(other)"
_LOG = logging.getLogger(__name__)


def rake(tokens: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], rounds: int = 1000,
         close: float = 1e-9) -> np.ndarray:
    """Factors for the token counts of combinations under which every column has its target shares.

    ``codes`` has the place of each combination's value in the column's targets. A target for a value
    without tokens is dropped and the others grow to fill its share."""
    shares = tokens / tokens.sum()
    factors = np.ones(len(tokens))
    for _ in range(rounds):
        worst = 0.0
        for code, target in zip(codes, targets, strict=True):
            present = np.bincount(code, shares, len(target))
            wanted = np.where(present > 0, target, 0)
            wanted = wanted / wanted.sum() if wanted.sum() else present
            margin = np.bincount(code, shares * factors, len(target))
            worst = max(worst, float(np.abs(margin - wanted).max()))
            factors *= np.divide(wanted, margin, out=np.ones_like(margin), where=margin > 0)[code]
        if worst < close:
            break
    return factors


def share_targets(tokens: np.ndarray, named: list[float], power: float = 1.0) -> np.ndarray:
    """Target shares of a column's values: the named ones, then all others.

    The others get what the named ones leave of 1, in proportion to their tokens raised to ``power``.
    If nothing is left, they keep their own share of the tokens and the named ones divide the rest."""
    others = tokens[len(named):]
    left = 1 - sum(named)
    if left < 1e-9:
        left = others.sum() / tokens.sum()
        named = [share * (1 - left) for share in named]
    weights = others**power * (others > 0)
    return np.array([*named, *(left * weights / (weights.sum() or 1))])


def draw_chances(tokens: np.ndarray, factors: np.ndarray, token_share: float) -> np.ndarray:
    """Probabilities in proportion to the factors that draw that share of all tokens.

    A combination that would have to be drawn more than once is kept whole, and the others make up
    for the tokens that it lacks."""
    whole = np.zeros(len(tokens), dtype=bool)
    while True:
        rest = (tokens * factors)[~whole].sum()
        if not rest:
            return np.where(factors > 0, 1.0, 0.0)
        rate = (token_share * tokens.sum() - tokens[whole].sum()) / rest
        more = ~whole & (rate * factors > 1)
        if not more.any():
            return np.where(whole, 1.0, rate * factors)
        whole |= more


def text_form(text: Column) -> Column:
    """A topic for texts without one: the form of the text, which is table, symbols, shouting or prose."""
    def over(share: float, marks: str) -> Column:
        rest = text
        for mark in marks:
            rest = F.replace(rest, F.lit(mark), F.lit(""))
        return F.length(text) - F.length(rest) > share * F.length(text)

    return (F.when(over(0.02, "|"), "table").when(over(0.05, "%$&*#"), "symbols")
            .when(over(0.05, "!"), "shouting").otherwise("prose"))


def with_topic(documents: DataFrame) -> DataFrame:
    """The documents with their own ``topic``, or with the form of the text where there is no such column."""
    return documents if "topic" in documents.columns else documents.withColumn("topic", text_form(F.col("text")))


def mix_to_targets(spark: SparkSession, documents: DataFrame, targets: Mapping[str, Mapping[str, float]],
                   token_share: float = 0.5, seed: int = 0, id_column: str = "doc_id",
                   text_column: str = "text", tempered: Mapping[str, float] | None = None) -> DataFrame:
    """Draw documents so that their tokens have the target shares in every given column.

    ``targets`` maps a column to shares per value. Values that it does not name, and null, share what
    is left of 1. Where nothing is left they keep their own share of the tokens. They are one group,
    unless ``tempered`` has a power for the column: then each of them, and null, has a target of its own,
    its tokens raised to that power. A power below 1 cuts back values that hold much of the text. The
    table to rake has a row per combination that occurs, so such a column names sources, not pages. In expectation
    ``token_share`` of all tokens is drawn. A combination too scarce for its target is kept whole, and
    values that miss their target for it are logged. Tokens are runs of non-blank characters.

    Returns one row per row of ``documents``: ``doc_id``, ``n_tokens``, ``wanted`` (the probability that
    the targets ask for, above 1 for a combination that is too scarce), ``probability`` and ``sampled``.
    The draw depends on seed, id and text only, so a repeated row shares its copy's fate. Empty and
    null texts have no tokens and follow their combination. An empty table gives an empty result.
    """
    columns = list(targets)
    for column, shares in targets.items():
        if any(v < 0 for v in shares.values()) or sum(shares.values()) > 1 + 1e-9:
            raise ValueError(f"the target shares of {column} must not exceed 1")
    tempered = tempered or {}
    groups = [(F.coalesce(F.col(c).cast("string"), F.lit(REST)) if c in tempered else
               F.when(F.col(c).cast("string").isin(*targets[c]), F.col(c).cast("string")).otherwise(REST)).alias(f"group_{k}")
              for k, c in enumerate(columns)]
    names = [f"group_{k}" for k in range(len(columns))]
    # Texts are read once; both the sums and the draw work on these narrow rows.
    rows = Workspace(spark, "source-mix").write(documents.select(
        F.col(id_column).alias("doc_id"), *groups,
        F.coalesce(F.regexp_count(text_column, F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("draw")), "rows")
    cells = rows.groupBy(*names).agg(F.sum("n_tokens").alias("n")).collect()
    tokens = np.array([cell["n"] for cell in cells], dtype=float)
    wanted = chances = np.ones(len(cells))
    if tokens.sum():
        values = [[*targets[c], *sorted({cell[n] for cell in cells} - set(targets[c]))]
                  for c, n in zip(columns, names, strict=True)]
        places = [{value: k for k, value in enumerate(v)} for v in values]
        codes = [np.array([place[cell[n]] for cell in cells]) for place, n in zip(places, names, strict=True)]
        goals = [share_targets(np.bincount(code, tokens, len(v)), list(targets[c].values()), tempered.get(c, 1.0))
                 for c, v, code in zip(columns, values, codes, strict=True)]
        factors = rake(tokens, codes, goals)
        wanted, chances = token_share * factors, draw_chances(tokens, factors, token_share)
        for column, value, code, goal in zip(columns, values, codes, goals, strict=True):
            reached = np.bincount(code, tokens * chances, len(goal)) / (tokens * chances).sum()
            for k in np.flatnonzero(reached < 0.99 * goal):
                _LOG.warning("%s %s has %.4f of the drawn tokens, its target is %.4f", column, value[k], reached[k], goal[k])
    table = spark.createDataFrame(
        [(*(cell[n] for n in names), float(w), float(p)) for cell, w, p in zip(cells, wanted, chances, strict=True)],
        ", ".join(f"{n} string" for n in names) + ", wanted double, probability double")
    uniform = (F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53)))
    return rows.join(F.broadcast(table), names).select(
        "doc_id", "n_tokens", "wanted", "probability", (uniform < F.col("probability")).alias("sampled"))
