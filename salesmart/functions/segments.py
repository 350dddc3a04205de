"""RFM segment rules and their evaluation as one ``CASE WHEN`` expression.

A rule holds inclusive bounds on the three 1..5 scores; ``None`` means unbounded. The first rule that
holds gives the label, and a score triple that matches no rule is ``Others``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHERS = "Others"


@dataclass(frozen=True)
class SegmentRule:
    label: str
    r_min: int | None = None
    r_max: int | None = None
    f_min: int | None = None
    f_max: int | None = None
    m_min: int | None = None
    m_max: int | None = None


# The ten segment rules in evaluation order: label, then (min, max) bounds on R, F and M.
# "Hibernating" can never match, because "At risk" before it covers every triple it would.
DEFAULT_RULES: tuple[SegmentRule, ...] = (
    SegmentRule("Champions", r_min=4, f_min=4, m_min=4),
    SegmentRule("Loyal customers", r_min=3, f_min=4),
    SegmentRule("Potential Loyalists", r_min=3, f_min=2, f_max=3, m_min=2),
    SegmentRule("New customers", r_min=4, f_max=2),
    SegmentRule("Promising", r_min=3, f_max=2, m_max=2),
    SegmentRule("Need Attention", r_min=2, r_max=3, f_min=2, f_max=3, m_min=2),
    SegmentRule("Long time big buy", r_max=2, m_min=4),
    SegmentRule("Small basket size", r_min=3, m_max=2),
    SegmentRule("At risk", r_max=2, f_max=2),
    SegmentRule("Hibernating", r_min=1, r_max=1, f_max=2),
)


def _bounds(score: Column, lo: int | None, hi: int | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (score >= lo)
    if hi is not None:
        cond = cond & (score <= hi)
    return cond


def segment_expr(
    rules: tuple[SegmentRule, ...] | list[SegmentRule] = DEFAULT_RULES,
    r: str = "r_score",
    f: str = "f_score",
    m: str = "m_score",
) -> Column:
    """Fold the rules into one ``when`` chain, evaluated JVM-side per row."""
    rs, fs, ms = F.col(r), F.col(f), F.col(m)
    expr = None
    for rule in rules:
        cond = (
            _bounds(rs, rule.r_min, rule.r_max)
            & _bounds(fs, rule.f_min, rule.f_max)
            & _bounds(ms, rule.m_min, rule.m_max)
        )
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return F.lit(OTHERS) if expr is None else expr.otherwise(F.lit(OTHERS))


def segment_from_rule_table(scores: DataFrame, rules: DataFrame, scale: int = 5) -> DataFrame:
    """Label each score row with the lowest-numbered rule of a rule table that holds.

    ``rules`` has ``rule_no, label, r_min, r_max, f_min, f_max, m_min, m_max`` (NULL = unbounded).
    Scores take only ``scale ** 3`` values, so the rules are first resolved into a lookup of every
    score triple (125 rows for quintiles, whatever the number of customers), which is then
    broadcast-joined to the score rows: no shuffle of the score rows and nothing on the driver.
    """
    spark = scores.sparkSession

    def ok(score: str, lo: str, hi: str) -> Column:
        return (F.col(lo).isNull() | (F.col(score) >= F.col(lo))) & (
            F.col(hi).isNull() | (F.col(score) <= F.col(hi))
        )

    # Every score triple once: id = (r-1)·scale² + (f-1)·scale + (m-1).
    i = F.col("id")
    triples = spark.range(scale ** 3).select(
        (F.floor(i / (scale * scale)) + 1).cast("int").alias("r_score"),
        (F.floor(i / scale) % scale + 1).cast("int").alias("f_score"),
        (i % scale + 1).cast("int").alias("m_score"),
    )
    rule_cols = rules.select("rule_no", "label", "r_min", "r_max", "f_min", "f_max",
                             "m_min", "m_max")
    lookup = (
        triples.join(
            F.broadcast(rule_cols),
            ok("r_score", "r_min", "r_max") & ok("f_score", "f_min", "f_max")
            & ok("m_score", "m_min", "m_max"),
            "left",
        )
        .groupBy("r_score", "f_score", "m_score")
        .agg(F.min_by("label", "rule_no").alias("_label"))
        .select("r_score", "f_score", "m_score",
                F.coalesce(F.col("_label"), F.lit(OTHERS)).alias("_segment"))
    )
    return (
        scores.join(F.broadcast(lookup), ["r_score", "f_score", "m_score"], "left")
        .withColumn("segment", F.coalesce(F.col("_segment"), F.lit(OTHERS)))
        .drop("_segment")
    )
