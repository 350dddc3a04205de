"""Approximate answers with bounded memory per task: distinct counts, quantile scores, heavy
hitters and percentiles.

All of them are mergeable sketches that Spark combines map-side (HyperLogLog++, quantile
summaries, frequent-item counters), so a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_start
from salesmart.functions.money import is_sale, line_revenue, round_money
from salesmart.functions.segments import DEFAULT_RULES, segment_expr
from salesmart.operators.broadcast import join_dimension

# Relative standard deviation of the HyperLogLog++ distinct counts: well inside 5% error for
# nearly every group.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and invoices per month of non-cancelled lines."""
    rows = lines.where(is_sale("invoice") & F.col("invoice_date").isNotNull())
    return rows.groupBy(month_start("invoice_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("invoice", rsd).alias("invoices"),
    )


def quantile_score(value: Column, cutoffs: list) -> Column:
    """1 + the number of cut-offs strictly below ``value``; a NULL value scores 1."""
    score = F.lit(1)
    for c in cutoffs:
        if c is not None:
            score = score + F.when(value > F.lit(c), 1).otherwise(0)
    return score.cast("int")


def approx_rfm_scores(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY,
                      rules=DEFAULT_RULES) -> DataFrame:
    """R, F and M scores from approximate 20/40/60/80% cut-offs, and the rule segment.

    The twelve cut-offs come from one aggregate over all customers (mergeable quantile summaries
    built per task), fetched as a single row; recency is negated so that recent buyers score high.
    """
    probs = [0.2, 0.4, 0.6, 0.8]
    neg_recency = -F.col("recency")
    cuts = metrics.agg(
        F.percentile_approx(neg_recency, probs, accuracy).alias("r"),
        F.percentile_approx("frequency", probs, accuracy).alias("f"),
        F.percentile_approx("monetary", probs, accuracy).alias("m"),
    ).first()
    scored = metrics.select(
        "customer_id",
        quantile_score(neg_recency, cuts["r"] or []).alias("r_score"),
        quantile_score(F.col("frequency"), cuts["f"] or []).alias("f_score"),
        quantile_score(F.col("monetary"), cuts["m"] or []).alias("m_score"),
    )
    return scored.withColumn("segment", segment_expr(rules))


def approx_top_products(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Codes on more than ``share`` of all lines, with their line counts.

    A frequent-items summary (bounded to about 2/``share`` counters per task) proposes every code
    above ``share``/2 of the lines; the candidates are then counted exactly with a broadcast
    semi-join, so counts never understate and never overstate.
    """
    coded = lines.where(F.col("stock_code").isNotNull()).select("stock_code")
    candidates = coded.freqItems(["stock_code"], support=share / 2).select(
        F.explode("stock_code_freqItems").alias("stock_code"))
    counted = join_dimension(coded, candidates, "stock_code", how="left_semi", bounded=True)
    per_code = counted.groupBy("stock_code").agg(F.count(F.lit(1)).alias("est_lines"))
    total = coded.agg(F.count(F.lit(1))).scalar()
    return per_code.where(F.col("est_lines") > total * F.lit(share))


def approx_invoice_value_percentiles(lines: DataFrame,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile invoice values per country, exact counts.

    An invoice's value is its rounded revenue sum, its country the smallest non-NULL country of
    its lines.
    """
    rows = lines.where(is_sale("invoice")).withColumn("_rev", line_revenue())
    invoices = rows.groupBy("invoice").agg(
        round_money(F.sum("_rev")).alias("value"), F.min("country").alias("country"))
    per_country = invoices.groupBy("country").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return per_country.select(
        "country", "invoices",
        *[F.col("_p")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )
