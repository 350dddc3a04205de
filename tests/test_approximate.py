"""Approximate jobs held to their stated error bounds against exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from salesmart import jobs


def test_distinct_counts_within_five_percent(spark, small):
    approx = {r["month"]: r for r in jobs.approx_distinct_customers_monthly(spark, small).collect()}
    lines = jobs.read_input(spark, small, "retail_lines")
    sales = lines.where(F.col("invoice").isNotNull() & ~F.col("invoice").startswith("C")
                        & F.col("invoice_date").isNotNull())
    exact = {r["month"]: r for r in sales.groupBy(
        F.trunc(F.to_date("invoice_date"), "month").alias("month")).agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("invoice").alias("i")).collect()}
    assert set(approx) == set(exact)
    ok = sum(abs(approx[m]["customers"] - exact[m]["c"]) <= 0.05 * exact[m]["c"]
             and abs(approx[m]["invoices"] - exact[m]["i"]) <= 0.05 * exact[m]["i"] for m in exact)
    assert ok >= 0.95 * len(exact)


def test_top_products_cover_heavy_codes_and_never_understate(spark, small):
    got = {r["stock_code"]: r["est_lines"] for r in jobs.approx_top_products(spark, small).collect()}
    coded = jobs.read_input(spark, small, "retail_lines").where(F.col("stock_code").isNotNull())
    total = coded.count()
    exact = {r["stock_code"]: r["count"] for r in coded.groupBy("stock_code").count().collect()}
    for code, n in exact.items():
        if n > 0.001 * total:
            assert code in got
    for code, est in got.items():
        assert exact[code] <= est <= exact[code] + 0.0005 * total
        assert exact[code] > 0.0005 * total


def test_approx_scores_differ_by_at_most_one(spark, small):
    exact = {r["customer_id"]: r for r in jobs.rfm_analysis(spark, small).collect()}
    approx = {r["customer_id"]: r for r in jobs.approx_rfm_scores(spark, small).collect()}
    assert set(exact) == set(approx)
    for cid, r in approx.items():
        for s in ("r_score", "f_score", "m_score"):
            assert abs(r[s] - exact[cid][s]) <= 1
