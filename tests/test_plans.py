"""Physical plans stay JVM-side and never rank customer- or fact-sized data in one task."""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.plans import marts, pipeline, rfm

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "rfm_analysis", "fact_transaction", "dim_customer", "dim_product", "revenue_monthly",
    "product_revenue_performance", "repeat_purchase_gaps", "dedupe_lines", "scd2_upsert",
    "csv_scan", "fact_history_keys", "line_quality_profile",
])
def test_no_python_and_no_global_ranking(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for op in PYTHON_OPERATORS:
        assert op not in plan, op
    # ntile over all customers or all fact rows would run in a single task.
    assert "ntile(" not in plan


@pytest.mark.parametrize("name", ["dim_customer", "dim_product", "dim_country", "rfm_analysis"])
def test_growing_dimensions_are_not_ranked_in_one_task(spark, small, name):
    lines = _plan(getattr(jobs, name)(spark, small)).splitlines()
    # A window prints its partition columns before its order; one without them starts with the order.
    ranked = [line for line in lines if "Window [" in line and "row_number()" in line]
    assert not [line for line in ranked if "windowspecdefinition(" in line
                and " ASC" in line.split("windowspecdefinition(")[1].split(",")[0]]


def test_countries_are_not_forced_into_a_broadcast(spark, small):
    with_small_limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.star_schema(spark, small, names=("dim_country",))[1])
        assert "SortMergeJoin [country#" in plan and "BroadcastHashJoin [country#" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_small_limit)


def test_marts_filter_and_prune_at_the_scan(spark, small):
    plan = _plan(jobs.revenue_country(spark, small))
    scans = [line for line in plan.splitlines() if "retail_lines.parquet" in line]
    assert scans
    # The fact scan carries the cancellation filter; the dimension scan (cancellations
    # included) reads the country alone. No scan reads columns the mart does not use.
    assert any("StringStartsWith(invoice,C)" in line for line in scans)
    for line in scans:
        read = line.split("ReadSchema:")[1]
        assert "description" not in read and "received_at" not in read


def test_marts_share_one_scan_of_the_fact(spark, odd):
    dims, fact = jobs.star_schema(spark, odd)
    sums = pipeline.fact_by_mart(fact)
    built = pipeline.gold_marts(sums, dims)
    direct = {
        "revenue_monthly": marts.revenue_monthly(fact, dims["dim_date"]),
        "product_revenue_performance": marts.product_revenue_performance(fact, dims["dim_product"]),
        "revenue_country": marts.revenue_country(fact, dims["dim_country"]),
        "rfm_analysis": rfm.rfm_analysis(fact, dims["dim_date"], dims["dim_customer"]),
    }
    assert built.keys() == direct.keys()
    for name, mart in direct.items():
        assert sorted(map(str, built[name]().collect())) == sorted(map(str, mart.collect())), name
    # The sums are stored, so no mart goes back to the lines.
    assert all("retail_lines" not in _plan(part) for part in sums.values())
