"""Marts over all sales while months of deliveries are applied one after the other."""

from __future__ import annotations

import datetime as dt
import threading

import oracle
import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import cumulative, marts, rfm
from salesmart.plans.cumulative import all_sales, apply_deliveries
from salesmart.session import new_work_path
from salesmart.sources.warehouse import Warehouse

MARTS = {"revenue_monthly": marts.REVENUE_MONTHLY_SQL, "revenue_country": marts.REVENUE_COUNTRY_SQL,
         "product_revenue_performance": marts.PRODUCT_REVENUE_PERFORMANCE_SQL, "rfm_analysis": rfm.RFM_ANALYSIS_SQL}


@pytest.fixture(scope="module")
def quarters(small, spark):
    """Deliveries dealt to three dates, and a sixth of them not listed, so that few months are applied."""
    deliveries = spark.read.parquet(f"{small}/deliveries.parquet").where("batch_id % 6 <> 0")
    dates = [F.lit(dt.datetime(2024, month, 5)).cast("timestamp_ntz") for month in (1, 2, 3)]
    return deliveries.withColumn("delivered_at", F.element_at(F.array(*dates), (F.col("batch_id") % 3 + 1).cast("int")))


def _matches(wh, small):
    for name, sql in MARTS.items():
        oracle.assert_same(wh.read(name), small, sql)


def test_marts_describe_all_sales_however_months_are_applied(spark, small, quarters):
    lines = jobs.read_input(spark, small, "retail_lines")

    class Stopped(Exception):
        pass

    events = []

    def stop(event, table):
        events.append(table)
        if len(events) in (9, 20):
            raise Stopped

    wh = Warehouse(spark, new_work_path(spark, "cumulative"), on_write=stop)
    for _ in range(3):
        try:
            apply_deliveries(wh, lines, quarters)
            break
        except Stopped:
            continue
    _matches(wh, small)
    sales = all_sales(wh).count()
    assert sales == lines.where("invoice is not null and not startswith(invoice, 'C')").count()

    # A month that is applied again is replaced, not added; nothing is applied twice by itself.
    apply_deliveries(wh, lines, quarters, again=[dt.date(2024, 2, 1), None])
    _matches(wh, small)
    assert all_sales(wh).count() == sales
    before = len(wh.versions("rfm_analysis"))
    apply_deliveries(wh, lines, quarters)
    assert len(wh.versions("rfm_analysis")) == before


def test_nothing_delivered_gives_no_customers(spark, small, quarters):
    lines = jobs.read_input(spark, small, "retail_lines").where("false")
    wh = Warehouse(spark, new_work_path(spark, "cumulative"))
    assert apply_deliveries(wh, lines, quarters).count() == 0 and all_sales(wh).count() == 0


def test_marts_of_the_next_month_are_computed_while_the_last_are_stored(spark, small, quarters, monkeypatch):
    builders, begun, in_time = cumulative.marts, [], []
    second = threading.Event()

    def watched(parts):
        found = builders(parts)

        def revenue_monthly():
            begun.append(1)
            if len(begun) == 2:
                second.set()
            return found["revenue_monthly"]()
        return found | {"revenue_monthly": revenue_monthly}

    def wait(event, table):
        if (event, table) == ("start", "revenue_monthly") and not in_time:
            in_time.append(second.wait(30))

    monkeypatch.setattr(cumulative, "marts", watched)
    wh = Warehouse(spark, new_work_path(spark, "cumulative"), on_write=wait)
    apply_deliveries(wh, jobs.read_input(spark, small, "retail_lines"), quarters)
    assert in_time == [True]
    _matches(wh, small)
