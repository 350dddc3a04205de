"""Erased customers leave every table and older copy, and no total changes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salesmart import jobs, schemas
from salesmart.plans import cumulative, erasure, pipeline
from salesmart.session import new_work_path
from salesmart.sources.warehouse import Warehouse

HOT = 10000


def _ids_on_disk(wh):
    """Every customer id in any Parquet file of the warehouse, old versions included."""
    found = set()
    for folder, _, files in os.walk(wh.root.removeprefix("file:")):
        for name in files:
            if name.endswith(".parquet"):
                file = pq.ParquetFile(os.path.join(folder, name))
                if "customer_id" in file.schema_arrow.names:
                    found |= set(file.read(["customer_id"]).column(0).to_pylist())
    return found


def _revenue(wh):
    return {name: sorted(map(tuple, wh.read(name).collect()), key=str) for name in schemas.MARTS if name != "rfm_analysis"}


def test_no_table_or_copy_holds_an_erased_customer(spark, small):
    wh = Warehouse(spark, new_work_path(spark, "erasure"))
    lines = jobs.read_input(spark, small, "retail_lines")
    result = pipeline.LoadResult()
    bronze = pipeline.store_table(wh, "bronze", pipeline.bronze_rows(lines, jobs.DEFAULT_LOAD_TS), result, None)
    for load_ts in jobs.RELOAD_TS:  # a second load gives each customer an older version
        pipeline.silver_load(wh, bronze, load_ts)
    pipeline.gold_load(wh)
    other = next(iter(_ids_on_disk(wh) - {None, HOT}))
    before, rows = _revenue(wh), wh.read("fact_transaction").count()

    assert erasure.erase_customers(wh, [HOT, other, -1]) == {}
    assert not _ids_on_disk(wh) & {HOT, other}
    assert _revenue(wh) == before and wh.read("fact_transaction").count() == rows
    keys = wh.read("dim_customer").select("customer_key")
    orphans = wh.read("fact_transaction").where("customer_key is not null").join(keys, "customer_key", "left_anti")
    assert orphans.count() == 0

    versions = {name: wh.versions(name) for name in schemas.TABLES}
    erasure.erase_customers(wh, [HOT])
    assert {name: wh.versions(name) for name in schemas.TABLES} == versions


def test_marts_of_applied_months_lose_the_customer_too(spark, small):
    wh = Warehouse(spark, new_work_path(spark, "erasure"))
    lines = jobs.read_input(spark, small, "retail_lines")
    for month in (1, 2):  # two loads, so that the months lie in two versions of the stored sums
        deliveries = jobs.read_input(spark, small, "deliveries").where(F.col("batch_id") % 2 == month - 1).withColumn(
            "delivered_at", F.lit(f"2024-0{month}-01").cast("timestamp_ntz"))
        cumulative.apply_deliveries(wh, lines.where(F.col("batch_id") % 2 == month - 1), deliveries)
    before, rows = _revenue(wh), cumulative.all_sales(wh).count()
    erasure.erase_customers(wh, [-1])
    assert _revenue(wh) == before and cumulative.all_sales(wh).count() == rows
    erasure.erase_customers(wh, [HOT])
    assert HOT not in _ids_on_disk(wh)
    assert _revenue(wh) == before and cumulative.all_sales(wh).count() == rows
