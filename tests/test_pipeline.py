"""Stages and loads end to end: full load counts and catalog labels, month-by-month history
invariants, and a load stopped at many points that ends like an uninterrupted one."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart import jobs, schemas
from salesmart.plans import pipeline
from salesmart.sources.warehouse import Warehouse

LINE_TYPES = (
    "invoice string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, price decimal(12,4), customer_id bigint, country string, "
    "batch_id bigint, received_at timestamp_ntz"
)
T = dt.datetime


def _lines(spark):
    # Made-up deliveries over three months: customer 1 moves, customer 2 appears twice in one
    # month with two countries at one instant, an anonymous line, a repeated line, a NULL country,
    # a cancellation, and a late line delivered two months after its invoice month.
    rows = [
        ("100", "A", "Mug", 2, T(2022, 1, 5, 9), 2.5, 1, "UK", 1, T(2022, 2, 1, 8)),
        ("100", "A", "Mug", 2, T(2022, 1, 5, 9), 2.5, 1, "UK", 1, T(2022, 2, 1, 8, 0, 1)),
        ("101", "B", None, 1, T(2022, 1, 7, 9), 10.0, 2, "France", 2, T(2022, 2, 2, 8)),
        ("101", "B", None, 1, T(2022, 1, 7, 9), 10.0, 2, "Belgium", 2, T(2022, 2, 2, 8, 0, 1)),
        ("102", "C", "Pad", 3, T(2022, 1, 9, 9), 1.0, None, "UK", 2, T(2022, 2, 2, 8, 0, 2)),
        ("200", "A", "Mug large", 1, T(2022, 2, 3, 9), 2.5, 1, "Spain", 3, T(2022, 3, 1, 8)),
        ("C201", "A", "Mug large", -1, T(2022, 2, 4, 9), 2.5, 3, "UK", 3, T(2022, 3, 1, 8, 0, 1)),
        ("202", "D", "Lamp", 1, T(2022, 2, 5, 9), 40.0, 4, None, 3, T(2022, 3, 1, 8, 0, 2)),
        ("300", "A", "Mug large", 5, T(2022, 3, 2, 9), 2.5, 1, "Spain", 4, T(2022, 4, 1, 8)),
        ("301", "E", "Vase", 1, T(2022, 1, 20, 9), 8.0, 2, "France", 4, T(2022, 4, 1, 8, 0, 1)),
    ]
    from decimal import Decimal
    rows = [r[:5] + (Decimal(str(r[5])),) + r[6:] for r in rows]
    return spark.createDataFrame(rows, LINE_TYPES)


def _deliveries(spark):
    rows = [
        (1, "a/lines_2022_01.parquet", 1, "parquet", T(2022, 2, 1, 8), 2),
        (2, "b/lines_2022_01.parquet", 2, "parquet", T(2022, 2, 2, 8), 3),
        (3, "a/lines_2022_02.parquet", 1, "parquet", T(2022, 3, 1, 8), 3),
        (4, "a/lines_2022_03.parquet", 1, "parquet", T(2022, 4, 1, 8), 2),
    ]
    return spark.createDataFrame(
        rows, "batch_id bigint, file_name string, store_id bigint, file_format string, "
              "delivered_at timestamp_ntz, declared_rows bigint")


def _warehouse(spark, on_write=None):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), on_write=on_write)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_monthly_load_keeps_history(spark):
    wh = _warehouse(spark)
    dim = pipeline.monthly_incremental_load(wh, _lines(spark), _deliveries(spark))
    rows = dim.collect()
    keys = [r["customer_key"] for r in rows]
    assert len(keys) == len(set(keys))
    by_id = {}
    for r in rows:
        by_id.setdefault(r["customer_id"], []).append(r)
    # Mode always: one version per month in which the id was staged.
    assert {cid: len(v) for cid, v in by_id.items()} == {1: 3, 2: 2, 3: 1, 4: 1}
    for versions in by_id.values():
        current = [v for v in versions if v["is_current"]]
        assert len(current) == 1 and current[0]["end_date"] is None
        ordered = sorted(versions, key=lambda v: v["start_date"])
        for older, newer in zip(ordered, ordered[1:]):
            assert older["end_date"] == newer["start_date"]
    assert [v["country_name"] for v in sorted(by_id[1], key=lambda v: v["start_date"])] == [
        "UK", "Spain", "Spain"]
    # Within one instant the smallest country wins.
    assert sorted(by_id[2], key=lambda v: v["start_date"])[0]["country_name"] == "Belgium"
    # The fact describes the last month only.
    fact = wh.read("fact_transaction", schema=schemas.FACT_TRANSACTION)
    assert fact.count() == 2
    # Dates merge on the date: a date seen again is expired and re-added, never duplicated.
    dates = wh.read("dim_date").where("is_current").groupBy("date").count()
    assert dates.where("count > 1").count() == 0


@pytest.mark.parametrize("stop_at", [(1,), (2, 9), (4, 17, 30, 31), (45, 46)])
def test_restart_ends_like_uninterrupted_run(spark, stop_at):
    expected = _rows(pipeline.monthly_incremental_load(_warehouse(spark), _lines(spark),
                                                       _deliveries(spark)))
    events = {"n": 0}

    def stop(event, table):
        events["n"] += 1
        if events["n"] in stop_at:
            raise jobs.StopRequested(f"{event} {table}")

    wh = _warehouse(spark, on_write=stop)
    for _ in range(len(stop_at) + 1):
        try:
            got = pipeline.monthly_incremental_load(wh, _lines(spark), _deliveries(spark))
            break
        except jobs.StopRequested:
            continue
    assert _rows(got) == expected


def test_full_load_counts_and_catalog(spark, small):
    counts = {r["table_name"]: r["row_count"] for r in jobs.full_load(spark, small).collect()}
    assert set(counts) == set(pipeline.ALL_TABLES)
    csv = jobs.read_input(spark, small, "retail_csv")
    data_lines = csv.where((F.col("line_no") > 1) & (F.col("line") != "") & (F.col("line") != "\r"))
    assert counts["bronze"] == data_lines.count()
    assert counts["product_revenue_performance"] <= 10
    published = {r["table_name"]: r for r in jobs.publish_tables(spark, small).collect()}
    for name, spec in schemas.TABLES.items():
        assert published[name]["database_name"] == spec.database
        assert published[name]["row_count"] == counts[name]
        table = spark.table(f"{spec.database}.{name}")
        assert {f.name: f.dataType for f in table.schema.fields} == {
            f.name: f.dataType for f in spec.schema.fields}
        props = {r["key"]: r["value"] for r in
                 spark.sql(f"SHOW TBLPROPERTIES {spec.database}.{name}").collect()}
        assert props["label.layer"] == spec.layer


def test_conform_schema_refuses_mismatches(spark):
    from salesmart.sources.sinks import conform_schema

    bad = spark.createDataFrame([(1, "x")], "customer_id long, extra string")
    with pytest.raises(ValueError):
        conform_schema(bad, schemas.RFM_ANALYSIS)
    too_big = spark.createDataFrame([("12345678901234567890.5",)], "total_revenue string")
    from pyspark.sql import types as T2
    with pytest.raises(Exception):
        conform_schema(too_big, T2.StructType([T2.StructField("total_revenue", schemas.MONEY_TYPE)])).collect()


def test_partitioned_write_has_one_directory_per_day(spark, small):
    out = jobs.write_partitioned(spark, small)
    lines = jobs.read_input(spark, small, "retail_lines")
    assert out.count() == lines.count()
    days = {r[0] for r in lines.select(F.to_date("invoice_date")).distinct().collect()}
    root = out.inputFiles()[0].split("/invoice_date_date=")[0].replace("file:", "")
    dirs = {d for d in os.listdir(root) if d.startswith("invoice_date_date=")}
    assert len(dirs) == len(days)
