"""Loads from CSV files, publishing under given names, reloads, and removal of replaced files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from salesmart import jobs, schemas
from salesmart.plans import pipeline
from salesmart.sources.csv import read_csv_files
from salesmart.sources.sinks import publish_table, table_labels
from salesmart.sources.warehouse import Warehouse

FIRST, SECOND = (dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in (2, 3))

# Made-up deliveries: odd header spellings, carriage returns, blank lines, quotes inside a field,
# a comma inside quotes, an unparsable price, a missing field and non-ASCII text.
FILES = {
    "store-1/january.csv": (
        "INVOICE;whatever\r\n"
        '100,A,"Mug, ""large""",2,2024-01-05 09:00:00,2.50,1.0,UK\r\n'
        "\r\n"
        '101,B,"Mug" large,1,2024-01-06 09:00:00,"1,25",2.0,France\n'
    ),
    "store-2/january.csv": "Invoice,StockCode\n102,C,Théière \\,3,2024-02-07 10:00:00,4,,UK\n\n103,D\n",
    "header-only.csv": "Invoice\n",
    "empty.csv": "",
}
ROWS = {
    ("100", "A", 'Mug, "large"', 2, dt.datetime(2024, 1, 5, 9), Decimal("2.5000"), 1, "UK"),
    ("101", "B", '"Mug" large', 1, dt.datetime(2024, 1, 6, 9), None, 2, "France"),
    ("102", "C", "Théière \\", 3, dt.datetime(2024, 2, 7, 10), Decimal("4.0000"), None, "UK"),
    ("103", "D", None, None, None, None, None, None),
}


@pytest.fixture
def folder():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return root


def _root():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "warehouse")


def _files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_csv_files_are_read_whole(spark, folder):
    rows = read_csv_files(spark, folder).select(*schemas.LINE_FIELDS).collect()
    assert len(rows) == len(ROWS) and {tuple(r) for r in rows} == ROWS
    one = read_csv_files(spark, f"{folder}/store-2/january.csv")
    assert {r["invoice"] for r in one.collect()} == {"102", "103"}


def test_a_large_file_loses_only_its_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "large.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("header\n" + "".join(f"{n},A,,1,,1,,\n" for n in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        lines = read_csv_files(spark, path)
        assert lines.rdd.getNumPartitions() > 5
        assert lines.agg(F.count_distinct("invoice"), F.count("*")).first()[:] == (20_000, 20_000)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_load_cleanup_and_reload(spark, folder):
    root = _root()
    tables = schemas.configured_tables(
        databases={"gold": "test_marts"}, names={"rfm_analysis": "segments"},
        labels={"rfm_analysis": {"owner": "the buyer's desk"}})
    catalog = pipeline.Catalog(spark, f"{root}/catalog", tables=tables)
    wh, first = pipeline.load_csv_files(spark, folder, root, FIRST, catalog)
    assert first.counts["bronze"] == 4 and first.counts["dim_customer"] == 2
    published = spark.table("test_marts.segments")
    assert {r["customer_id"]: r["monetary"] for r in published.collect()}[1] == Decimal("5.00")
    assert table_labels(spark, "test_marts", "segments") == {"owner": "the buyer's desk"}
    assert not spark.catalog.tableExists("test_marts.rfm_analysis")

    raw = spark.createDataFrame([(1, 1, "header"), (1, 2, "100,A,Mug,2,2024-01-05 09:00:00,2.5,1,UK")],
                                "batch_id long, line_no long, line string")
    second = pipeline.full_load(wh, raw, SECOND, catalog)
    before = {n: sorted(map(str, wh.read(n, schema=s.schema).collect())) for n, s in schemas.TABLES.items()}
    assert len(before["dim_customer"]) == 3 and len(before["bronze"]) == 1
    assert pipeline.remove_replaced_versions(wh) == len(schemas.TABLES)
    assert pipeline.remove_replaced_versions(wh) == 0
    for name, spec in schemas.TABLES.items():
        assert sorted(map(str, wh.read(name, schema=spec.schema).collect())) == before[name]
        assert wh.versions(name) == [second.versions[name]]
    current = {f"{wh.version_path(n, v)}/" for n, v in second.versions.items()}
    assert all(any(f.startswith(c) for c in current) for f in _files(root))
    assert spark.table("test_marts.segments").count() == second.counts["rfm_analysis"]
    pipeline.full_load(wh, raw, SECOND, catalog)
    assert wh.read("dim_customer").count() == 4


@pytest.mark.parametrize("path, root", [("", "/somewhere"), (" ", "/somewhere"), ("/somewhere", "")])
def test_empty_paths_are_refused(spark, path, root):
    with pytest.raises(ValueError):
        pipeline.load_csv_files(spark, path, root, FIRST)


def test_unknown_table_names_are_refused():
    with pytest.raises(ValueError):
        schemas.configured_tables(names={"dim_custmer": "customers"})


def test_failed_reload_keeps_the_published_table(spark):
    wh = Warehouse(spark, _root())
    rows = spark.range(3).select("id", F.lit("x").alias("name"))
    path = wh.version_path("t", wh.write("t", rows))
    publish_table(spark, path, rows.schema, "test_reload", "t", {"layer": "silver"},
                  database_location=f"{wh.root}/catalog")
    with pytest.raises(ValueError):
        publish_table(spark, path, rows.select("id").schema, "test_reload", "t")
    assert spark.table("test_reload.t").count() == 3
    assert table_labels(spark, "test_reload", "t") == {"layer": "silver"}
    path = wh.version_path("t", wh.write("t", rows.where("id = 1")))
    publish_table(spark, path, rows.schema, "test_reload", "t")
    assert [tuple(r) for r in spark.table("test_reload.t").collect()] == [(1, "x")]
    assert table_labels(spark, "test_reload", "t") == {"layer": "silver"}


def test_published_dimension_holds_only_the_second_load(spark, small):
    merged = {tuple(r) for r in jobs.scd2_upsert(spark, small).select("customer_key", "country_name").collect()}
    rows = jobs.publish_table(spark, small).select("customer_key", "country_name").collect()
    assert len(rows) == len(merged) and {tuple(r) for r in rows} == merged


def test_silver_and_gold_counts(spark, small):
    con = duckdb.connect()
    one = lambda sql: con.execute(f"SELECT {sql} FROM '{small}/retail_lines.parquet'").fetchone()[0]
    silver = {r["table_name"]: r["row_count"] for r in jobs.silver_load(spark, small).collect()}
    assert silver == {
        "dim_customer": one("count(DISTINCT customer_id)"),
        "dim_product": one("count(DISTINCT stock_code)"),
        "dim_country": one("count(DISTINCT country)"),
        "dim_date": one("count(DISTINCT CAST(invoice_date AS DATE))"),
        "fact_transaction": one("count(*) FILTER (invoice NOT LIKE 'C%')"),
    }
    gold = {r["table_name"]: r["row_count"] for r in jobs.gold_load(spark, small).collect()}
    assert gold == {name: getattr(jobs, name)(spark, small).count() for name in schemas.MARTS}


def test_segment_migration_counts_every_customer_once(spark, small):
    moves = jobs.rfm_segment_migration(spark, small).collect()
    now = {r["segment"]: r["customers"] for r in jobs.rfm_segment_summary(spark, small).collect()}
    reached = {}
    for move in moves:
        reached[move["to_segment"]] = reached.get(move["to_segment"], 0) + move["customers"]
    assert reached == now
    earlier = jobs.read_input(spark, small, "retail_lines").where(
        (F.col("invoice_date") < F.lit(jobs.MIGRATION_CUTOFF)) & ~F.col("invoice").startswith("C"))
    known = earlier.select("customer_id").distinct().count()
    assert sum(m["customers"] for m in moves if m["from_segment"] != "New") == known
