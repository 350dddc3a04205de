"""A small hand-made delivery with known dimensions, marts and RFM rows, in both recency
directions, and a second delivery merged as SCD type 2 in both modes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.operators.scd2 import scd2_merge
from salesmart.plans import dimensions as dims
from salesmart.plans import facts, marts, rfm
from salesmart.plans.pipeline import bronze_rows
from salesmart.sources.csv import scan_lines

# Invented invoice lines covering a quoted comma, a repeated line, ISO week 53, a half cent,
# a customer who moves, an anonymous sale, NULL product and country, a negative line that is not
# a cancellation, a lower-case prefix, members seen only in a cancellation, a NULL invoice and
# unparsable fields.
BATCH_1 = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A1,Mug,2,2020-12-31 09:00:00,2.50,1.0,UK
1001,B2,,1,2020-12-31 09:00:00,10.00,1.0,UK
1002,A1,"Mug, large",4,2021-01-03 10:00:00,2.50,2.0,France
1002,A1,"Mug, large",4,2021-01-03 10:00:00,2.50,2.0,France
1003,D4,Pad,1,2021-01-04 11:00:00,1.005,3.0,UK
1004,A1,"Mug, large",10,2021-02-01 12:00:00,2.50,1.0,Spain
1005,B2,,3,2021-02-01 13:00:00,10.00,,UK
1006,,Postage,1,2021-02-02 08:00:00,7.00,4.0,
1007,B2,,-1,2021-02-03 08:00:00,10.00,5.0,UK
c1008,A1,"Mug, large",1,2021-02-04 08:00:00,2.50,5.0,UK
C1009,E5,Lamp,-1,2021-03-01 08:00:00,40.00,6.0,Italy
,A1,"Mug, large",1,2021-02-04 09:00:00,2.50,2.0,France
1010,A1,"Mug, large",two,not-a-date,2.50,7.0,UK"""

BATCH_2 = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
2001,A1,"Mug, large",1,2021-04-01 09:00:00,2.50,1.0,Spain
2002,F6,Vase,2,2021-04-02 09:00:00,8.00,2.0,Germany
2003,A1,"Mug, large",1,2021-02-04 15:00:00,2.50,8.0,UK"""

LOAD_1 = dt.datetime(2021, 3, 2, tzinfo=dt.timezone.utc)
LOAD_2 = dt.datetime(2021, 4, 3, tzinfo=dt.timezone.utc)


def _bronze(spark, text, batch_id):
    rows = [(batch_id, i + 1, line) for i, line in enumerate(text.split("\n"))]
    raw = spark.createDataFrame(rows, "batch_id long, line_no long, line string")
    return bronze_rows(scan_lines(raw), LOAD_1)


@pytest.fixture(scope="module")
def star(spark):
    bronze = _bronze(spark, BATCH_1, 1)
    built = {
        "dim_customer": dims.dim_customer(bronze, LOAD_1),
        "dim_product": dims.dim_product(bronze, LOAD_1),
        "dim_country": dims.dim_country(bronze, LOAD_1),
        "dim_date": dims.dim_date(bronze, LOAD_1),
    }
    return bronze, built, facts.fact_rows(bronze, built)


def test_bronze_and_fact_counts(star):
    bronze, _, fact = star
    assert bronze.count() == 13
    assert fact.count() == 11


def test_dimensions(star):
    _, d, _ = star
    cust = [(r["customer_key"], r["customer_id"], r["country_name"])
            for r in d["dim_customer"].orderBy("customer_key").collect()]
    assert cust == [(1, 1, "Spain"), (2, 2, "France"), (3, 3, "UK"), (4, 4, None), (5, 5, "UK"),
                    (6, 6, "Italy"), (7, 7, "UK")]
    prod = [(r["product_key"], r["stock_code"], r["description"])
            for r in d["dim_product"].orderBy("product_key").collect()]
    assert prod == [(1, "A1", "Mug, large"), (2, "B2", "Unknown"), (3, "D4", "Pad"), (4, "E5", "Lamp")]
    assert [r["country_name"] for r in d["dim_country"].orderBy("country_key").collect()] == [
        "France", "Italy", "Spain", "UK"]
    dates = d["dim_date"].orderBy("date_key").collect()
    assert len(dates) == 8 and dates[0]["date"] == dt.date(2020, 12, 31)
    week53 = [r for r in dates if r["date"] == dt.date(2021, 1, 3)][0]
    assert (week53["year"], week53["week_of_year"], week53["day_of_week"]) == (2021, 53, 1)


def test_marts(star):
    _, d, fact = star
    monthly = [tuple(r) for r in marts.revenue_monthly(fact, d["dim_date"]).collect()]
    assert monthly == [(2021, 2, Decimal("54.50")), (2021, 1, Decimal("21.01")),
                       (2020, 12, Decimal("15.00")), (None, None, None)]
    top = [tuple(r) for r in marts.product_revenue_performance(fact, d["dim_product"]).collect()]
    assert top == [("A1", "Mug, large", Decimal("52.50")), ("B2", "Unknown", Decimal("30.00")),
                   (None, None, Decimal("7.00")), ("D4", "Pad", Decimal("1.01"))]
    country = {r[0]: r[1] for r in marts.revenue_country(fact, d["dim_country"]).collect()}
    assert country == {"UK": Decimal("38.51"), "Spain": Decimal("25.00"),
                       "France": Decimal("20.00"), None: Decimal("7.00")}
    snap = marts.snapshot_date(fact, d["dim_date"]).first()["snapshot_date"]
    assert snap == dt.date(2021, 2, 5)


EXPECTED_RFM = {
    # customer_id: (recency, frequency, monetary, F, M, (R, segment) high, (R, segment) low)
    None: (4, 1, "30.00", 1, 4, (2, "Long time big buy"), (2, "Long time big buy")),
    1: (4, 2, "40.00", 4, 5, (3, "Loyal customers"), (3, "Loyal customers")),
    2: (33, 1, "20.00", 1, 3, (1, "At risk"), (5, "New customers")),
    3: (32, 1, "1.01", 2, 2, (2, "Need Attention"), (4, "Potential Loyalists")),
    4: (3, 1, "7.00", 2, 2, (4, "Potential Loyalists"), (2, "Need Attention")),
    5: (1, 2, "-7.50", 5, 1, (5, "Loyal customers"), (1, "Others")),
    7: (None, 1, None, 3, 1, (1, "Others"), (1, "Others")),
}


@pytest.mark.parametrize("direction", ["recent_high", "recent_low"])
def test_rfm_both_directions(star, direction):
    _, d, fact = star
    got = {r["customer_id"]: r for r in
           rfm.rfm_analysis(fact, d["dim_date"], d["dim_customer"], direction).collect()}
    assert set(got) == set(EXPECTED_RFM)
    for cid, (rec, freq, money, f, m, high, low) in EXPECTED_RFM.items():
        r = got[cid]
        assert (r["recency"], r["frequency"], r["f_score"], r["m_score"]) == (rec, freq, f, m)
        assert r["monetary"] == (None if money is None else Decimal(money))
        assert (r["r_score"], r["segment"]) == (high if direction == "recent_high" else low)


@pytest.mark.parametrize("mode,expected", [
    ("always", {"dim_customer": (10, 8), "dim_product": (6, 5), "dim_country": (7, 5),
                "dim_date": (11, 10)}),
    ("on_change", {"dim_customer": (9, 8), "dim_product": (5, 5), "dim_country": (5, 5),
                   "dim_date": (10, 10)}),
])
def test_second_batch_scd2(spark, star, mode, expected):
    _, d, _ = star
    bronze2 = _bronze(spark, BATCH_2, 2)
    for name, (rows, current) in expected.items():
        spec = dims.SPECS[name]
        merged = scd2_merge(d[name], dims.STAGERS[name](bronze2), spec, LOAD_2, mode)
        assert merged.count() == rows, name
        assert merged.where("is_current").count() == current, name
        keys = [r[spec.key] for r in merged.collect()]
        assert len(keys) == len(set(keys)), name


def test_on_change_rerun_changes_nothing(spark, star):
    _, d, _ = star
    bronze2 = _bronze(spark, BATCH_2, 2)
    once = scd2_merge(d["dim_customer"], dims.stage_customers(bronze2), dims.CUSTOMER, LOAD_2,
                      "on_change")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = scd2_merge(once, dims.stage_customers(bronze2), dims.CUSTOMER, LOAD_2, "on_change")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_repeated_staged_keys_are_rejected(spark, star):
    _, d, _ = star
    staged = spark.createDataFrame([(1, "UK"), (1, "France")], "customer_id long, country_name string")
    with pytest.raises(ValueError):
        scd2_merge(d["dim_customer"], staged, dims.CUSTOMER, LOAD_2)
