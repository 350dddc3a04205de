"""Values and thresholds stay exact: CSV text around quotes, declared types, set counts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T
from salesmart.plans.baskets import frequent_itemsets
from salesmart.plans.quality import quarantine_summary
from salesmart.sources.csv import scan_lines
from salesmart.sources.sinks import conform_schema


# The lines below are made up for the test; some are malformed on purpose.
@pytest.mark.parametrize("field, text", [
    ('"Mug" large', '"Mug" large'), ('"Mug, large"', "Mug, large"), ('"a ""b"" c"', 'a "b" c'),
    ('set of "2, blue" cups', 'set of "2, blue" cups'), ('6" plate', '6" plate'), ('"a" or "b"', '"a" or "b"'),
])
def test_text_around_quotes_survives(spark, field, text):
    raw = spark.createDataFrame([(1, 2, f"536365,85123A,{field},6,2024-01-02 03:04:05,2.5,17850.0,France")],
                                "batch_id long, line_no long, line string")
    row = scan_lines(raw).first()
    assert (row["description"], row["quantity"], row["country"]) == (text, 6, "France")


@pytest.mark.parametrize("kind, value, declared", [
    ("double", 1.7, T.IntegerType()), ("double", 1.239, T.DecimalType(18, 2)), ("long", 1 << 40, T.IntegerType())])
def test_a_value_changed_by_its_cast_is_an_error(spark, kind, value, declared):
    schema = T.StructType([T.StructField("x", declared)])
    with pytest.raises(Exception, match="does not fit"):
        conform_schema(spark.createDataFrame([(value,)], f"x {kind}"), schema).collect()
    assert conform_schema(spark.createDataFrame([(2,), (None,)], "x long"), schema).count() == 2


def test_sets_below_the_threshold_are_not_returned(spark):
    rows = [(f"i{k}", "a" if k < 3 else None) for k in range(1000)]
    lines = spark.createDataFrame(rows, "invoice string, stock_code string")
    assert frequent_itemsets(lines, 0.01).count() == 0
    assert frequent_itemsets(lines, 0.003).count() == 1


def test_quarantine_summary_adds_up(spark, small):
    raw = spark.read.parquet(f"{small}/retail_csv.parquet")
    found = quarantine_summary(raw, spark.read.parquet(f"{small}/deliveries.parquet")).collect()
    from salesmart.sources.csv import mark_lines
    assert sum(r["quarantined"] for r in found) == mark_lines(raw).where("reason is not null").count()
    assert all(0 < r["share"] <= 1 for r in found)


def test_a_carriage_return_in_a_number_is_not_a_number(spark):
    # A line made up for the test, with a carriage return inside three fields and at its end.
    line = "536365,85123A,Mug,6\r,2024-01-02 03:04:05\r,2.5\r,17850.0,France\r"
    row = scan_lines(spark.createDataFrame([(1, 2, line)], "batch_id long, line_no long, line string")).first()
    assert (row["quantity"], row["invoice_date"], row["price"]) == (None, None, None)
    assert (row["customer_id"], row["country"]) == (17850, "France")
