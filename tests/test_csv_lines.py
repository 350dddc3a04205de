"""Splitting and typing CSV text lines, on made-up lines that cover each rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.sources.csv import accepted_rows, mark_lines, quarantined_lines, scan_lines

# Invented delivery lines for the test; line 1 of each batch is a header in varying spelling.
LINES = [
    (1, 1, "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\r"),
    (1, 2, '5001,A1,"Mug, large",2,2021-01-03 10:00:00,2.50,12345.0,UK'),
    (1, 3, '5002,B2,"Say ""hi"" mug",1,2021-01-03 10:00:00,1.5,7,France'),
    (1, 4, ",C3,,3,2021-01-04 11:00:00,1.0000,,"),
    (1, 5, ""),
    (1, 6, "\r"),
    (1, 7, "5003,D4,Pad,two,03/01/2021 10:00,£2.10,1.5,UK"),
    (1, 8, "5004,E5,Lamp,1,2021-02-30 10:00:00,1,25,700024.0,UK"),
    (1, 9, ",,,,,,,"),
    (1, 10, "#EOF"),
    (1, 11, "5005,F6,Vase,3.0,2021-01-05 10:00:00,9.12345,12.0,UK"),
    (2, 1, "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer_ID,Country"),
    (2, 2, "5006,G7,Bowl,-4,2021-01-06 10:00:00,-3.2500,99,Spain\r"),
]


def _raw(spark):
    return spark.createDataFrame(LINES, "batch_id long, line_no long, line string")


def test_scan_types_and_binds_fields_by_position(spark):
    rows = {(r["batch_id"], r["line_no"]): r for r in scan_lines(_raw(spark)).collect()}
    assert set(rows) == {(1, 2), (1, 3), (1, 4), (1, 7), (1, 8), (1, 9), (1, 10), (1, 11), (2, 2)}
    mug = rows[(1, 2)]
    assert mug["description"] == "Mug, large"
    assert mug["quantity"] == 2 and mug["price"] == Decimal("2.5000")
    assert mug["invoice_date"] == dt.datetime(2021, 1, 3, 10, 0)
    assert mug["customer_id"] == 12345
    assert rows[(1, 3)]["description"] == 'Say "hi" mug'
    blank_first = rows[(1, 4)]
    assert blank_first["invoice"] is None and blank_first["stock_code"] == "C3"
    assert blank_first["description"] is None and blank_first["customer_id"] is None
    bad = rows[(1, 7)]
    assert bad["quantity"] is None and bad["invoice_date"] is None and bad["price"] is None
    assert bad["customer_id"] is None
    shifted = rows[(1, 8)]
    assert shifted["invoice_date"] is None and shifted["price"] == Decimal("1.0000")
    assert shifted["customer_id"] == 25 and shifted["country"] == "700024.0"
    assert all(rows[(1, 9)][c] is None for c in ("invoice", "quantity", "country"))
    assert rows[(1, 10)]["invoice"] == "#EOF" and rows[(1, 10)]["country"] is None
    five = rows[(1, 11)]
    assert five["quantity"] is None and five["price"] is None and five["customer_id"] == 12
    assert rows[(2, 2)]["price"] == Decimal("-3.2500") and rows[(2, 2)]["country"] == "Spain"


def test_quarantine_reasons(spark):
    marked = mark_lines(_raw(spark))
    reasons = {(r["batch_id"], r["line_no"]): r["reason"]
               for r in quarantined_lines(marked).collect()}
    assert reasons == {
        (1, 7): "quantity",
        (1, 8): "field_count",
        (1, 10): "field_count",
        (1, 11): "quantity",
    }
    accepted = {(r["batch_id"], r["line_no"]) for r in accepted_rows(marked).collect()}
    assert accepted == {(1, 2), (1, 3), (1, 4), (1, 9), (2, 2)}
