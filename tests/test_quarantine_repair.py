"""Mending quarantined CSV lines, on made-up lines that cover each way of writing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.plans.quarantine import load_with_quarantine, repair_quarantine
from salesmart.session import new_work_path
from salesmart.sources.warehouse import Warehouse

LOAD_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# Invented delivery lines for the test, some of them deliberately wrong.
LINES = [
    (1, 1, "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"),
    (1, 2, "1,A,Mug,2,2021-01-03 10:00:00,2.50,5.0,UK"),
    (1, 3, "2,A,Mug,2,2021-01-03 10:00:00,1,25,5.0,UK\r"),
    (1, 4, '3,A,"Mug, big",-3.0,03/02/2021 10:05,£2.10,,UK'),
    (1, 5, "4,A,Mug,two,03/02/2021 10:05,£2.10,5,UK"),
    (1, 6, "5,A,Mug,3.5,2021-01-03 10:00:00,2,5,UK"),
    (1, 7, "6,A,Mug,3,31/02/2021 10:05,2,5,UK"),
    (1, 8, "7,A,Mug,1,2021-01-03 10:00:00,1,25000,5,UK"),
    (1, 9, "8,A,Mug,1,2021-01-03 10:00:00,x,25,5,UK"),
    (1, 10, "#EOF"),
]


def _counts(wh):
    return {name: sorted(tuple(r) for r in wh.read(name).select(column).collect())
            for name, column in (("bronze", "invoice"), ("quarantine", "line_no"))}


@pytest.mark.parametrize("stop_at", [None, "bronze", "quarantine"])
def test_mended_lines_move_to_bronze_once(spark, stop_at):
    wh = Warehouse(spark, new_work_path(spark, "test-quarantine"))
    raw = spark.createDataFrame(LINES, "batch_id long, line_no long, line string")
    before = {r["line_no"]: r for r in load_with_quarantine(wh, raw, LOAD_TS).collect()}
    assert sorted(before) == list(range(3, 11))
    if stop_at:
        def stop(event, table):
            if (event, table) == ("start" if stop_at == "quarantine" else "done", stop_at):
                raise InterruptedError

        wh.on_write = stop
        with pytest.raises(InterruptedError):
            repair_quarantine(wh, LOAD_TS)
        wh.on_write = None
    rows = {r["line_no"]: r for r in repair_quarantine(wh, LOAD_TS).collect()}
    assert sorted(rows) == [3, 4]
    assert (rows[3]["price"], rows[3]["customer_id"], rows[3]["country"]) == (Decimal("1.2500"), 5, "UK")
    assert (rows[4]["quantity"], rows[4]["invoice_date"]) == (-3, dt.datetime(2021, 2, 3, 10, 5))
    assert (rows[4]["price"], rows[4]["customer_id"]) == (Decimal("2.1000"), None)
    after = _counts(wh)
    assert after == {"bronze": [("1",), ("2",), ("3",)], "quarantine": [(n,) for n in range(5, 11)]}
    assert all(tuple(r) == tuple(before[r["line_no"]]) for r in wh.read("quarantine").collect())
    assert repair_quarantine(wh, LOAD_TS).isEmpty() and _counts(wh) == after
