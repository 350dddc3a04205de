"""Tiles found by cut-offs against ``ntile`` over one window, also where ranges must be narrowed."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import cutoffs


@pytest.mark.parametrize(("rows", "few"), [(0, 5000), (3, 5000), (23, 5000), (6000, 40)])
def test_tiles_equal_ntile(spark, monkeypatch, rows, few):
    monkeypatch.setattr(cutoffs, "FEW_ROWS", few)
    rng = random.Random(rows)
    # Made-up customers: one value that most share, NULLs, negative money, and one customer without an id.
    data = [(k * 7 if k else None, rng.choice([None, 1, 1, 1, 2, 900]), Decimal(rng.randint(-10**9, 10**12)) / 10000)
            for k in range(rows)]
    df = spark.createDataFrame(data, "id long, few_values int, money decimal(33,4)").repartition(3).cache()
    found = cutoffs.exact_tiles_by(df, {"a": F.col("few_values"), "b": -F.col("few_values"), "c": F.col("money")}, "id")
    order = {"a": F.asc_nulls_first("few_values"), "b": F.desc_nulls_first("few_values"), "c": F.asc_nulls_first("money")}
    expected = df.withColumns({k: F.ntile(5).over(Window.orderBy(v, F.asc_nulls_first("id"))) for k, v in order.items()})
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    df.unpersist()


def test_ranges_narrow_between_two_common_values(spark, monkeypatch):
    """The second tile opens near the place where one common value ends and the next begins."""
    monkeypatch.setattr(cutoffs, "FEW_ROWS", 40)
    asked, settled = [], cutoffs._Range.settled

    def counted(self):
        asked.append(self)
        assert len(asked) < 200, "the ranges do not narrow"
        return settled(self)

    monkeypatch.setattr(cutoffs._Range, "settled", counted)
    df = spark.range(2000).withColumn("n", F.when(F.col("id") < 810, 1).otherwise(2)).cache()
    found = cutoffs.exact_tiles_by(df, {"tile": F.col("n")}, "id")
    expected = df.withColumn("tile", F.ntile(5).over(Window.orderBy("n", "id")))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    df.unpersist()


def test_ranges_do_not_lengthen_the_plan(spark):
    """All ranges are counted by one set of aggregates, so a search with more tiles is not slower to plan."""
    rows = spark.range(100).select(F.array(F.col("id").cast("decimal(38,4)")).alias("keys"),
                                   F.col("id").cast("decimal(38,4)").alias("tie"))
    ranges = [cutoffs._Range(0, k, low=Decimal(k), high=Decimal(k + 9)) for k in range(30)]
    measured = cutoffs._measures(rows, ranges)
    assert {r["place"]: (r["below"], r["inside"], r["at_low"]) for r in measured.collect()} == {
        k: (k, 10, 1) for k in range(30)}
    assert len(measured.columns) == len(cutoffs._measures(rows, ranges[:1]).columns) == 8
