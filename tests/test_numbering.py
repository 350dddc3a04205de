"""Distributed numbering, tiles and previous-row lookups against Spark's single-task windows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.numbering import exact_tiles, number_rows, tile_of
from salesmart.operators.sequence import with_previous

values = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.integers(0, 50))),
    min_size=0, max_size=60,
)
SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    # Unique row ids make the order total, so both sides must agree exactly.
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, a int, b int").repartition(3)


@SLOW
@given(rows=values)
def test_number_rows_matches_row_number(spark, rows):
    df = _frame(spark, rows)
    order = [F.col("a").asc_nulls_first(), F.col("b").desc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["n"] for r in number_rows(df, order, "n", start=5).collect()}
    want = {r["id"]: r["n"] + 4 for r in
            df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


@SLOW
@given(rows=values, tiles=st.integers(1, 7))
def test_exact_tiles_match_ntile(spark, rows, tiles):
    df = _frame(spark, rows)
    order = [F.col("a").asc_nulls_first(), F.col("id").asc()]
    got = {r["id"]: r["t"] for r in exact_tiles(df, order, "t", tiles).collect()}
    want = {r["id"]: r["t"] for r in
            df.withColumn("t", F.ntile(tiles).over(Window.orderBy(*order))).collect()}
    assert got == want


def test_tile_formula_for_every_small_count(spark):
    rows = [(n, i) for n in range(1, 41) for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n int, i int")
    got = df.select("n", "i", tile_of(F.col("i"), F.col("n"), 5).alias("t")).collect()
    for r in got:
        q, rem = divmod(r["n"], 5)
        sizes = [q + 1] * rem + [q] * (5 - rem)
        bounds, acc = [], 0
        for s in sizes:
            acc += s
            bounds.append(acc)
        assert r["t"] == next(k + 1 for k, b in enumerate(bounds) if r["i"] <= b)


@SLOW
@given(rows=values)
def test_with_previous_matches_lag(spark, rows):
    df = _frame(spark, rows)
    order = [F.col("b").asc_nulls_first(), F.col("id").asc()]
    got = {r["id"]: r["prev_b"] for r in with_previous(df, ["a"], order, ["b"]).collect()}
    w = Window.partitionBy("a").orderBy(*order)
    want = {r["id"]: r["p"] for r in df.withColumn("p", F.lag("b").over(w)).collect()}
    assert got == want


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, a int")
    assert number_rows(df, [F.col("a")], "n").count() == 0
    assert exact_tiles(df, [F.col("a")], "t").count() == 0


def test_heavy_ties_number_without_gaps(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("k"), "id").repartition(7)
    keys = sorted(r["n"] for r in number_rows(df, [F.col("k")], "n").collect())
    assert keys == list(range(1, 5001))
