"""Many change sets merged at once against one merge each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesmart.operators.scd2 import scd2_merge, scd2_merge_in_turn
from salesmart.plans.dimensions import CUSTOMER


def test_merged_at_once_equals_one_merge_each(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    # Made-up versions: customer 2 has two current rows, 3 has none, 4 has no country.
    target = spark.createDataFrame(
        [(1, 1, "France", True, day(1), None), (2, 2, "Spain", True, day(1), None), (5, 2, "Spain", True, day(2), None),
         (3, 3, "Italy", False, day(1), day(2)), (4, 4, None, True, day(1), None), (9, 6, "Malta", True, day(1), None)],
        "customer_key long, customer_id long, country_name string, is_current boolean, start_date timestamp, end_date timestamp")
    staged = spark.createDataFrame(
        [(n, k, c, day(10 + n)) for n, k, c in [
            (1, 1, "France"), (1, 2, "Spain"), (1, 3, "Italy"), (1, 5, "Norway"), (2, 1, "Belgium"), (2, 4, None),
            (2, 5, "Norway"), (3, 1, "France"), (3, 4, "Chile"), (3, 2, "Spain"), (4, 4, None), (4, 1, "France")]],
        "turn int, customer_id long, country_name string, load_ts timestamp")
    state = target
    for turn in range(1, 5):
        merged = scd2_merge(state, staged.where(F.col("turn") == turn), CUSTOMER, day(10 + turn), "on_change")
        state = spark.createDataFrame(merged.collect(), target.schema)
    found = scd2_merge_in_turn(target, staged, CUSTOMER, "turn", "load_ts")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, state.collect()))
