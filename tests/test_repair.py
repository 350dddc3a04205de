"""Stored dimension versions that broken loads left behind adjoin again after a repair."""

from __future__ import annotations

import datetime as dt

from salesmart.operators.scd2 import repair_versions


def test_every_member_has_one_current_version_again(spark):
    day = [dt.datetime(2024, 1, k) for k in range(1, 5)]
    # Made-up damage: member a has two current versions, b has none, c is sound.
    rows = [(1, "a", True, day[0], None), (2, "a", True, day[1], None), (3, "b", False, day[0], day[2]),
            (4, "c", False, day[0], day[3]), (5, "c", True, day[3], None)]
    stored = spark.createDataFrame(rows, "k long, name string, is_current boolean, start_date timestamp, end_date timestamp")
    fixed = repair_versions(stored, "k", "name")
    assert {r["k"]: (r["is_current"], r["end_date"], r["repaired"]) for r in fixed.collect()} == {
        1: (False, day[1], True), 2: (True, None, False), 3: (True, None, True), 4: (False, day[3], False), 5: (True, None, False)}
    assert repair_versions(fixed.drop("repaired"), "k", "name").where("repaired").count() == 0
