"""Baskets and delivery profiles whose cost must not grow faster than their lines."""

from __future__ import annotations

import re
from itertools import combinations

from salesmart import jobs
from salesmart.plans.baskets import frequent_itemsets, product_pairs
from salesmart.plans.quality import line_quality_profile


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_larger_sets_are_found_and_stored_once(spark):
    baskets = {"1": "ABCD", "2": "ABCD", "3": "ABCE", "4": "AB", "5": "E", "C6": "ABCDE"}
    lines = spark.createDataFrame([(i, code) for i, codes in baskets.items() for code in codes * 2] + [("7", None)],
                                  "invoice string, stock_code string")
    held = [set(codes) for i, codes in baskets.items() if i[0] != "C"]
    counts = {c: sum(set(c) <= h for h in held) for size in range(1, 6) for c in combinations("ABCDE", size)}
    found = frequent_itemsets(lines, 2 / 6)
    assert {tuple(r["items"]): (r["baskets"], r["support"]) for r in found.collect()} == {
        c: (n, n / 6) for c, n in counts.items() if n >= 2}
    assert found.inputFiles()  # Reading the sets again does not search for them again.


def test_pairs_are_counted_by_one_number(spark, small):
    plan = _plan(product_pairs(jobs.read_input(spark, small, "retail_lines"), 2))
    assert not re.search(r"hashpartitioning\(stock_code#\d+, stock_code#\d+", plan)


def test_lines_are_dealt_out_before_a_profile_groups_them(spark, small):
    plan = _plan(line_quality_profile(jobs.read_input(spark, small, "retail_lines")))
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.rindex("Exchange"):]
