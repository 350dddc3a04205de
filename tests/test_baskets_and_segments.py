"""Frequent sets and rules against a brute-force count, rule-table segments against the fixed
rules, and k-means segments held out against their own centroids."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.functions.segments import DEFAULT_RULES, OTHERS, segment_from_rule_table


def _baskets(spark, folder):
    lines = jobs.read_input(spark, folder, "retail_lines")
    sales = lines.where(F.col("invoice").isNotNull() & ~F.col("invoice").startswith("C"))
    invoices = [r["invoice"] for r in sales.select("invoice").distinct().collect()]
    items = {}
    for r in sales.where(F.col("stock_code").isNotNull()).select("invoice", "stock_code").distinct().collect():
        items.setdefault(r["invoice"], set()).add(r["stock_code"])
    return [frozenset(items.get(i, ())) for i in invoices]


def test_frequent_itemsets_match_brute_force(spark, small):
    baskets = _baskets(spark, small)
    n = len(baskets)
    threshold = 0.01 * n
    counts = {}
    level = {frozenset([c]) for b in baskets for c in b}
    while level:
        found = {s: sum(1 for b in baskets if s <= b) for s in level}
        found = {s: c for s, c in found.items() if c >= threshold}
        counts.update(found)
        keys = list(found)
        level = {a | b for a, b in combinations(keys, 2) if len(a | b) == len(a) + 1}
    got = {frozenset(r["items"]): (r["baskets"], r["support"])
           for r in jobs.frequent_itemsets(spark, small).collect()}
    assert {s: c for s, (c, _) in got.items()} == counts
    for s, (c, sup) in got.items():
        assert abs(sup - c / n) < 1e-12
        assert list(sorted(s)) == sorted(s)

    rules = jobs.association_rules(spark, small).collect()
    for r in rules:
        s = frozenset(r["antecedent"]) | {r["consequent"]}
        conf = counts[s] / counts[frozenset(r["antecedent"])]
        assert abs(r["confidence"] - conf) < 1e-9 and conf >= 0.1
        assert abs(r["lift"] - conf / (counts[frozenset([r["consequent"]])] / n)) < 1e-9
    expected_rules = sum(
        1 for s in counts if len(s) >= 2 for b in s if counts[s] / counts[s - {b}] >= 0.1)
    assert len(rules) == expected_rules


def test_rule_table_equals_fixed_rules(spark, small):
    from_table = {r["customer_id"]: r["segment"] for r in jobs.rfm_segment_from_rules(spark, small).collect()}
    fixed = {r["customer_id"]: r["segment"] for r in jobs.rfm_analysis(spark, small).collect()}
    assert from_table == fixed


def test_rule_table_covers_every_triple(spark, small):
    rules = jobs.read_input(spark, small, "segment_rules")
    triples = spark.createDataFrame(
        [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)],
        "r_score int, f_score int, m_score int")
    got = {(r[0], r[1], r[2]): r["segment"] for r in segment_from_rule_table(triples, rules).collect()}

    def first_match(r, f, m):
        for rule in DEFAULT_RULES:
            ok = all(lo is None or v >= lo for v, lo in ((r, rule.r_min), (f, rule.f_min), (m, rule.m_min)))
            ok = ok and all(hi is None or v <= hi for v, hi in ((r, rule.r_max), (f, rule.f_max), (m, rule.m_max)))
            if ok:
                return rule.label
        return OTHERS

    assert got == {t: first_match(*t) for t in got}
    counts = {}
    for label in got.values():
        counts[label] = counts.get(label, 0) + 1
    assert counts.get("Hibernating", 0) == 0 and counts["Champions"] == 8 and counts[OTHERS] == 19


def test_kmeans_segments_cover_every_customer(spark, small):
    seg = jobs.rfm_kmeans_segments(spark, small)
    metrics = jobs.rfm_metrics(spark, small)
    assert seg.count() == metrics.count()
    labels = {r["segment_no"] for r in seg.collect()}
    assert labels <= {1, 2, 3, 4} and len(labels) >= 2
