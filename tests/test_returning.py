"""The estimated return of customers ranks them well and looks at no later line."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans.returning import return_probability


def _ranking(rows):
    """Share of pairs, one returned and one not, that the score orders rightly; equal scores count half."""
    came = [score for returned, score in rows if returned]
    stayed = [score for returned, score in rows if not returned]
    return sum((a > b) + (a == b) / 2 for a in came for b in stayed) / max(1, len(came) * len(stayed))


def test_estimates_rank_customers_and_ignore_later_lines(spark, data_root):
    lines = jobs.read_input(spark, os.path.join(data_root, "sf0.01"), "retail_lines")
    cutoff = F.lit("2024-07-01").cast("timestamp_ntz")
    earlier = lines.where("invoice is not null and not startswith(invoice, 'C') and customer_id is not null").where(
        F.col("invoice_date") < cutoff)
    invoices = {r[0]: r[1] for r in earlier.groupBy("customer_id").agg(F.count_distinct("invoice")).collect()}
    found = {r["customer_id"]: (r["returned"], r["probability"]) for r in return_probability(
        lines, dt.date(2024, 7, 1)).collect()}
    assert found.keys() == invoices.keys() and all(0 <= p <= 1 for _, p in found.values())
    by_count = _ranking([(returned, invoices[k]) for k, (returned, _) in found.items()])
    ranked = _ranking(list(found.values()))
    assert ranked >= by_count - 0.02, (ranked, by_count)
    alone = return_probability(lines.where(F.col("invoice_date") < cutoff), dt.date(2024, 7, 1)).collect()
    assert all(abs(r["probability"] - found[r["customer_id"]][1]) < 1e-9 and not r["returned"] for r in alone)


def test_without_earlier_customers_all_have_the_same_chance(spark):
    rows = [("1", 7, dt.datetime(2024, 6, 30, 23)), ("2", 7, dt.datetime(2024, 12, 31, 23)), ("3", 8, dt.datetime(2024, 7, 1)),
            ("4", 9, dt.datetime(2024, 5, 1)), ("5", 9, dt.datetime(2025, 1, 1)), ("C6", 10, dt.datetime(2024, 5, 1)), ("7", 11, None)]
    lines = spark.createDataFrame(rows, "invoice string, customer_id long, invoice_date timestamp_ntz")
    assert {tuple(r) for r in return_probability(lines, dt.date(2024, 7, 1)).collect()} == {(7, True, 0.5), (9, False, 0.5)}


def test_estimates_work_after_rows_were_counted_while_writing(spark):
    """Loads observe their row counts, after which the session holds an object that no task can receive."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    # Made-up customers: the odd ones buy again in each half year, the others only once.
    days = [dt.datetime(2023, 3, 1), dt.datetime(2023, 10, 1), dt.datetime(2024, 4, 1), dt.datetime(2024, 9, 1)]
    rows = [(f"{k}-{n}", k, day) for k in range(1, 21) for n, day in enumerate(days if k % 2 else days[:1])]
    lines = spark.createDataFrame(rows, "invoice string, customer_id long, invoice_date timestamp_ntz")
    found = {r["customer_id"]: r["probability"] for r in return_probability(lines, dt.date(2024, 7, 1)).collect()}
    assert len(found) == 20 and min(found[k] for k in range(1, 21, 2)) > max(found[k] for k in range(2, 21, 2))
