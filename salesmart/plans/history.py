"""Customer histories: purchase gaps, country changes and point-in-time dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import ntz_as_utc
from salesmart.functions.money import is_sale
from salesmart.operators.broadcast import join_dimension
from salesmart.operators.sequence import with_previous


def repeat_purchase_gaps(lines: DataFrame) -> DataFrame:
    """Per customer: invoices, and the min, max and mean whole days between consecutive invoices.

    An invoice's time is its earliest line time; invoices are ordered by time, then invoice, and
    an invoice with no time takes no part in the gaps.
    """
    per_invoice = (
        lines.where(is_sale("invoice") & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice").agg(F.min("invoice_date").alias("_t"))
    )
    paired = with_previous(per_invoice, ["customer_id"],
                           [F.col("_t").asc_nulls_last(), F.col("invoice").asc()], ["_t"])
    gap = F.datediff(F.to_date("_t"), F.to_date("prev__t"))
    return paired.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.min(gap).cast("int").alias("min_gap_days"),
        F.max(gap).cast("int").alias("max_gap_days"),
        F.avg(gap).cast("double").alias("avg_gap_days"),
    )


def customer_country_changes(lines: DataFrame) -> DataFrame:
    """Each time a customer's line country differs from the one at their previous instant.

    At each instant a customer's country is the smallest one on their lines at that time.
    """
    per_instant = (
        lines.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull()
                    & F.col("invoice_date").isNotNull())
        .groupBy("customer_id", "invoice_date").agg(F.min("country").alias("country"))
    )
    paired = with_previous(per_instant, ["customer_id"], [F.col("invoice_date").asc()],
                           ["country"])
    return paired.where(
        F.col("prev_country").isNotNull() & (F.col("country") != F.col("prev_country"))
    ).select(
        "customer_id", F.col("invoice_date").alias("changed_at"),
        F.col("prev_country").alias("from_country"), F.col("country").alias("to_country"),
    )


def version_intervals(versions: DataFrame, key: str, natural_key: str, attrs: list[str]) -> DataFrame:
    """Split each member's history into non-overlapping intervals ``[lo, hi)`` (``hi`` NULL =
    open), each with the one version that wins there: among versions valid at ``lo``, the latest
    start, then the largest key.

    Histories may overlap or have gaps; the split removes overlaps so that a point lookup matches
    at most one interval. The work is proportional to the versions table, and a member's own
    versions are few, so the per-member window stays small.
    """
    points = versions.select(natural_key, F.col("start_date").alias("lo")).unionByName(
        versions.where(F.col("end_date").isNotNull()).select(natural_key,
                                                             F.col("end_date").alias("lo"))
    ).distinct()
    w = Window.partitionBy(natural_key).orderBy("lo")
    intervals = points.withColumn("hi", F.lead("lo").over(w))
    v = versions.select(natural_key, key, "start_date", "end_date", *attrs)
    covering = intervals.join(v, natural_key).where(
        (F.col("start_date") <= F.col("lo"))
        & (F.col("end_date").isNull() | (F.col("lo") < F.col("end_date")))
    )
    winners = covering.groupBy(natural_key, "lo", "hi").agg(
        F.max_by(F.struct(key, *attrs), F.struct("start_date", key)).alias("_w")
    )
    return winners.select(natural_key, "lo", "hi", *[F.col(f"_w.{c}").alias(c) for c in [key, *attrs]])


def fact_history_keys(lines: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Each line keyed to the customer version valid when its invoice was made (read as UTC)."""
    intervals = version_intervals(customer_versions, "customer_key", "customer_id",
                                  ["country_name"])
    rows = lines.select("invoice", "stock_code", "invoice_date", "customer_id", "batch_id",
                        ntz_as_utc("invoice_date").alias("_ts"))
    cond = (
        (F.col("l.customer_id") == F.col("i.customer_id"))
        & (F.col("l._ts") >= F.col("i.lo"))
        & (F.col("i.hi").isNull() | (F.col("l._ts") < F.col("i.hi")))
    )
    joined = join_dimension(rows.alias("l"), intervals.alias("i"), cond, how="left")
    return joined.select(
        "l.invoice", "l.stock_code", "l.invoice_date", "l.customer_id", "l.batch_id",
        F.col("i.customer_key").alias("customer_key"),
        F.col("i.country_name").alias("version_country"),
    )


# Reference SQL (DuckDB), written independently of the DataFrame code.
REPEAT_PURCHASE_GAPS_SQL = """
WITH inv AS (
  SELECT customer_id, invoice, min(invoice_date) AS t FROM retail_lines
  WHERE invoice IS NOT NULL AND NOT starts_with(invoice, 'C') AND customer_id IS NOT NULL
  GROUP BY 1, 2
), g AS (
  SELECT customer_id,
         date_diff('day', CAST(lag(t) OVER (PARTITION BY customer_id ORDER BY t NULLS LAST, invoice) AS DATE),
                   CAST(t AS DATE)) AS gap
  FROM inv
)
SELECT customer_id, count(*) AS invoices, CAST(min(gap) AS INT) AS min_gap_days,
       CAST(max(gap) AS INT) AS max_gap_days, avg(gap) AS avg_gap_days
FROM g GROUP BY 1
"""

CUSTOMER_COUNTRY_CHANGES_SQL = """
WITH inst AS (
  SELECT customer_id, invoice_date, min(country) AS country FROM retail_lines
  WHERE customer_id IS NOT NULL AND country IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT *, lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS prev FROM inst
)
SELECT customer_id, invoice_date AS changed_at, prev AS from_country, country AS to_country
FROM p WHERE prev IS NOT NULL AND prev <> country
"""

FACT_HISTORY_KEYS_SQL = """
SELECT l.invoice, l.stock_code, l.invoice_date, l.customer_id, l.batch_id,
  (SELECT v.customer_key FROM customer_versions v
   WHERE v.customer_id = l.customer_id
     AND v.start_date <= timezone('UTC', l.invoice_date)
     AND (v.end_date IS NULL OR timezone('UTC', l.invoice_date) < v.end_date)
   ORDER BY v.start_date DESC, v.customer_key DESC LIMIT 1) AS customer_key,
  (SELECT v.country_name FROM customer_versions v
   WHERE v.customer_id = l.customer_id
     AND v.start_date <= timezone('UTC', l.invoice_date)
     AND (v.end_date IS NULL OR timezone('UTC', l.invoice_date) < v.end_date)
   ORDER BY v.start_date DESC, v.customer_key DESC LIMIT 1) AS version_country
FROM retail_lines l
"""


def product_description_history(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Every description that each stock code carried in the lines, with its first and last invoice
    time and the number of stored product versions that hold it. A missing one counts as Unknown."""
    text = F.coalesce("description", F.lit("Unknown"))
    carried = lines.where("stock_code is not null").groupBy("stock_code", text.alias("description")).agg(
        F.min("invoice_date").alias("first_at"), F.max("invoice_date").alias("last_at"),
        F.count("*").alias("lines"))
    stored = versions.groupBy("stock_code", text.alias("description")).agg(F.count("*").alias("_stored"))
    return carried.join(stored, ["stock_code", "description"], "left").select(
        *carried.columns, F.coalesce("_stored", F.lit(0)).cast("long").alias("stored_versions"))


PRODUCT_DESCRIPTION_HISTORY_SQL = """
WITH l AS (
  SELECT stock_code, coalesce(description, 'Unknown') AS description, invoice_date
  FROM retail_lines WHERE stock_code IS NOT NULL
), v AS (
  SELECT stock_code, coalesce(description, 'Unknown') AS description, count(*) AS n FROM product_versions GROUP BY 1, 2
)
SELECT l.stock_code, l.description, min(invoice_date) AS first_at, max(invoice_date) AS last_at,
       count(*) AS lines, coalesce(any_value(v.n), 0) AS stored_versions
FROM l LEFT JOIN v ON l.stock_code = v.stock_code AND l.description = v.description GROUP BY 1, 2
"""
