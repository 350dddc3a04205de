"""Recency, frequency and monetary value per customer, quintile scores and segments.

Metrics come from the fact joined to its dates and to every customer version (each version has
its own key). Anonymous lines form one customer with a NULL id, which is scored like any other.
Scores are exact quintiles over all customers. The rows that open each quintile are searched for in a few
passes, so no task and no sort sees all customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.money import round_money
from salesmart.functions.segments import DEFAULT_RULES, SegmentRule, segment_expr
from salesmart.operators.broadcast import join_dimension
from salesmart.operators.cutoffs import exact_tiles_by
from salesmart.plans.dimensions import current_rows
from salesmart.plans.facts import STAR_SCHEMA_SQL
from salesmart.session import store

RECENCY_DIRECTIONS = ("recent_high", "recent_low")
METRIC_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]
# Exact sum of line revenues (decimal(23,4)), as Spark types a sum of that decimal.
METRIC_MONEY_TYPE = T.DecimalType(33, 4)


def rfm_metrics(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per customer_id: recency in days to the snapshot, distinct invoices, revenue sum.

    The snapshot is the latest fact date plus one day; ``monetary`` is the exact unrounded sum.
    The fact is first reduced to one row per (customer key, invoice) before the customer join, and
    the invoice count is an exact distinct count.
    """
    dates = current_rows(dim_date).select("date_key", "date")
    dated = join_dimension(fact.select("customer_key", "invoice", "revenue", "date_key"), dates,
                           "date_key", bounded=True)
    per_invoice = dated.groupBy("customer_key", "invoice").agg(
        F.max("date").alias("_last"), F.sum("revenue").alias("_rev")
    )
    with_id = join_dimension(per_invoice, dim_customer.select("customer_key", "customer_id"),
                             "customer_key")
    per_customer = with_id.groupBy("customer_id").agg(
        F.max("_last").alias("_last"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("_rev").alias("monetary"),
    )
    snapshot = fact.agg(F.date_add(F.max("invoice_date_date"), 1)).scalar()
    return per_customer.select(
        "customer_id",
        F.datediff(snapshot, F.col("_last")).cast("int").alias("recency"),
        F.col("frequency").cast("long"),
        F.col("monetary").cast(METRIC_MONEY_TYPE).alias("monetary"),
    )


def recency_order(direction: str) -> Column:
    """The ascending key of the recency score. ``recent_high``: most recent buyers get the top score;
    ``recent_low``: the bottom one."""
    if direction == "recent_high":
        return -F.col("recency")
    if direction == "recent_low":
        return F.col("recency")
    raise ValueError(f"recency must be one of {RECENCY_DIRECTIONS}, not {direction!r}")


def rfm_scores(metrics: DataFrame, recency: str = "recent_high", tiles: int = 5) -> DataFrame:
    """Add r_score, f_score and m_score: exact tiles over all customers on unrounded metrics.

    A NULL metric sorts first and ties are broken by customer_id ascending, NULL first.
    """
    orders = {"r_score": recency_order(recency), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    return exact_tiles_by(store(metrics, "rfm-metrics"), orders, "customer_id", tiles)


def rfm_analysis(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    recency: str = "recent_high",
    rules: tuple[SegmentRule, ...] | list[SegmentRule] = DEFAULT_RULES,
) -> DataFrame:
    """Metrics, scores and the first matching segment per customer; monetary rounded to cents."""
    segmented = rfm_segmented(fact, dim_date, dim_customer, recency, rules)
    return segmented.withColumn("monetary", round_money("monetary"))


def rfm_segmented(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    recency: str = "recent_high",
    rules: tuple[SegmentRule, ...] | list[SegmentRule] = DEFAULT_RULES,
) -> DataFrame:
    """As ``rfm_analysis`` but with ``monetary`` still exact and unrounded."""
    return score_customers(rfm_metrics(fact, dim_date, dim_customer), recency, rules)


def score_customers(metrics: DataFrame, recency: str = "recent_high",
                    rules: tuple[SegmentRule, ...] | list[SegmentRule] = DEFAULT_RULES) -> DataFrame:
    """Scores and the first matching segment for the metrics of all customers."""
    scored = rfm_scores(metrics, recency)
    return scored.select(
        "customer_id", "recency", "frequency", "monetary",
        "r_score", "f_score", "m_score", segment_expr(rules).alias("segment"),
    )


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers, total monetary value, mean recency and share of customers per segment.

    ``rfm`` must carry the unrounded ``monetary`` so that totals are rounded once.
    """
    per_segment = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("_total"),
        F.avg("recency").alias("avg_recency"),
    )
    all_customers = rfm.agg(F.count(F.lit(1))).scalar()
    return per_segment.select(
        "segment",
        "customers",
        round_money("_total").alias("total_monetary"),
        F.col("avg_recency").cast("double"),
        (F.col("customers") / all_customers).cast("double").alias("share"),
    )


# Reference SQL (DuckDB). ``RFM_METRICS_CTES`` extends ``STAR_SCHEMA_SQL`` with the per-customer
# metrics; the scores use ``ntile(5)``, which fills tiles exactly as the distributed version does.
RFM_METRICS_CTES = STAR_SCHEMA_SQL + """,
base AS (
  SELECT c.customer_id, d.date, f.invoice, f.revenue
  FROM fact f
  LEFT JOIN dim_date d ON f.date_key = d.date_key
  LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
),
per_customer AS (
  SELECT customer_id, max(date) AS last_date, count(DISTINCT invoice) AS frequency,
         sum(revenue) AS monetary
  FROM base GROUP BY customer_id
),
metrics AS (
  SELECT customer_id,
         CAST(date_diff('day', last_date, (SELECT max(last_date) + INTERVAL 1 DAY
                                           FROM per_customer)) AS INT) AS recency,
         frequency, monetary
  FROM per_customer
)
"""

RFM_METRICS_SQL = RFM_METRICS_CTES + "SELECT * FROM metrics"

_SEGMENT_CASE_SQL = """
CASE
  WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
  WHEN r >= 3 AND f >= 4 THEN 'Loyal customers'
  WHEN r >= 3 AND f BETWEEN 2 AND 3 AND m >= 2 THEN 'Potential Loyalists'
  WHEN r >= 4 AND f <= 2 THEN 'New customers'
  WHEN r >= 3 AND f <= 2 AND m <= 2 THEN 'Promising'
  WHEN r BETWEEN 2 AND 3 AND f BETWEEN 2 AND 3 AND m >= 2 THEN 'Need Attention'
  WHEN r <= 2 AND m >= 4 THEN 'Long time big buy'
  WHEN r >= 3 AND m <= 2 THEN 'Small basket size'
  WHEN r <= 2 AND f <= 2 THEN 'At risk'
  WHEN r = 1 AND f <= 2 THEN 'Hibernating'
  ELSE 'Others'
END"""


def _rfm_analysis_sql(recency_order: str) -> str:
    return RFM_METRICS_CTES + f"""
, scored AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency {recency_order}, customer_id ASC NULLS FIRST) AS INT) AS r,
    CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INT) AS f,
    CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INT) AS m
  FROM metrics
)
SELECT customer_id, recency, frequency, CAST(round(monetary, 2) AS DECIMAL(18,2)) AS monetary,
       r AS r_score, f AS f_score, m AS m_score, {_SEGMENT_CASE_SQL} AS segment
FROM scored
"""


RFM_ANALYSIS_SQL = _rfm_analysis_sql("DESC NULLS FIRST")
RFM_ANALYSIS_RECENT_LOW_SQL = _rfm_analysis_sql("ASC NULLS FIRST")

# The segments once customer 10000 is erased and its sales count as anonymous.
RFM_WITHOUT_CUSTOMER_SQL = RFM_ANALYSIS_SQL.replace(
    "FROM retail_lines", "FROM (SELECT * REPLACE (nullif(customer_id, 10000) AS customer_id) FROM retail_lines)")

RFM_SEGMENT_SUMMARY_SQL = RFM_METRICS_CTES + f"""
, scored AS (
  SELECT *,
    ntile(5) OVER (ORDER BY recency DESC NULLS FIRST, customer_id ASC NULLS FIRST) AS r,
    ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS f,
    ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS m
  FROM metrics
), segmented AS (SELECT *, {_SEGMENT_CASE_SQL} AS segment FROM scored)
SELECT segment, count(*) AS customers,
       CAST(round(sum(monetary), 2) AS DECIMAL(18,2)) AS total_monetary,
       avg(recency) AS avg_recency,
       count(*) / (SELECT count(*) FROM segmented) AS share
FROM segmented GROUP BY segment
"""
