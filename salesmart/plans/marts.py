"""The revenue marts over the star schema.

Each mart first sums the fact by surrogate key (a map-side-combined aggregate, so the fact is
reduced to one row per key before anything is joined), then joins the small per-key result to
the current dimension rows and sums again by the dimension attributes. This gives the same totals
as joining every fact row first, without shuffling the fact for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import is_sale, line_revenue, round_money
from salesmart.operators.broadcast import join_dimension
from salesmart.operators.numbering import top_k
from salesmart.plans.dimensions import current_rows, stage_products
from salesmart.plans.facts import STAR_SCHEMA_SQL


def _revenue_by(fact: DataFrame, key: str, dim: DataFrame, attrs: list[str],
                bounded: bool) -> DataFrame:
    per_key = fact.groupBy(key).agg(F.sum("revenue").alias("_rev"))
    joined = join_dimension(per_key, current_rows(dim).select(key, *attrs), key, bounded=bounded)
    return joined.groupBy(*attrs).agg(F.sum("_rev").alias("_total"))


def revenue_monthly(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar year and month, newest first; facts with no date form a NULL group."""
    totals = _revenue_by(fact, "date_key", dim_date, ["year", "month"], bounded=True)
    return totals.orderBy(F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last()).select(
        "year", "month", round_money("_total").alias("total_revenue")
    )


def product_revenue_performance(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest unrounded revenue, ties by stock code."""
    totals = _revenue_by(fact, "product_key", dim_product, ["stock_code", "description"],
                         bounded=False)
    best = top_k(totals, [F.col("_total").desc_nulls_last(), F.col("stock_code").asc_nulls_last()], k)
    return best.select("stock_code", "description", round_money("_total").alias("total_revenue"))


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The rows of ``product_revenue_performance`` straight from the lines, without a star schema.

    Sums per stock code come first; descriptions are then looked up for the ``k`` best codes alone.
    Only those ``k`` totals pass through the driver.
    """
    totals = lines.where(is_sale("invoice")).groupBy("stock_code").agg(
        F.sum(line_revenue("quantity", "price")).alias("_total"))
    order = [F.col("_total").desc_nulls_last(), F.col("stock_code").asc_nulls_last()]
    best = top_k(totals, order, k).collect()
    codes = [r["stock_code"] for r in best if r["stock_code"] is not None]
    names = stage_products(lines.where(F.col("stock_code").isin(codes)))
    ranked = lines.sparkSession.createDataFrame(best, totals.schema)
    return join_dimension(ranked, names, "stock_code").orderBy(*order).select(
        "stock_code", "description", round_money("_total").alias("total_revenue"))


def revenue_country(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Revenue per country of the line as written, largest first."""
    totals = _revenue_by(fact, "country_key", dim_country, ["country_name"], bounded=False)
    return totals.orderBy(F.col("_total").desc_nulls_last()).select(
        "country_name", round_money("_total").alias("total_revenue")
    )


def snapshot_date(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row: the latest date among fact rows plus one day, the anchor for recency."""
    per_key = fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("_n"))
    dated = join_dimension(per_key, current_rows(dim_date).select("date_key", "date"), "date_key",
                           bounded=True)
    return dated.agg(F.date_add(F.max("date"), 1).alias("snapshot_date"))


# Reference SQL (DuckDB) of the marts over the star schema of ``STAR_SCHEMA_SQL``.
REVENUE_MONTHLY_BODY_SQL = """
SELECT d.year, d.month, CAST(round(sum(f.revenue), 2) AS DECIMAL(18,2)) AS total_revenue
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month
"""

REVENUE_MONTHLY_SQL = (
    STAR_SCHEMA_SQL + REVENUE_MONTHLY_BODY_SQL
    + "ORDER BY d.year DESC NULLS LAST, d.month DESC NULLS LAST"
)

PRODUCT_REVENUE_PERFORMANCE_SQL = STAR_SCHEMA_SQL + """
SELECT stock_code, description, CAST(round(total, 2) AS DECIMAL(18,2)) AS total_revenue
FROM (
  SELECT p.stock_code, p.description, sum(f.revenue) AS total
  FROM fact f LEFT JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY p.stock_code, p.description
)
ORDER BY total DESC NULLS LAST, stock_code ASC NULLS LAST
LIMIT 10
"""

REVENUE_COUNTRY_SQL = STAR_SCHEMA_SQL + """
SELECT k.country_name, CAST(round(sum(f.revenue), 2) AS DECIMAL(18,2)) AS total_revenue
FROM fact f LEFT JOIN dim_country k ON f.country_key = k.country_key
GROUP BY k.country_name
ORDER BY total_revenue DESC NULLS LAST
"""

SNAPSHOT_DATE_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(max(d.date) + INTERVAL 1 DAY AS DATE) AS snapshot_date
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key
"""
