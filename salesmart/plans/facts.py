"""The transaction fact: key lookups, revenue, row keys, and the star join used by RFM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import invoice_day
from salesmart.functions.money import is_sale, line_revenue
from salesmart.operators.broadcast import join_dimension
from salesmart.operators.lookup import frequent_values, join_lookup
from salesmart.operators.numbering import number_rows
from salesmart.plans.dimensions import (
    DIM_COUNTRY_SQL,
    DIM_CUSTOMER_SQL,
    DIM_DATE_SQL,
    DIM_PRODUCT_SQL,
    current_rows,
)

FACT_COLUMNS = [
    "customer_key", "product_key", "country_key", "date_key",
    "invoice", "quantity", "price", "revenue", "invoice_date_date",
]

# Row-key order of the fact: invoice first, then the remaining columns in table order.
TRANSACTION_ORDER = [
    "invoice", "customer_key", "product_key", "country_key", "date_key", "quantity", "price",
]


def _lookup(dim: DataFrame, natural_key: str, key: str, as_name: str | None = None) -> DataFrame:
    cur = current_rows(dim).select(F.col(natural_key).alias(as_name or natural_key), key)
    return cur


# How each dimension's surrogate key is looked up from a line: (natural key column of the
# dimension, key column, line column it matches, bounded).
LOOKUPS = {
    "dim_customer": ("customer_id", "customer_key", "customer_id", False),
    "dim_product": ("stock_code", "product_key", "stock_code", False),
    "dim_country": ("country_name", "country_key", "country", False),
    "dim_date": ("date", "date_key", "invoice_date_date", True),
}


def attach_keys(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Left-join lines to the current rows of the given dimensions on their natural keys.

    A line whose value is NULL or unmatched keeps a NULL key. The date dimension is
    bounded and always broadcast; the other lookups are left to Spark's size-based choice between
    a broadcast and a skew-aware sort-merge join.
    """
    out = lines.withColumn("invoice_date_date", invoice_day("invoice_date"))
    for name in LOOKUPS:
        if name not in dims:
            continue
        natural, key, line_col, bounded = LOOKUPS[name]
        out = join_dimension(out, _lookup(dims[name], natural, key, line_col), line_col,
                             bounded=bounded)
    return out


def fact_rows(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Non-cancelled lines (NULL invoices dropped, repeats kept) with keys and revenue.

    This is the fact without its row key; marts read it so that they do not pay for numbering.
    Only the keys of the dimensions passed are attached, so a mart that groups by one dimension
    looks up only that one; its rows are the same fact rows either way.
    """
    sales = lines.where(is_sale("invoice")).select(
        "invoice", "stock_code", "quantity", "invoice_date", "price", "customer_id", "country"
    )
    keyed = attach_keys(sales, dims)
    keys = [LOOKUPS[n][1] for n in LOOKUPS if n in dims]
    return keyed.select(
        *keys, "invoice", "quantity", "price",
        line_revenue("quantity", "price").alias("revenue"), "invoice_date_date",
    )


def with_transaction_key(facts: DataFrame) -> DataFrame:
    """Number fact rows 1..N by invoice, then the keys, quantity and price, NULLs first."""
    order = [F.col(c).asc_nulls_first() for c in TRANSACTION_ORDER]
    numbered = number_rows(facts, order, "transaction_key")
    return numbered.select("transaction_key", *FACT_COLUMNS)


def fact_transaction(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The complete fact table: one row per non-cancelled line with keys, revenue and row key."""
    return with_transaction_key(fact_rows(lines, dims))


def lookup_keys(lines: DataFrame, customer_versions: DataFrame,
                product_versions: DataFrame) -> DataFrame:
    """Attach stored customer and product keys to every line, keeping unmatched lines.

    The key is that of the current stored version; if a member has several current rows, the
    largest key wins. Matching is exact on the value as written. One customer or product may hold
    most lines, and many lines have none.
    """
    cust = (
        customer_versions.where(F.col("is_current"))
        .groupBy("customer_id").agg(F.max("customer_key").alias("customer_key"))
    )
    prod = (
        product_versions.where(F.col("is_current"))
        .groupBy("stock_code").agg(F.max("product_key").alias("product_key"))
    )
    out = join_lookup(lines, cust, "customer_id", frequent_values(lines, "customer_id"))
    out = join_lookup(out, prod, "stock_code", frequent_values(lines, "stock_code"))
    return out.select(
        "invoice", "stock_code", "description", "quantity", "invoice_date", "price",
        "customer_id", "country", "batch_id", "customer_key", "product_key",
    )


def join_star(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each fact row with the date of its date key and the customer id of its customer key.

    Dates come from the current date rows; customers from all versions, since every version has
    its own key. Facts without a match keep NULLs.
    """
    dates = current_rows(dim_date).select("date_key", "date")
    customers = dim_customer.select("customer_key", "customer_id")
    out = join_dimension(fact.select("transaction_key", "invoice", "revenue", "date_key",
                                     "customer_key"), dates, "date_key", bounded=True)
    out = join_dimension(out, customers, "customer_key")
    return out.select("transaction_key", "invoice", "revenue", "date", "customer_id")


# Reference SQL (DuckDB): the four dimensions and the fact rows as common table expressions,
# then the fact table with its row key. Marts and RFM build on ``STAR_SCHEMA_SQL``.
STAR_SCHEMA_SQL = f"""
WITH dim_customer AS ({DIM_CUSTOMER_SQL}),
dim_product AS ({DIM_PRODUCT_SQL}),
dim_country AS ({DIM_COUNTRY_SQL}),
dim_date AS ({DIM_DATE_SQL}),
fact AS (
  SELECT c.customer_key, p.product_key, k.country_key, d.date_key, l.invoice, l.quantity, l.price,
         l.quantity * l.price AS revenue, CAST(l.invoice_date AS DATE) AS invoice_date_date
  FROM retail_lines l
  LEFT JOIN dim_customer c ON l.customer_id = c.customer_id
  LEFT JOIN dim_product p ON l.stock_code = p.stock_code
  LEFT JOIN dim_country k ON l.country = k.country_name
  LEFT JOIN dim_date d ON CAST(l.invoice_date AS DATE) = d.date
  WHERE l.invoice IS NOT NULL AND NOT starts_with(l.invoice, 'C')
),
fact_transaction AS (
  SELECT row_number() OVER (ORDER BY invoice NULLS FIRST, customer_key NULLS FIRST,
           product_key NULLS FIRST, country_key NULLS FIRST, date_key NULLS FIRST,
           quantity NULLS FIRST, price NULLS FIRST) AS transaction_key, *
  FROM fact
)
"""

FACT_TRANSACTION_SQL = STAR_SCHEMA_SQL + "SELECT * FROM fact_transaction"

JOIN_STAR_SQL = STAR_SCHEMA_SQL + """
SELECT f.transaction_key, f.invoice, f.revenue, d.date, c.customer_id
FROM fact_transaction f
LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
"""

LOOKUP_KEYS_SQL = """
SELECT l.invoice, l.stock_code, l.description, l.quantity, l.invoice_date, l.price, l.customer_id,
       l.country, l.batch_id, c.customer_key, p.product_key
FROM retail_lines l
LEFT JOIN (SELECT customer_id, max(customer_key) AS customer_key FROM customer_versions
           WHERE is_current GROUP BY customer_id) c ON l.customer_id = c.customer_id
LEFT JOIN (SELECT stock_code, max(product_key) AS product_key FROM product_versions
           WHERE is_current GROUP BY stock_code) p ON l.stock_code = p.stock_code
"""
