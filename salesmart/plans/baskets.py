"""Market baskets: product pairs, frequent product sets and association rules.

A basket is the set of distinct non-NULL stock codes on one non-cancelled invoice; every
non-cancelled invoice is a basket, so an invoice whose codes are all NULL is an empty basket that
still counts in the total.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import is_sale, line_revenue
from salesmart.operators.broadcast import join_dimension
from salesmart.operators.numbering import number_rows
from salesmart.session import new_work_path, scratch, store


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (invoice, stock_code) of non-cancelled lines with a stock code."""
    return (
        lines.where(is_sale("invoice") & F.col("stock_code").isNotNull())
        .select("invoice", "stock_code").distinct()
    )


def basket_count(lines: DataFrame) -> DataFrame:
    """One row, one column ``baskets``: the number of distinct non-cancelled invoices."""
    return lines.where(is_sale("invoice")).agg(F.count_distinct("invoice").alias("baskets"))


def product_pairs(lines: DataFrame, min_invoices: int = 50) -> DataFrame:
    """Unordered pairs ``code_a < code_b`` held together by at least ``min_invoices`` invoices.

    A pair can only reach the threshold if both codes do, so baskets are first cut down to codes
    that are themselves on ``min_invoices`` invoices; pairs are then formed only among those codes
    within each basket and counted with a map-side-combined aggregate. Codes stand as numbers in their
    order there, and a pair as one number, which keeps the many counts small. A basket is a set of
    distinct codes, so however many lines an invoice has, it yields at most one row per pair of
    catalogue codes.
    """
    items = basket_items(lines)
    frequent = (
        items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_invoices).select("stock_code")
    )
    codes = store(number_rows(frequent, [F.col("stock_code")], "code"), "codes")
    kept = join_dimension(items, codes, "stock_code", how="inner").select("invoice", "code")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(b, (F.col("a.invoice") == F.col("b.invoice")) & (F.col("a.code") < F.col("b.code")))
    counted = pairs.groupBy((F.shiftleft("a.code", 32) + F.col("b.code")).alias("pair")).agg(
        F.count(F.lit(1)).alias("invoices")).where(F.col("invoices") >= min_invoices)
    total = basket_count(lines).scalar()
    first = codes.select(F.col("code").alias("a"), F.col("stock_code").alias("code_a"))
    second = codes.select(F.col("code").alias("b"), F.col("stock_code").alias("code_b"))
    named = counted.join(first, F.shiftright("pair", 32) == F.col("a")).join(
        second, F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)) == F.col("b"))
    return named.select("code_a", "code_b", "invoices",
                        (F.col("invoices") / total).cast("double").alias("support"))


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every set of codes held by at least ``min_support`` × (number of baskets) baskets.

    Sets grow by one code at a time. Two frequent sets that differ in their last code only, and lie in the same
    basket, make a larger one there; those on too few baskets are dropped before the next step. No other set can
    be frequent, so the result is exact. Baskets keep only the frequent sets they hold.
    """
    spark = lines.sparkSession
    total = basket_count(lines).first()["baskets"]
    enough = F.col("baskets") >= max(1, math.ceil(min_support * total - 1e-9))
    out, parts = new_work_path(spark, "itemsets"), []
    with scratch(spark):
        # A set is the set ``head`` and the code ``last`` behind it; ``id`` names it among sets of its size.
        grown = basket_items(lines).select("invoice", F.lit(0).cast("long").alias("head"), F.col("stock_code").alias("last"))
        heads = spark.range(1).select(F.col("id").alias("head"), F.array().cast("array<string>").alias("items"))
        while True:
            counted = grown.groupBy("head", "last").agg(F.count(F.lit(1)).alias("baskets")).where(enough)
            sets = store(counted.join(heads, "head").select(
                F.monotonically_increasing_id().alias("id"), "head", "last", "baskets",
                F.concat("items", F.array("last")).alias("items")), "sets")
            parts.append(sets.select("items", "baskets"))
            if sets.isEmpty():
                break
            held = store(grown.join(sets.select("id", "head", "last"), ["head", "last"]), "held")
            a, b = held.alias("a"), held.alias("b")
            grown = a.join(b, (F.col("a.invoice") == F.col("b.invoice")) & (F.col("a.head") == F.col("b.head"))
                           & (F.col("a.last") < F.col("b.last"))).select("a.invoice", F.col("a.id").alias("head"), "b.last")
            heads = sets.select(F.col("id").alias("head"), "items")
        found = reduce(DataFrame.unionByName, parts).withColumn("support", (F.col("baskets") / F.lit(total)).cast("double"))
        found.write.parquet(out)
    return spark.read.schema(found.schema).parquet(out)


def association_rules(itemsets: DataFrame, min_confidence: float = 0.1) -> DataFrame:
    """Rules ``antecedent -> consequent`` from frequent sets: for each set S of two or more codes
    and each code b in S, antecedent = S without b. Confidence = baskets(S) / baskets(antecedent);
    lift = confidence / support(b); support is that of S.

    Every subset of a frequent set is frequent, so antecedents and single codes are found by
    joining back to the set table.
    """
    big = itemsets.where(F.size("items") >= 2)
    per_item = big.select("items", "baskets", "support", F.explode("items").alias("consequent"))
    rules = per_item.withColumn(
        "antecedent", F.array_except("items", F.array(F.col("consequent")))
    )
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("_ante"))
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("_cons_support"))
    joined = rules.join(ante, "antecedent").join(singles, "consequent")
    confidence = (F.col("baskets") / F.col("_ante")).cast("double")
    return joined.select(
        F.array_sort("antecedent").alias("antecedent"), "consequent",
        confidence.alias("confidence"),
        (confidence / F.col("_cons_support")).alias("lift"),
        F.col("support").cast("double").alias("support"),
    ).where(F.col("confidence") >= min_confidence)


# Lower ends of the value bands of invoices.
VALUE_BANDS = (0, 100, 200, 500, 1000, 2000, 5000, 10000)


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Invoices per month, number of distinct products and value band, with their share of the month.

    An invoice belongs to the month of its earliest line. Cancelled invoices are left out."""
    band = F.lit(None).cast("int")
    for start in VALUE_BANDS:
        band = F.when(F.col("_value") >= start, start).otherwise(band)
    invoices = lines.where(is_sale("invoice")).groupBy("invoice").agg(
        F.to_date(F.date_trunc("month", F.min("invoice_date"))).alias("month"),
        F.count_distinct("stock_code").alias("products"), F.sum(line_revenue()).alias("_value"))
    counts = invoices.groupBy("month", "products", band.alias("value_from")).agg(
        F.count("*").alias("invoices"))
    months = counts.groupBy(F.col("month").alias("_month")).agg(F.sum("invoices").alias("_all"))
    return counts.join(months, F.col("month").eqNullSafe(F.col("_month"))).select(
        "month", "products", "value_from", "invoices", (F.col("invoices") / F.col("_all")).alias("share"))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH i AS (
  SELECT invoice, CAST(date_trunc('month', min(invoice_date)) AS DATE) AS month,
         count(DISTINCT stock_code) AS products, sum(quantity * price) AS v
  FROM retail_lines WHERE invoice IS NOT NULL AND NOT starts_with(invoice, 'C') GROUP BY invoice
), b AS (
  SELECT month, products, CASE WHEN v >= 10000 THEN 10000 WHEN v >= 5000 THEN 5000 WHEN v >= 2000 THEN 2000
    WHEN v >= 1000 THEN 1000 WHEN v >= 500 THEN 500 WHEN v >= 200 THEN 200 WHEN v >= 100 THEN 100
    WHEN v >= 0 THEN 0 END AS value_from
  FROM i
), g AS (
  SELECT month, products, value_from, count(*) AS invoices FROM b GROUP BY month, products, value_from
)
SELECT *, invoices / sum(invoices) OVER (PARTITION BY month) AS share FROM g
"""

# Reference SQL (DuckDB) of the pair counts, written independently.
PRODUCT_PAIRS_SQL = """
WITH b AS (
  SELECT DISTINCT invoice, stock_code FROM retail_lines
  WHERE invoice IS NOT NULL AND NOT starts_with(invoice, 'C') AND stock_code IS NOT NULL
), n AS (
  SELECT count(DISTINCT invoice) AS total FROM retail_lines
  WHERE invoice IS NOT NULL AND NOT starts_with(invoice, 'C')
)
SELECT x.stock_code AS code_a, y.stock_code AS code_b, count(*) AS invoices,
       count(*) / (SELECT total FROM n) AS support
FROM b x JOIN b y ON x.invoice = y.invoice AND x.stock_code < y.stock_code
GROUP BY 1, 2 HAVING count(*) >= 50
"""
