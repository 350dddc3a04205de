"""Cancellations matched with the sales they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import invoice_day
from salesmart.functions.money import is_cancellation, is_sale

# Quantities are ints, so they have at most 31 binary digits.
_LEVELS = 31


def _blocks_of_sale(quantity: str) -> F.Column:
    """Every block (level, n) that holds the quantity: level l is cut into blocks of 2^l units."""
    return F.expr(
        f"transform(sequence(0, cast(floor(log2({quantity})) as int)), "
        f"l -> struct(l AS level, shiftright(cast({quantity} AS bigint), l) AS n))"
    )


def _blocks_from(units: str) -> F.Column:
    """The few blocks that together hold exactly the quantities of ``units`` and more."""
    return F.expr(
        f"filter(transform(sequence(0, {_LEVELS - 1}), l -> struct(l AS level, "
        f"shiftright({units} + shiftleft(1L, l) - 1, l) AS n)), b -> b.n % 2 = 1)"
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Each cancelled line with the latest earlier sale of at least as many units, if there is one.

    A sale has the same customer and stock code. Comparing every cancellation of a customer and
    product with every sale would grow with the square of their number. Instead quantities are cut
    into blocks of doubling size: a sale lies in one block per size, "at least n units" is a few
    whole blocks, and within a block the latest sale so far is a running minimum.
    """
    cancelled = lines.where(is_cancellation("invoice")).select(
        "invoice", "stock_code", "customer_id", "invoice_date", "quantity")
    key = ["customer_id", "stock_code"]
    at = [*key, "invoice_date", "quantity"]
    asked = cancelled.where("quantity < 0").dropna(subset=at).select(*at).distinct()
    sold = (
        lines.where(is_sale("invoice") & (F.col("quantity") > 0) & F.col("invoice_date").isNotNull())
        .join(asked.select(*key).distinct(), key, "left_semi")
    )
    # The smallest (time before the epoch, invoice) is the latest sale, ties by smallest invoice.
    sale = F.struct((F.lit("1970-01-01").cast("timestamp_ntz") - F.col("invoice_date")).alias("age"),
                    F.col("invoice"), F.col("invoice_date").alias("sold_at"))
    sale_type = "struct<age:interval day to second,invoice:string,sold_at:timestamp_ntz>"
    events = sold.select(
        *key, "invoice_date", F.lit(None).cast("int").alias("quantity"), sale.alias("_sale"),
        F.explode(_blocks_of_sale("quantity")).alias("_block"),
    ).unionByName(asked.withColumn("_units", -F.col("quantity").cast("long")).select(
        *at, F.lit(None).cast(sale_type).alias("_sale"), F.explode(_blocks_from("_units")).alias("_block"),
    ))
    so_far = Window.partitionBy(*key, "_block").orderBy("invoice_date")
    found = (
        events.withColumn("_last", F.min("_sale").over(so_far))
        .where("quantity IS NOT NULL").groupBy(*at).agg(F.min("_last").alias("_last"))
    )
    return cancelled.join(found, at, "left").select(
        *cancelled.columns,
        F.col("_last.invoice").alias("sale_invoice"),
        F.col("_last.sold_at").alias("sale_at"),
        F.date_diff(invoice_day("invoice_date"), invoice_day("_last.sold_at")).alias("days_after"),
    )


# Reference SQL (DuckDB): every cancellation compared with every sale of its customer and product.
MATCH_CANCELLATIONS_SQL = """
WITH cancelled AS (
  SELECT row_number() OVER () AS id, * FROM retail_lines WHERE invoice LIKE 'C%'
), ranked AS (
  SELECT c.id, s.invoice, s.invoice_date,
         row_number() OVER (PARTITION BY c.id ORDER BY s.invoice_date DESC, s.invoice) AS place
  FROM cancelled c JOIN retail_lines s
    ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
   AND s.invoice_date <= c.invoice_date AND s.quantity >= -CAST(c.quantity AS BIGINT)
  WHERE c.quantity < 0 AND s.invoice NOT LIKE 'C%'
)
SELECT c.invoice, c.stock_code, c.customer_id, c.invoice_date, c.quantity, r.invoice AS sale_invoice,
       r.invoice_date AS sale_at,
       date_diff('day', CAST(r.invoice_date AS DATE), CAST(c.invoice_date AS DATE)) AS days_after
FROM cancelled c LEFT JOIN ranked r ON r.id = c.id AND r.place = 1
"""
