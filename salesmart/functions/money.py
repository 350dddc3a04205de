"""Money and invoice predicates, all as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MONEY_TYPE


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """quantity × price, exact in decimal; NULL if either side is NULL, may be negative."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def round_money(c: str | Column) -> Column:
    """Round half up to two places, once, after summing, as decimal(18,2)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast(MONEY_TYPE)


def is_cancellation(invoice: str | Column = "invoice") -> Column:
    """An invoice that starts with upper-case C (NULL for a NULL invoice)."""
    inv = F.col(invoice) if isinstance(invoice, str) else invoice
    return inv.startswith("C")


def is_sale(invoice: str | Column = "invoice") -> Column:
    """A non-cancelled line: the invoice is not NULL and does not start with upper-case C.

    Lower-case ``c`` and other prefixes stay sales.
    """
    inv = F.col(invoice) if isinstance(invoice, str) else invoice
    return inv.isNotNull() & ~inv.startswith("C")
