"""Removing customers from a whole warehouse while their sales still count."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.plans import cumulative
from salesmart.plans.pipeline import Catalog, LoadResult, gold_load, relog_versions, remove_replaced_versions, store_table
from salesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

#: Tables whose rows can name a customer, by id or by key.
PERSONAL_TABLES = ("bronze", "fact_transaction", "dim_customer", "rfm_analysis",
                   cumulative.SALES, cumulative.PARTS)


def without(column: str, values: list[int]) -> Column:
    """The column with the given values turned into NULL."""
    return F.when(~F.col(column).isin(values), F.col(column)).alias(column)


def erase_customers(wh: Warehouse, customer_ids: Iterable[int], catalog: Catalog | None = None) -> dict[str, list[int]]:
    """Remove customers from every table of the warehouse, its published tables and its older copies.

    Their lines stay as sales without a customer: the id goes from bronze, the key from the fact. All their
    versions leave the customer dimension, and the marts are built anew. A table that holds none of the ids is not
    written, so unknown ids and ids erased before change nothing. Rows are changed where they lie, without a
    shuffle. The dimension, which tells the keys of an id, is written last: an erasure that was stopped can
    be repeated with the same ids. Results of month-by-month loads are covered too.

    Older copies are deleted if this ``wh`` wrote them. Returns the versions of tables with customers that earlier
    runs wrote and only the owner of the storage may delete; they can still hold the ids.
    """
    ids = sorted({int(i) for i in customer_ids})
    result = LoadResult()

    def rewrite(name: str, found: Column, change) -> None:
        if not wh.exists(name):
            return
        stored = wh.read(name, schema=schemas.TABLES[name].schema)
        if stored.where(found).limit(1).count():
            store_table(wh, name, change(stored), result, catalog, in_place=True)

    keys = _keys(wh, ids)
    blank = lambda column, values: lambda df: df.withColumn(column, without(column, values))
    rewrite("bronze", F.col("customer_id").isin(ids), blank("customer_id", ids))
    rewrite("fact_transaction", F.col("customer_key").isin(keys), blank("customer_key", keys))
    rewrite("dim_customer", F.col("customer_id").isin(ids), lambda df: df.where(~F.col("customer_id").isin(ids)))
    if "fact_transaction" in result.versions or _holds(wh, "rfm_analysis", ids):
        applied = wh.exists(cumulative.APPLIED)
        result = result if applied else result.merge(gold_load(wh, catalog))
    cumulative.blank_customers(wh, ids, catalog)
    relog_versions(wh, result.versions)
    remove_replaced_versions(wh)
    left = {name: wh.versions(name)[:-1] for name in PERSONAL_TABLES}
    left = {name: versions for name, versions in left.items() if versions}
    if left:
        log.warning("versions of earlier runs can still hold the erased ids: %s", left)
    return left


def _holds(wh: Warehouse, name: str, ids: list[int]) -> bool:
    return wh.exists(name) and wh.read(name).where(F.col("customer_id").isin(ids)).limit(1).count() > 0


def _keys(wh: Warehouse, ids: list[int]) -> list[int]:
    """The keys of all versions of the given customers: a few for each id asked for."""
    if not wh.exists("dim_customer"):
        return []
    dim: DataFrame = wh.read("dim_customer", schema=schemas.DIM_CUSTOMER)
    return [r["customer_key"] for r in dim.where(F.col("customer_id").isin(ids)).select("customer_key").collect()]
