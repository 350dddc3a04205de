"""Marts that describe all sales so far, while deliveries arrive month by month.

Each delivery month leaves partial sums in the warehouse: by invoice and customer, by calendar month, by country
and by product. They are stored by natural keys, so a customer or product
is one member however many versions its dimension has, and an invoice that comes in parts is one invoice.
The marts add up the partial sums of the applied months. A month is always replaced as a whole, so
applying it again, or dealing deliveries to other months, changes no total.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.functions.calendar import invoice_day, month_start, ntz_as_utc
from salesmart.functions.money import is_sale, line_revenue, round_money
from salesmart.operators.broadcast import join_dimension
from salesmart.operators.numbering import top_k
from salesmart.plans.dimensions import UNKNOWN_DESCRIPTION
from salesmart.plans.pipeline import Catalog, LoadResult, store_table
from salesmart.plans.rfm import METRIC_MONEY_TYPE, score_customers
from salesmart.session import scratch
from salesmart.sources.warehouse import Warehouse

#: The fact: every sale of the applied months, by delivery month.
SALES = "sales_by_delivery_month"
PARTS = "partial_sums"
APPLIED = "applied_months"
#: Months whose marts are built side by side. Each is many small Spark jobs, which leave a cluster idle between them.
MONTHS_AT_ONCE = 4
_MARTS = 4

# What each kind of partial sum is grouped by.
_KINDS = {"invoice": ("customer_id", "invoice"), "month": ("year", "month"), "country": ("country",),
          "product": ("stock_code",)}
_PART = ("customer_id bigint, invoice string, year int, month int, country string, stock_code string, "
         "sales bigint, revenue decimal(33,4), last_day date, latest struct<age:bigint, description:string>")


def by_delivery_month(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines with the calendar month their delivery came in; NULL if the delivery is not listed."""
    months = deliveries.select("batch_id", month_start("delivered_at").alias("delivery_month"))
    return join_dimension(lines, months, "batch_id")


def partial_sums(dated_lines: DataFrame) -> DataFrame:
    """The sums of each delivery month by the keys of every kind.

    Only sales count in ``sales``, ``revenue`` and ``last_day``. ``latest`` is the description of the latest line
    of any sort (no time last, then the first in the alphabet), as in the product dimension.
    """
    sale, day = is_sale("invoice"), invoice_day("invoice_date")
    rows = dated_lines.select(
        "delivery_month", "customer_id", "invoice", F.year(day).alias("year"), F.month(day).alias("month"), "country",
        "stock_code", sale.alias("sale"), day.alias("day"), line_revenue("quantity", "price").alias("revenue"),
        F.struct(F.coalesce(-F.unix_micros(ntz_as_utc("invoice_date")), F.lit((1 << 63) - 1)).alias("age"),
                 F.coalesce("description", F.lit(UNKNOWN_DESCRIPTION)).alias("description")).alias("latest"))
    keys = ["delivery_month", *(c for kind in _KINDS.values() for c in kind)]
    sums = [F.count_if("sale").alias("sales"), F.sum(F.when(F.col("sale"), F.col("revenue"))).alias("revenue"),
            F.max(F.when(F.col("sale"), F.col("day"))).alias("last_day")]
    # Spark sorts all rows to find the least of a text, so products, which alone need one, are summed apart.
    others = {name: columns for name, columns in _KINDS.items() if name != "product"}
    sets = [[F.col("delivery_month"), *map(F.col, columns)] for columns in others.values()]
    kind = F.lit(None).cast("string")
    for name, columns in others.items():
        kind = F.when(F.grouping(columns[0]) == 0, name).otherwise(kind)
    grouped = rows.groupingSets(sets, "delivery_month", *(c for columns in others.values() for c in columns)).agg(
        kind.alias("kind"), *sums).where("sales > 0")
    products = rows.groupBy("delivery_month", *_KINDS["product"]).agg(*sums, F.min("latest").alias("latest"))
    return products.withColumn("kind", F.lit("product")).unionByName(grouped, allowMissingColumns=True).select(
        *keys, "kind", "sales", F.col("revenue").cast(METRIC_MONEY_TYPE).alias("revenue"), "last_day", "latest")


def marts(parts: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the four marts; ``parts`` gives the partial sums of a kind for all applied months."""
    total = F.sum("revenue").alias("_total")

    def revenue_monthly() -> DataFrame:
        sums = parts("month").groupBy("year", "month").agg(total)
        return sums.orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("month")).select(
            "year", "month", round_money("_total").alias("total_revenue"))

    def revenue_country() -> DataFrame:
        sums = parts("country").groupBy(F.col("country").alias("country_name")).agg(total)
        return sums.orderBy(F.desc_nulls_last("_total")).select(
            "country_name", round_money("_total").alias("total_revenue"))

    def product_revenue_performance() -> DataFrame:
        sums = parts("product").groupBy("stock_code").agg(
            total, F.sum("sales").alias("_sales"), F.min("latest").alias("_latest")).where("_sales > 0")
        best = top_k(sums, [F.desc_nulls_last("_total"), F.asc_nulls_last("stock_code")], 10)
        description = F.when(F.col("stock_code").isNotNull(), F.col("_latest.description"))
        return best.select("stock_code", description.alias("description"), round_money("_total").alias("total_revenue"))

    def rfm_analysis() -> DataFrame:
        invoices = parts("invoice")
        snapshot = invoices.agg(F.date_add(F.max("last_day"), 1)).scalar()
        metrics = invoices.groupBy("customer_id").agg(
            F.datediff(snapshot, F.max("last_day")).cast("int").alias("recency"),
            F.count_distinct("invoice").alias("frequency"),
            F.sum("revenue").cast(METRIC_MONEY_TYPE).alias("monetary"))
        return score_customers(metrics).withColumn("monetary", round_money("monetary"))

    return {f.__name__: f for f in (revenue_monthly, product_revenue_performance, revenue_country, rfm_analysis)}


def apply_deliveries(wh: Warehouse, lines: DataFrame, deliveries: DataFrame, catalog: Catalog | None = None,
                     again: Iterable[dt.date | None] = ()) -> DataFrame:
    """Add delivery months to the warehouse in order and return the customer segments after the last one.

    Months that are already applied are skipped, except those in ``again``, which are replaced by what ``lines`` now
    holds of them. Lines of deliveries that are not listed come last, as month None. After each month all
    four marts describe the sales of all applied months; then the month is logged together with the marts' versions.
    The marts of a few months are computed at the same time, but stored and logged in the order of the months.
    A load that was stopped resumes at the first month that is not logged.
    """
    applied, versions = _applied(wh)
    skipped = set(applied) - set(again)
    dated = by_delivery_month(lines, deliveries)
    known = F.coalesce(F.col("delivery_month").isin([m for m in skipped if m]), F.lit(None in skipped))
    dated = dated.where(~known) if skipped else dated
    sales = dated.where(is_sale("invoice")).select(
        *schemas.LINE_FIELDS, "batch_id", line_revenue("quantity", "price").alias("revenue"), "delivery_month")
    stored = wh.write(SALES, sales, partition_by=("delivery_month",), spread_by=("batch_id", "invoice"))
    version = wh.write(PARTS, partial_sums(dated), partition_by=("delivery_month", "kind"),
                       spread_by=("invoice", "stock_code"))
    schema = T.StructType.fromDDL(f"{_PART}, delivery_month date, kind string")
    found = wh.read(PARTS, version, schema=schema).select("delivery_month", "kind").distinct().collect()
    kinds: dict[dt.date | None, set[str]] = {}
    for month, kind in found:
        kinds.setdefault(month, set()).add(kind)
    under_way: deque[tuple[dict, dict[str, Future]]] = deque()
    with ThreadPoolExecutor(max_workers=_MARTS * MONTHS_AT_ONCE) as pool:
        for month in sorted(kinds, key=lambda m: (m is None, m or dt.date.min)):
            applied = applied | {month: (version, stored, tuple(sorted(kinds[month])))}
            earlier = under_way[-1][1] if under_way else {}
            under_way.append((applied, _start_marts(pool, wh, applied, catalog, earlier)))
            if len(under_way) == MONTHS_AT_ONCE:
                versions = _log_marts(wh, *under_way.popleft())
        while under_way:
            versions = _log_marts(wh, *under_way.popleft())
    if not versions:
        return wh.spark.createDataFrame([], schemas.TABLES["rfm_analysis"].schema)
    return wh.read("rfm_analysis", versions["rfm_analysis"], schema=schemas.TABLES["rfm_analysis"].schema)


def _start_marts(pool: ThreadPoolExecutor, wh: Warehouse, applied: dict, catalog: Catalog | None,
                 earlier: dict[str, Future]) -> dict[str, Future]:
    """Begin to replace the four marts by those of the applied months; each gives the version it is stored as.

    A mart is stored after its namesake in ``earlier``, so that versions follow the months."""
    builders = marts(lambda kind: _read_parts(wh, applied, kind))

    def mart(name: str) -> Callable[[], int]:
        def run() -> int:
            result = LoadResult()
            with scratch(wh.spark):
                rows = builders[name]()
                if name in earlier:
                    earlier[name].result()
                store_table(wh, name, rows, result, catalog, count=False)
            return result.versions[name]
        return run

    return {name: pool.submit(mart(name)) for name in builders}


def _log_marts(wh: Warehouse, applied: dict, started: dict[str, Future]) -> dict[str, int]:
    """Log the applied months once their marts are stored; returns the marts' versions."""
    versions = {name: version.result() for name, version in started.items()}
    _log(wh, applied, versions)
    return versions


def blank_customers(wh: Warehouse, customer_ids: list[int], catalog: Catalog | None = None) -> None:
    """Turn the given ids into NULL in the sales and sums of all applied months, and renew the marts."""
    applied, _ = _applied(wh)
    if not _read_parts(wh, applied, "invoice").where(F.col("customer_id").isin(customer_ids)).limit(1).count():
        return

    def rewritten(table: str, place: int, layout: tuple[str, ...]) -> int:
        kept = []
        for version in sorted({months[place] for months in applied.values()}):
            own = [m for m, months in applied.items() if months[place] == version]
            month = F.col("delivery_month").cast("date")
            kept.append(wh.read(table, version).where(
                F.coalesce(month.isin([m for m in own if m]), F.lit(None in own))).withColumn("delivery_month", month))
        blank = F.when(~F.col("customer_id").isin(customer_ids), F.col("customer_id"))
        return wh.write(table, reduce(DataFrame.unionByName, kept).withColumn("customer_id", blank),
                        partition_by=layout, in_place=True)

    sums = rewritten(PARTS, 0, ("delivery_month", "kind"))
    sales = rewritten(SALES, 1, ("delivery_month",))
    applied = {month: (sums, sales, kinds) for month, (_, _, kinds) in applied.items()}
    with ThreadPoolExecutor(max_workers=_MARTS) as pool:
        _log_marts(wh, applied, _start_marts(pool, wh, applied, catalog, {}))


def all_sales(wh: Warehouse) -> DataFrame:
    """The fact: the sales of all applied months, repeats included."""
    applied, _ = _applied(wh)
    paths = [_month_path(wh, SALES, stored, month) for month, (_, stored, kinds) in applied.items() if "month" in kinds]
    schema = T.StructType([f for f in schemas.BRONZE if f.name in (*schemas.LINE_FIELDS, "batch_id")]).add(
        "revenue", schemas.REVENUE_TYPE)
    return wh.spark.read.schema(schema).parquet(*paths) if paths else wh.spark.createDataFrame([], schema)


def _month_path(wh: Warehouse, table: str, version: int, month: dt.date | None) -> str:
    return f"{wh.version_path(table, version)}/delivery_month={month or '__HIVE_DEFAULT_PARTITION__'}"


def _read_parts(wh: Warehouse, applied: dict, kind: str) -> DataFrame:
    paths = [f"{_month_path(wh, PARTS, version, month)}/kind={kind}"
             for month, (version, _, kinds) in applied.items() if kind in kinds]
    return wh.spark.read.schema(_PART).parquet(*paths) if paths else wh.spark.createDataFrame([], _PART)


def _applied(wh: Warehouse) -> tuple[dict, dict[str, int]]:
    """The applied months with the versions that hold their sums and sales, and the versions of the marts."""
    rows = wh.read(APPLIED).collect() if wh.exists(APPLIED) else []
    months = {r["month"]: (r["version"], r["sales_version"], tuple(r["kinds"])) for r in rows if r["mart"] is None}
    return months, {r["mart"]: r["version"] for r in rows if r["mart"] is not None}


def versions_in_use(wh: Warehouse) -> dict[str, set[int]]:
    """The versions of each table that applied months are read from."""
    applied, _ = _applied(wh)
    return {PARTS: {sums for sums, _, _ in applied.values()}, SALES: {sales for _, sales, _ in applied.values()}}


def _log(wh: Warehouse, applied: dict, versions: dict[str, int]) -> None:
    rows = [(None, month, version, stored, list(kinds)) for month, (version, stored, kinds) in applied.items()]
    rows += [(mart, None, version, None, None) for mart, version in versions.items()]
    wh.write(APPLIED, wh.spark.createDataFrame(
        rows, "mart string, month date, version bigint, sales_version bigint, kinds array<string>").coalesce(1))
