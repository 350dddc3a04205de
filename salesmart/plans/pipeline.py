"""The three stages (bronze, silver, gold) and the loads built from them.

Stages hand each other stored tables, not lazy plans: bronze is written before silver reads it,
the dimensions are written before the fact looks its keys up in their current rows, and the marts
read the stored silver tables. Every table write is a new committed version in the warehouse.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections import deque
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.calendar import invoice_day, month_start
from salesmart.operators.scd2 import scd2_merge
from salesmart.plans import dimensions as dims_plan
from salesmart.plans import facts as facts_plan
from salesmart.plans import marts as marts_plan
from salesmart.plans import rfm as rfm_plan
from salesmart.operators.broadcast import join_dimension
from salesmart.sources.csv import read_csv_files, scan_lines
from salesmart.sources.sinks import conform_schema, publish_table
from salesmart.session import scratch, store
from salesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SILVER_TABLES = ("dim_customer", "dim_product", "dim_country", "dim_date", "fact_transaction")
GOLD_TABLES = schemas.MARTS
ALL_TABLES = ("bronze", *SILVER_TABLES, *GOLD_TABLES)


@dataclass
class Catalog:
    """Where tables are published: the session catalog, optionally with database locations.

    ``tables`` holds the databases, names and labels to publish under
    (``schemas.configured_tables`` makes one from a caller's own)."""

    spark: SparkSession
    database_root: str | None = None
    fmt: str = "parquet"
    tables: dict[str, schemas.TableSpec] = field(default_factory=lambda: schemas.TABLES)

    def publish(self, name: str, path: str, rows: int | None = None) -> tuple[str, str, int]:
        """Point the catalog table of layer table ``name`` at its committed version ``path``;
        return (database, table, rows). ``rows`` is the count taken when the version was
        written; without it the published table is counted."""
        spec = self.tables[name]
        location = f"{self.database_root}/{spec.database}.db" if self.database_root else None
        publish_table(
            self.spark, path, spec.schema, spec.database, spec.name, labels=spec.labels,
            fmt=self.fmt, database_location=location,
        )
        if rows is None:
            rows = self.spark.table(f"`{spec.database}`.`{spec.name}`").count()
        return spec.database, spec.name, rows


@dataclass
class LoadResult:
    """Row counts and versions of the tables a stage wrote."""

    counts: dict[str, int] = field(default_factory=dict)
    versions: dict[str, int] = field(default_factory=dict)

    def merge(self, other: LoadResult) -> LoadResult:
        return LoadResult({**self.counts, **other.counts}, {**self.versions, **other.versions})

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(k, int(v)) for k, v in self.counts.items()], "table_name string, row_count bigint"
        )


def store_table(wh: Warehouse, name: str, df: DataFrame, result: LoadResult,
                catalog: Catalog | None, count: bool = True, in_place: bool = False) -> DataFrame:
    """Replace a layer table by ``df``, publish it if there is a catalog, and return the stored rows."""
    spec = schemas.TABLES[name]
    # Columns that spread a hot value of the layout columns over several tasks.
    spread = {"bronze": ("invoice",), "dim_customer": ("customer_id",)}.get(name, ())
    rows = Observation(f"rows_{name}_{uuid.uuid4().hex}")
    version = wh.write(name, conform_schema(df, spec.schema), spec.partition_by, spec.cluster_by,
                       spread_by=spread, single_file=spec.bounded, in_place=in_place, row_count=rows)
    stored = wh.read(name, version, schema=spec.schema)
    result.versions[name] = version
    if count:
        # Rows counted while the table was written, without reading it again.
        result.counts[name] = int(rows.get["rows"])
    if catalog is not None:
        catalog.publish(name, wh.version_path(name, version), result.counts.get(name))
    return stored


# -- bronze -----------------------------------------------------------------------------------

def bronze_rows(typed_lines: DataFrame, load_ts: dt.datetime | Column,
                source_system: str = "csv") -> DataFrame:
    """Typed lines stamped with the load time and source, plus the invoice day."""
    stamp = load_ts if isinstance(load_ts, Column) else F.lit(load_ts)
    return typed_lines.select(
        *schemas.LINE_FIELDS,
        stamp.cast("timestamp").alias("ingestion_time"),
        F.lit(source_system).alias("source_system"),
        invoice_day("invoice_date").alias("invoice_date_date"),
        F.col("batch_id").cast("long"),
    )


def bronze_load(wh: Warehouse, raw_csv: DataFrame, load_ts: dt.datetime,
                catalog: Catalog | None = None) -> LoadResult:
    """Type every CSV delivery line, stamp it, and replace bronze (partitioned by invoice day)."""
    return _store_bronze(wh, scan_lines(raw_csv), load_ts, catalog)


def _store_bronze(wh: Warehouse, typed_lines: DataFrame, load_ts: dt.datetime,
                  catalog: Catalog | None) -> LoadResult:
    result = LoadResult()
    store_table(wh, "bronze", bronze_rows(typed_lines, load_ts), result, catalog)
    return result


# -- silver -----------------------------------------------------------------------------------

def load_dimension(wh: Warehouse, name: str, bronze: DataFrame, load_ts: dt.datetime,
                   mode: str = "always", base_version: int | None = None,
                   use_latest: bool = True) -> DataFrame:
    """New state of one dimension: a first load if there is no stored state, else an SCD2 merge.

    ``base_version`` selects the stored version to merge into. Without one, the latest committed
    version is used if ``use_latest``; otherwise the load starts from an empty dimension (a
    resumed load whose log records no earlier state must not pick up a half-finished run).
    """
    spec = dims_plan.SPECS[name]
    staged = dims_plan.STAGERS[name](bronze)
    has_target = base_version is not None or (use_latest and wh.exists(name))
    if not has_target:
        return dims_plan.build_dimension(staged, spec, load_ts)
    target = wh.read(name, base_version, schema=schemas.TABLES[name].schema)
    return scd2_merge(target, staged, spec, load_ts, mode, check_unique=False)


def run_concurrently(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent table builds at the same time from driver threads.

    Each build is a few small Spark jobs; running them side by side keeps the cluster busy
    instead of leaving it idle between jobs. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(tasks) or 1) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def load_dimensions(wh: Warehouse, bronze: DataFrame, load_ts: dt.datetime, mode: str, result: LoadResult,
                    catalog: Catalog | None = None, base_versions: dict[str, int] | None = None,
                    count: bool = True) -> dict[str, DataFrame]:
    """Store the next version of the four dimensions side by side and return them as stored."""
    def dimension(name: str) -> Callable[[], DataFrame]:
        def build() -> DataFrame:
            base = (base_versions or {}).get(name)
            with scratch(wh.spark):
                new_state = load_dimension(wh, name, bronze, load_ts, mode, base,
                                           use_latest=base_versions is None)
                return store_table(wh, name, new_state, result, catalog, count)
        return build

    return run_concurrently({name: dimension(name) for name in schemas.DIMENSIONS})


def load_fact(wh: Warehouse, bronze: DataFrame, dims: dict[str, DataFrame], result: LoadResult,
              catalog: Catalog | None = None, count: bool = True) -> None:
    """Replace the fact by the lines of ``bronze`` with keys from the dimensions' current rows."""
    with scratch(wh.spark):
        store_table(wh, "fact_transaction", facts_plan.fact_transaction(bronze, dims), result, catalog, count)


def silver_load(wh: Warehouse, bronze: DataFrame, load_ts: dt.datetime, mode: str = "always",
                catalog: Catalog | None = None,
                base_versions: dict[str, int] | None = None, count: bool = True) -> LoadResult:
    """Version the four dimensions, then replace the fact with keys from their current rows.

    With ``base_versions`` the dimensions merge into exactly those stored versions, and a
    dimension missing from it starts empty; without it they merge into the latest versions.
    """
    result = LoadResult()
    stored = load_dimensions(wh, bronze, load_ts, mode, result, catalog, base_versions, count)
    load_fact(wh, bronze, stored, result, catalog, count)
    return result


# -- gold -------------------------------------------------------------------------------------

# The keys that each mart groups the fact by.
MART_KEYS = {
    "revenue_monthly": ["date_key"],
    "product_revenue_performance": ["product_key"],
    "revenue_country": ["country_key"],
    "rfm_analysis": ["customer_key", "invoice", "date_key"],
}


def fact_by_mart(fact: DataFrame) -> dict[str, DataFrame]:
    """The fact summed by the keys of each mart, in one scan and one shuffle, as input for the marts.

    A mart gives the same rows over these sums as over the fact itself, as it only adds them up further."""
    keys = list(dict.fromkeys(k for names in MART_KEYS.values() for k in names))
    # Each set has the id that grouping_id() gives it: a bit for every key that it leaves out.
    ids = {mart: int("".join(str(int(k not in names)) for k in keys), 2) for mart, names in MART_KEYS.items()}
    sums = store(fact.groupingSets([[F.col(k) for k in names] for names in MART_KEYS.values()], *keys).agg(
        F.grouping_id().alias("_set"), F.sum("revenue").alias("revenue"),
        F.max("invoice_date_date").alias("invoice_date_date")), "fact-by-mart")
    return {mart: sums.where(F.col("_set") == ids[mart]).select(*names, "revenue", "invoice_date_date")
            for mart, names in MART_KEYS.items()}


def gold_marts(sums: dict[str, DataFrame], dims: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the four marts from the fact's sums and the stored dimensions; RFM scores recent buyers high."""
    return {
        "revenue_monthly": lambda: marts_plan.revenue_monthly(sums["revenue_monthly"], dims["dim_date"]),
        "product_revenue_performance": lambda: marts_plan.product_revenue_performance(
            sums["product_revenue_performance"], dims["dim_product"]),
        "revenue_country": lambda: marts_plan.revenue_country(sums["revenue_country"], dims["dim_country"]),
        "rfm_analysis": lambda: rfm_plan.rfm_analysis(sums["rfm_analysis"], dims["dim_date"], dims["dim_customer"]),
    }


def gold_load(wh: Warehouse, catalog: Catalog | None = None,
              versions: dict[str, int] | None = None, count: bool = True) -> LoadResult:
    """Replace the four marts from the stored silver tables, reading the fact once."""
    versions = versions or {}
    read = {n: wh.read(n, versions.get(n), schema=schemas.TABLES[n].schema) for n in SILVER_TABLES}
    result = LoadResult()
    with scratch(wh.spark):
        marts = gold_marts(fact_by_mart(read["fact_transaction"]), read)

        def mart(name: str) -> Callable[[], DataFrame]:
            def build() -> DataFrame:
                with scratch(wh.spark):
                    return store_table(wh, name, marts[name](), result, catalog, count)
            return build

        run_concurrently({name: mart(name) for name in marts})
    return LoadResult({n: result.counts[n] for n in marts if n in result.counts},
                      {n: result.versions[n] for n in marts})


def full_load(wh: Warehouse, raw_csv: DataFrame, load_ts: dt.datetime,
              catalog: Catalog | None = None) -> LoadResult:
    """Bronze from the CSV deliveries, then silver and gold from the stored bronze."""
    return _load_all(wh, scan_lines(raw_csv), load_ts, catalog)


def load_csv_files(spark: SparkSession, path: str, warehouse_root: str, load_ts: dt.datetime,
                   catalog: Catalog | None = None) -> tuple[Warehouse, LoadResult]:
    """Full load of the CSV files at ``path`` (a file or a folder) into a warehouse root.

    Writes and publishes all ten tables; returns the warehouse and what was written. Without a
    ``catalog``, tables are published under their default names.
    """
    if not path or not path.strip() or not warehouse_root or not warehouse_root.strip():
        raise ValueError("the path of the CSV files and the warehouse root must not be empty")
    wh = Warehouse(spark, warehouse_root)
    return wh, _load_all(wh, read_csv_files(spark, path), load_ts, catalog or Catalog(spark))


def _load_all(wh: Warehouse, typed_lines: DataFrame, load_ts: dt.datetime,
              catalog: Catalog | None) -> LoadResult:
    result = _store_bronze(wh, typed_lines, load_ts, catalog)
    bronze = wh.read("bronze", result.versions["bronze"], schema=schemas.BRONZE)
    result = result.merge(silver_load(wh, bronze, load_ts, "always", catalog))
    return result.merge(gold_load(wh, catalog, result.versions))


# -- month-by-month loads ---------------------------------------------------------------------

LOAD_LOG = "load_log"
LINES_BY_MONTH = "lines_by_delivery_month"
# Months whose marts may still be under way while the next month's dimensions are built.
MONTHS_BEHIND = 2


def remove_replaced_versions(wh: Warehouse) -> int:
    """Delete the table versions that loads of this run have replaced; return how many.

    Versions that the log of a month-by-month load names stay, so a stopped load can resume."""
    from salesmart.plans.cumulative import versions_in_use

    logged = {name: {version} for name, version in _read_log(wh)[1].items()}
    return wh.remove_replaced(keep=logged | versions_in_use(wh))


def relog_versions(wh: Warehouse, versions: dict[str, int]) -> None:
    """Let the log of a month-by-month load, if there is one, name newer versions of its tables."""
    if wh.exists(LOAD_LOG) and versions:
        done, logged = _read_log(wh)
        _write_log(wh, done, logged | {name: v for name, v in versions.items() if name in logged})


def delivery_months(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines with the month of their delivery and the load time of that month.

    The load time of a month is its latest ``delivered_at``, read as UTC.
    """
    from salesmart.functions.calendar import ntz_as_utc

    per_batch = deliveries.select(
        "batch_id", month_start("delivered_at").alias("delivery_month"), "delivered_at"
    )
    month_ts = per_batch.groupBy("delivery_month").agg(
        ntz_as_utc(F.max("delivered_at")).alias("load_ts")
    )
    dated = join_dimension(lines, per_batch.select("batch_id", "delivery_month"), "batch_id",
                           how="inner")
    return join_dimension(dated, month_ts, "delivery_month", how="inner", bounded=True)


def monthly_incremental_load(wh: Warehouse, lines: DataFrame, deliveries: DataFrame,
                             catalog: Catalog | None = None) -> DataFrame:
    """Load lines month by month of delivery; resume after the last completed month.

    Each month is a silver load (mode ``always``) of only its lines with its own load time, then
    a gold load. A month is complete once its entry in the load log is committed; the log records
    which table versions the month produced, so a restart merges into exactly those dimension
    versions, whatever partial writes an interrupted run left behind. The lines of the open months
    are first written partitioned by delivery month, so each month reads only its own.
    """
    done, versions = _read_log(wh)
    tagged = delivery_months(lines, deliveries).where(~F.col("delivery_month").isin(sorted(done)))
    staged = wh.write(LINES_BY_MONTH, tagged, partition_by=("delivery_month",),
                      spread_by=("batch_id", "invoice"))
    tagged = wh.read(LINES_BY_MONTH, staged, schema=tagged.schema)
    months = [
        (r["delivery_month"], r["load_ts"])
        for r in tagged.select("delivery_month", "load_ts").distinct()
        .orderBy("delivery_month").collect()
    ]
    dims = {n: versions[n] for n in schemas.DIMENSIONS if n in versions}
    # Only the dimensions of a month feed the next month. Its fact and marts are built behind them, each
    # kind by one thread, so their versions follow the months. A month is logged (and so complete) only
    # once its marts are stored, and months are logged in order.
    with ThreadPoolExecutor(max_workers=1) as fact_thread, ThreadPoolExecutor(max_workers=1) as mart_thread:
        unfinished = deque()
        for month, load_ts in months:
            month_lines = tagged.where(F.col("delivery_month") == F.lit(month)).select(
                *schemas.LINE_FIELDS, "batch_id"
            )
            landed = LoadResult()
            bronze = store_table(wh, "bronze", bronze_rows(month_lines, load_ts, "parquet"), landed,
                                 catalog, count=False)
            stored = load_dimensions(wh, bronze, load_ts, "always", landed, catalog, dims, count=False)
            dims = {n: landed.versions[n] for n in schemas.DIMENSIONS}
            fact = fact_thread.submit(load_fact, wh, bronze, stored, landed, catalog, False)
            unfinished.append((month, landed, mart_thread.submit(_load_marts_after, fact, wh, catalog, landed)))
            if len(unfinished) > MONTHS_BEHIND:
                _finish_month(wh, done, versions, *unfinished.popleft())
        while unfinished:
            _finish_month(wh, done, versions, *unfinished.popleft())
    wh.remove(LINES_BY_MONTH, staged)
    dims_version = versions.get("dim_customer")
    if dims_version is None:
        return wh.spark.createDataFrame([], schemas.DIM_CUSTOMER)
    return wh.read("dim_customer", dims_version, schema=schemas.DIM_CUSTOMER)


def _load_marts_after(fact: Future, wh: Warehouse, catalog: Catalog | None, silver: LoadResult) -> LoadResult:
    """The marts of a month, once its fact is stored."""
    fact.result()
    return gold_load(wh, catalog, silver.versions, count=False)


def _finish_month(wh: Warehouse, done: set, versions: dict[str, int], month, silver: LoadResult,
                  marts: Future) -> None:
    """Wait for a month's marts, then log the month with every table version it produced."""
    versions.update(marts.result().versions)
    versions.update(silver.versions)
    done.add(month)
    _write_log(wh, done, versions)


def _read_log(wh: Warehouse) -> tuple[set, dict[str, int]]:
    if not wh.exists(LOAD_LOG):
        return set(), {}
    rows = wh.read(LOAD_LOG).collect()
    done = {r["month"] for r in rows if r["table_name"] is None}
    versions = {r["table_name"]: r["version"] for r in rows if r["table_name"] is not None}
    return done, versions


def _write_log(wh: Warehouse, done: set, versions: dict[str, int]) -> None:
    rows = [(m, None, None) for m in sorted(done)] + [
        (None, k, int(v)) for k, v in sorted(versions.items())
    ]
    frame = wh.spark.createDataFrame(rows, "month date, table_name string, version bigint")
    wh.write(LOAD_LOG, frame.coalesce(1))
