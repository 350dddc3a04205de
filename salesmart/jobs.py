"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

The input folder holds one Parquet table per name (``retail_lines.parquet``, ``retail_csv.parquet``,
``deliveries.parquet``, ``customer_versions.parquet``, ``product_versions.parquet``,
``segment_rules.parquet``). Jobs that write tables put them in a fresh warehouse under the shared
folder named by ``spark.checkpoint.dir``, and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas

from salesmart.plans import dimensions as dims_plan
from salesmart.plans import facts as facts_plan
from salesmart.plans import marts as marts_plan
from salesmart.plans import rfm as rfm_plan
from salesmart.session import scratch

# Load time stamped on rows by jobs that are not given one.
DEFAULT_LOAD_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the folder, read as Parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


ALL_DIMENSIONS = ("dim_customer", "dim_product", "dim_country", "dim_date")
_BUILDERS = {
    "dim_customer": dims_plan.dim_customer,
    "dim_product": dims_plan.dim_product,
    "dim_country": dims_plan.dim_country,
    "dim_date": dims_plan.dim_date,
}


def build_dimensions(lines: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS,
                     names: tuple[str, ...] = ALL_DIMENSIONS) -> dict[str, DataFrame]:
    """First load of the named dimensions from the same lines."""
    return {name: _BUILDERS[name](lines, load_ts) for name in names}


def star_schema(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS,
                names: tuple[str, ...] = ALL_DIMENSIONS):
    """Dimensions and fact rows (without row keys) built from the lines of ``data_dir``.

    ``names`` limits the dimensions to those a job reads; the fact rows are the same rows with
    only those keys attached.
    """
    lines = read_input(spark, data_dir, "retail_lines")
    dims = build_dimensions(lines, load_ts, names)
    return dims, facts_plan.fact_rows(lines, dims)


# -- dimensions and fact ----------------------------------------------------------------------

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims_plan.dim_customer(read_input(spark, data_dir, "retail_lines"), DEFAULT_LOAD_TS)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims_plan.dim_product(read_input(spark, data_dir, "retail_lines"), DEFAULT_LOAD_TS)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims_plan.dim_country(read_input(spark, data_dir, "retail_lines"), DEFAULT_LOAD_TS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims_plan.dim_date(read_input(spark, data_dir, "retail_lines"), DEFAULT_LOAD_TS)


def _stored(spark: SparkSession, name: str, df: DataFrame, **layout) -> DataFrame:
    """Replace the layer table ``name`` in a fresh warehouse and return its stored rows."""
    spec = schemas.TABLES[name]
    wh = _warehouse(spark, name)
    version = wh.write(name, df, spec.partition_by, spec.cluster_by, single_file=spec.bounded, **layout)
    return wh.read(name, version, schema=df.schema)


def fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact, write it partitioned by invoice day and return the stored rows."""
    with scratch(spark):
        _, facts = star_schema(spark, data_dir)
        return _stored(spark, "fact_transaction", facts_plan.with_transaction_key(facts))


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    dims, facts = star_schema(spark, data_dir)
    fact = facts_plan.with_transaction_key(facts)
    return facts_plan.join_star(fact, dims["dim_date"], dims["dim_customer"])


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_plan.lookup_keys(
        read_input(spark, data_dir, "retail_lines"),
        read_input(spark, data_dir, "customer_versions"),
        read_input(spark, data_dir, "product_versions"),
    )


# -- marts ------------------------------------------------------------------------------------

# RFM reads dates (recency) and customers (the id behind each key).
RFM_DIMENSIONS = ("dim_customer", "dim_date")

def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    dims, facts = star_schema(spark, data_dir, names=("dim_date",))
    mart = _stored(spark, "revenue_monthly", marts_plan.revenue_monthly(facts, dims["dim_date"]))
    return mart.orderBy(F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last())


def product_revenue_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts_plan.top_products(read_input(spark, data_dir, "retail_lines"))


def revenue_country(spark: SparkSession, data_dir: str) -> DataFrame:
    dims, facts = star_schema(spark, data_dir, names=("dim_country",))
    return marts_plan.revenue_country(facts, dims["dim_country"])


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    dims, facts = star_schema(spark, data_dir, names=("dim_date",))
    return marts_plan.snapshot_date(facts, dims["dim_date"])


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    dims, facts = star_schema(spark, data_dir, names=RFM_DIMENSIONS)
    return rfm_plan.rfm_metrics(facts, dims["dim_date"], dims["dim_customer"])


def rfm_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    with scratch(spark):
        dims, facts = star_schema(spark, data_dir, names=RFM_DIMENSIONS)
        return _stored(spark, "rfm_analysis", rfm_plan.rfm_analysis(
            facts, dims["dim_date"], dims["dim_customer"], "recent_high"))


def rfm_analysis_recent_low(spark: SparkSession, data_dir: str) -> DataFrame:
    dims, facts = star_schema(spark, data_dir, names=RFM_DIMENSIONS)
    return rfm_plan.rfm_analysis(facts, dims["dim_date"], dims["dim_customer"], "recent_low")


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    dims, facts = star_schema(spark, data_dir, names=RFM_DIMENSIONS)
    return rfm_plan.segment_summary(
        rfm_plan.rfm_segmented(facts, dims["dim_date"], dims["dim_customer"])
    )


# -- sources, sinks and stages ----------------------------------------------------------------

def _warehouse(spark: SparkSession, purpose: str, on_write=None):
    from salesmart.session import new_work_path
    from salesmart.sources.warehouse import Warehouse

    return Warehouse(spark, new_work_path(spark, purpose), on_write=on_write)


def _catalog(wh):
    from salesmart.plans.pipeline import Catalog

    return Catalog(wh.spark, database_root=f"{wh.root}/catalog")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.sources.csv import scan_lines

    return scan_lines(read_input(spark, data_dir, "retail_csv"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table and the accepted lines as bronze; return the quarantine."""
    from salesmart.plans.quarantine import load_with_quarantine

    return load_with_quarantine(_warehouse(spark, "csv_quarantine"), read_input(spark, data_dir, "retail_csv"),
                                DEFAULT_LOAD_TS)


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quarantined lines whose numbers or dates are only written in another way; return them."""
    from salesmart.plans import quarantine

    wh = _warehouse(spark, "repair_quarantine")
    quarantine.load_with_quarantine(wh, read_input(spark, data_dir, "retail_csv"), DEFAULT_LOAD_TS)
    return quarantine.repair_quarantine(wh, DEFAULT_LOAD_TS)


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a table of all lines partitioned by invoice day and read it back."""
    from salesmart.functions.calendar import invoice_day

    lines = read_input(spark, data_dir, "retail_lines")
    table = lines.withColumn("invoice_date_date", invoice_day("invoice_date"))
    wh = _warehouse(spark, "write_partitioned")
    version = wh.write("lines_by_day", table, partition_by=("invoice_date_date",),
                       spread_by=("invoice",))
    return wh.read("lines_by_day", version, schema=table.schema)


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact partitioned by day and clustered by its keys; read it back."""
    return fact_transaction(spark, data_dir)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.sources.sinks import conform_schema as conform

    return conform(rfm_analysis(spark, data_dir), schemas.RFM_ANALYSIS)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, stamp, store and publish every CSV delivery; return the stored bronze."""
    from salesmart.plans import pipeline

    wh = _warehouse(spark, "bronze_load")
    result = pipeline.bronze_load(wh, read_input(spark, data_dir, "retail_csv"), DEFAULT_LOAD_TS,
                                  _catalog(wh))
    return wh.read("bronze", result.versions["bronze"], schema=schemas.BRONZE)


def _lines_as_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans.pipeline import bronze_rows

    return bronze_rows(read_input(spark, data_dir, "retail_lines"), DEFAULT_LOAD_TS, "parquet")


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First silver load from the lines as bronze; row counts of the five written tables."""
    from salesmart.plans import pipeline

    wh = _warehouse(spark, "silver_load")
    result = pipeline.silver_load(wh, _lines_as_bronze(spark, data_dir), DEFAULT_LOAD_TS,
                                  catalog=_catalog(wh))
    return result.as_frame(spark)


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver from the lines, then the four marts; row counts of the marts."""
    from salesmart.plans import pipeline

    wh = _warehouse(spark, "gold_load")
    silver = pipeline.silver_load(wh, _lines_as_bronze(spark, data_dir), DEFAULT_LOAD_TS)
    result = pipeline.gold_load(wh, _catalog(wh), silver.versions)
    return result.as_frame(spark)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV deliveries to all ten tables in one warehouse; row counts per table."""
    from salesmart.plans import pipeline

    wh = _warehouse(spark, "full_load")
    result = pipeline.full_load(wh, read_input(spark, data_dir, "retail_csv"), DEFAULT_LOAD_TS,
                                _catalog(wh))
    return result.as_frame(spark)


def configured_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load published under another country's names and labels, as read from the catalog."""
    from salesmart.plans import pipeline
    from salesmart.sources.sinks import table_labels

    wh = _warehouse(spark, "configured_load")
    tables = schemas.configured_tables(
        databases={"bronze": "raw_zone", "silver": "core", "gold": "marts"},
        names={name: f"uk_{name}" for name in schemas.TABLES},
        labels={name: {"layer": spec.layer, "team": "sales"} for name, spec in schemas.TABLES.items()},
    )
    catalog = pipeline.Catalog(spark, database_root=f"{wh.root}/catalog", tables=tables)
    result = pipeline.full_load(wh, read_input(spark, data_dir, "retail_csv"), DEFAULT_LOAD_TS, catalog)
    rows = []
    for name, spec in tables.items():
        labels = table_labels(spark, spec.database, spec.name)
        rows.append((spec.database, spec.name, labels["layer"], labels["team"], result.counts[name]))
    return spark.createDataFrame(
        rows, "database_name string, table_name string, layer string, team string, row_count bigint")


# Load times of the jobs that load the same warehouse again.
RELOAD_TS = (dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored customer dimension, reload it with the merged one, and read it back."""
    from salesmart.operators.scd2 import scd2_merge

    wh = _warehouse(spark, "publish_table")
    catalog = _catalog(wh)
    spec = catalog.tables["dim_customer"]

    def publish(rows: DataFrame) -> None:
        version = wh.write("dim_customer", rows, cluster_by=spec.cluster_by, spread_by=("customer_id",))
        catalog.publish("dim_customer", wh.version_path("dim_customer", version))

    stored = read_input(spark, data_dir, "customer_versions").select(*spec.schema.fieldNames())
    publish(stored)
    staged = dims_plan.stage_customers(read_input(spark, data_dir, "retail_lines"))
    publish(scd2_merge(stored, staged, dims_plan.CUSTOMER, RELOAD_TS[0], "always"))
    return spark.table(f"{spec.database}.{spec.name}")


def warehouse_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one warehouse twice, delete what the second load replaced, and count what is left."""
    from salesmart.plans import pipeline

    wh = _warehouse(spark, "warehouse_cleanup")
    for load_ts in RELOAD_TS:
        pipeline.full_load(wh, read_input(spark, data_dir, "retail_csv"), load_ts, _catalog(wh))
    pipeline.remove_replaced_versions(wh)
    counts = [wh.read(name, schema=spec.schema).agg(F.lit(name).alias("table_name"),
                                                    F.count(F.lit(1)).alias("row_count"))
              for name, spec in schemas.TABLES.items()]
    return reduce(DataFrame.unionByName, counts)


#: Customers that the erasure job removes.
ERASED_CUSTOMERS = (10000,)


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and publish a warehouse, remove ``ERASED_CUSTOMERS`` from all of it, and return the segments left."""
    from salesmart.plans import erasure, pipeline

    wh = _warehouse(spark, "erase_customers")
    catalog = _catalog(wh)
    result = pipeline.LoadResult()
    bronze = pipeline.store_table(wh, "bronze", _lines_as_bronze(spark, data_dir), result, catalog)
    silver = pipeline.silver_load(wh, bronze, DEFAULT_LOAD_TS, catalog=catalog)
    pipeline.gold_load(wh, catalog, silver.versions)
    erasure.erase_customers(wh, ERASED_CUSTOMERS, catalog)
    return wh.read("rfm_analysis", schema=schemas.TABLES["rfm_analysis"].schema)


#: Day from which the return of customers is estimated.
RETURN_CUTOFF = dt.date(2024, 7, 1)


def return_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer is to buy in the half year after ``RETURN_CUTOFF``, and whether they did."""
    from salesmart.plans import returning

    return returning.return_probability(_lines(spark, data_dir), RETURN_CUTOFF)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought and that similar customers buy."""
    from salesmart.plans import recommendations

    return recommendations.recommend_products(_lines(spark, data_dir), 10)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products classed A, B or C by their part in all revenue."""
    from salesmart.plans import analytics

    return analytics.product_abc_classes(_lines(spark, data_dir))


def repair_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored customer and product dimensions with one current version per member; return every
    version and whether it had to change."""
    from salesmart.operators.scd2 import repair_versions

    wh = _warehouse(spark, "repair_dimensions")
    out = []
    for name, spec in (("customer_versions", dims_plan.CUSTOMER), ("product_versions", dims_plan.PRODUCT)):
        fixed = repair_versions(read_input(spark, data_dir, name), spec.key, spec.natural_key)
        marked = wh.read(f"{name}_repaired", wh.write(f"{name}_repaired", fixed))
        wh.write(name, marked.drop("repaired"))
        out.append(marked.select(
            F.lit(name).alias("table_name"), F.col(spec.key).alias("surrogate_key"),
            F.col(spec.natural_key).cast("string").alias("natural_key"), "is_current", "start_date", "end_date", "repaired"))
    return reduce(DataFrame.unionByName, out)


def replace_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze without the lines that re-sent files replace; return the effect on revenue."""
    from salesmart.plans import quality
    from salesmart.plans.pipeline import bronze_rows

    marked = quality.mark_withdrawn(_lines(spark, data_dir), read_input(spark, data_dir, "deliveries"))
    _stored(spark, "bronze", bronze_rows(marked.where("NOT withdrawn"), DEFAULT_LOAD_TS, "parquet"),
            spread_by=("invoice",))
    return quality.resent_file_effect(marked)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load, then each of the ten catalog tables reloaded with the rows of its layer table."""
    from salesmart.plans import pipeline

    wh = _warehouse(spark, "publish_tables")
    result = pipeline.full_load(wh, read_input(spark, data_dir, "retail_csv"), DEFAULT_LOAD_TS)
    catalog = _catalog(wh)
    rows = [catalog.publish(name, wh.version_path(name, result.versions[name]),
                            result.counts[name])
            for name in pipeline.ALL_TABLES]
    return spark.createDataFrame(rows, "database_name string, table_name string, row_count bigint")


def monthly_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import pipeline

    wh = _warehouse(spark, "monthly_incremental_load")
    return pipeline.monthly_incremental_load(
        wh, read_input(spark, data_dir, "retail_lines"), read_input(spark, data_dir, "deliveries")
    )


def incremental_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries month by month and return the customer segments over all sales."""
    from salesmart.plans.cumulative import apply_deliveries

    wh = _warehouse(spark, "incremental_marts")
    return apply_deliveries(wh, read_input(spark, data_dir, "retail_lines"), read_input(spark, data_dir, "deliveries"))


class StopRequested(RuntimeError):
    """Raised by a restart drill to stop a load at a chosen write."""


# Write events (each table write has a start and a done event) at which the restart drill stops
# the monthly load: inside the first month's writes, after a write, and inside a later month.
STOP_AT_EVENTS = (3, 30, 101)


def restart_after_stop(spark: SparkSession, data_dir: str,
                       stop_at: tuple[int, ...] = STOP_AT_EVENTS) -> DataFrame:
    """Run the monthly load, stopping it at the given write events and starting it again with the
    same arguments until it completes; return the final customer dimension."""
    from salesmart.plans import pipeline

    events = {"n": 0}

    def stop(event: str, table: str) -> None:
        events["n"] += 1
        if events["n"] in stop_at:
            raise StopRequested(f"stopped at {event} of {table}")

    wh = _warehouse(spark, "restart_after_stop", on_write=stop)
    lines = read_input(spark, data_dir, "retail_lines")
    deliveries = read_input(spark, data_dir, "deliveries")
    while True:
        try:
            return pipeline.monthly_incremental_load(wh, lines, deliveries)
        except StopRequested:
            continue


# -- slowly changing dimensions ---------------------------------------------------------------

def scd_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.operators.scd2 import expire_current

    lines = read_input(spark, data_dir, "retail_lines")
    return expire_current(
        read_input(spark, data_dir, "customer_versions"),
        lines.where(F.col("customer_id").isNotNull()).select("customer_id"),
        "customer_id", DEFAULT_LOAD_TS,
    )


def _scd2(spark, data_dir, target_name, spec, mode):
    from salesmart.operators.scd2 import scd2_merge

    lines = read_input(spark, data_dir, "retail_lines")
    staged = dims_plan.STAGERS[spec.name](lines)
    return scd2_merge(read_input(spark, data_dir, target_name), staged, spec, DEFAULT_LOAD_TS, mode)


def scd2_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    with scratch(spark):
        merged = _scd2(spark, data_dir, "customer_versions", dims_plan.CUSTOMER, "always")
        return _stored(spark, "dim_customer", merged, spread_by=("customer_id",))


def scd2_upsert_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scd2(spark, data_dir, "customer_versions", dims_plan.CUSTOMER, "on_change")


def scd2_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scd2(spark, data_dir, "product_versions", dims_plan.PRODUCT, "always")


def next_key(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.operators.scd2 import next_key_frame

    return next_key_frame(read_input(spark, data_dir, "customer_versions"), "customer_key",
                          "customer_versions").unionByName(
        next_key_frame(read_input(spark, data_dir, "product_versions"), "product_key",
                       "product_versions"))


# Instant at which ``dim_customer_as_of`` reads the stored customer history by default.
DEFAULT_AS_OF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def dim_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.operators.scd2 import as_of

    return as_of(read_input(spark, data_dir, "customer_versions"), DEFAULT_AS_OF).select(
        "customer_key", "customer_id", "country_name", "start_date", "end_date"
    )


# Reference SQL (DuckDB) of the jobs above that only re-read what they wrote.
WRITE_PARTITIONED_SQL = """
SELECT *, CAST(invoice_date AS DATE) AS invoice_date_date FROM retail_lines
"""


# -- analytics --------------------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "retail_lines")


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.revenue_daily(_lines(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.invoice_totals(_lines(spark, data_dir))


def net_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.net_revenue_monthly(_lines(spark, data_dir))


def cancellation_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.cancellation_rate_by_product(_lines(spark, data_dir))


def anonymous_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.anonymous_sales_share(_lines(spark, data_dir))


def revenue_country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.revenue_country_month_rollup(_lines(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.top_products_per_country(_lines(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.top_customers(_lines(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.month_over_month_growth(revenue_monthly(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.customer_cohort_retention(_lines(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.customer_lifetime_value(_lines(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import returns
    return returns.match_cancellations(_lines(spark, data_dir))


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.late_lines_report(_lines(spark, data_dir),
                                       read_input(spark, data_dir, "deliveries"))


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics
    return analytics.late_data_restatement(_lines(spark, data_dir),
                                           read_input(spark, data_dir, "deliveries"))


def line_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import quality
    return quality.line_quality_profile(_lines(spark, data_dir))


def standard_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import quality
    return quality.standard_country_names(_lines(spark, data_dir))


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import quality
    return quality.dedupe_lines(_lines(spark, data_dir))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import quality
    return quality.delivery_reconciliation(read_input(spark, data_dir, "deliveries"),
                                           _lines(spark, data_dir),
                                           read_input(spark, data_dir, "retail_csv"))


def resent_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import quality
    return quality.resent_file_lines(read_input(spark, data_dir, "deliveries"),
                                     _lines(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import history
    return history.repeat_purchase_gaps(_lines(spark, data_dir))


def customer_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import history
    return history.customer_country_changes(_lines(spark, data_dir))


def fact_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import history
    return history.fact_history_keys(_lines(spark, data_dir),
                                     read_input(spark, data_dir, "customer_versions"))


# -- segments, baskets, approximations --------------------------------------------------------

def rfm_segment_from_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.functions.segments import segment_from_rule_table

    dims, facts = star_schema(spark, data_dir, names=RFM_DIMENSIONS)
    scores = rfm_plan.rfm_scores(rfm_plan.rfm_metrics(facts, dims["dim_date"], dims["dim_customer"]))
    return segment_from_rule_table(
        scores.select("customer_id", "r_score", "f_score", "m_score"),
        read_input(spark, data_dir, "segment_rules"),
    ).select("customer_id", "r_score", "f_score", "m_score", "segment")


# Snapshot boundary of ``rfm_segment_migration``: segments before it against segments overall.
MIGRATION_CUTOFF = dt.datetime(2024, 1, 1)


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (segment on lines before the cut-off, segment on all lines)."""
    lines = read_input(spark, data_dir, "retail_lines")

    def segments(subset: DataFrame) -> DataFrame:
        dims = build_dimensions(subset, names=RFM_DIMENSIONS)
        facts = facts_plan.fact_rows(subset, dims)
        return rfm_plan.rfm_segmented(facts, dims["dim_date"], dims["dim_customer"]).select(
            "customer_id", "segment")

    before = segments(lines.where(F.col("invoice_date") < F.lit(MIGRATION_CUTOFF)))
    after = segments(lines)
    joined = after.alias("a").join(
        before.alias("b"), F.col("a.customer_id").eqNullSafe(F.col("b.customer_id")), "left")
    return joined.groupBy(
        F.coalesce(F.col("b.segment"), F.lit("New")).alias("from_segment"),
        F.col("a.segment").alias("to_segment"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import baskets
    return baskets.product_pairs(_lines(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import baskets
    return baskets.frequent_itemsets(_lines(spark, data_dir), 0.01)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import baskets
    # Rules use the sets three times, so the sets are mined once and stored.
    wh = _warehouse(spark, "association_rules")
    wh.write("itemsets", baskets.frequent_itemsets(_lines(spark, data_dir), 0.01))
    return baskets.association_rules(wh.read("itemsets"), 0.1)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import baskets
    return baskets.basket_size_distribution(_lines(spark, data_dir))


def product_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import history
    return history.product_description_history(
        _lines(spark, data_dir), read_input(spark, data_dir, "product_versions"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import quality
    return quality.quarantine_summary(
        read_input(spark, data_dir, "retail_csv"), read_input(spark, data_dir, "deliveries"))


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import approximate
    return approximate.approx_distinct_customers_monthly(_lines(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import approximate
    return approximate.approx_rfm_scores(rfm_metrics(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import approximate
    return approximate.approx_top_products(_lines(spark, data_dir))


def approx_invoice_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import approximate
    return approximate.approx_invoice_value_percentiles(_lines(spark, data_dir))


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import clusters
    return clusters.rfm_kmeans_segments(rfm_metrics(spark, data_dir))
