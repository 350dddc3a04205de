"""Declared schemas, write layouts, catalog databases and labels of the ten layer tables.

Every published table is held to one of these schemas before it is written
(see ``sources.sinks.conform_schema``), so readers of the warehouse can rely on
names, order and types.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Columns of an invoice line as the stores deliver them, in file order.
LINE_FIELDS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

PRICE_TYPE = T.DecimalType(12, 4)
REVENUE_TYPE = T.DecimalType(23, 4)
MONEY_TYPE = T.DecimalType(18, 2)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

_SCD = [
    T.StructField("is_current", T.BooleanType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("end_date", T.TimestampType()),
]

BRONZE = T.StructType(
    LINE_SCHEMA.fields
    + [
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("invoice_date_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
    ]
    + _SCD
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
    + _SCD
)

DIM_COUNTRY = T.StructType(
    [
        T.StructField("country_key", T.LongType()),
        T.StructField("country_name", T.StringType()),
    ]
    + _SCD
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
    ]
    + _SCD
)

FACT_TRANSACTION = T.StructType(
    [
        T.StructField("transaction_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("country_key", T.LongType()),
        T.StructField("date_key", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("revenue", REVENUE_TYPE),
        T.StructField("invoice_date_date", T.DateType()),
    ]
)

REVENUE_MONTHLY = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("total_revenue", MONEY_TYPE),
    ]
)

PRODUCT_REVENUE_PERFORMANCE = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("total_revenue", MONEY_TYPE),
    ]
)

REVENUE_COUNTRY = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("total_revenue", MONEY_TYPE),
    ]
)

RFM_ANALYSIS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", MONEY_TYPE),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("segment", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """How a layer table's files are laid out, and the catalog name and labels it is published under."""

    name: str
    layer: str
    schema: T.StructType
    database: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    labels: dict[str, str] = field(default_factory=dict)
    # Row count bounded by construction (countries, calendar dates, months, a top ten): written
    # as one sorted file instead of range-partitioned.
    bounded: bool = False


# Catalog databases the three layers are published to.
BRONZE_DATABASE = "staging_bronze"
WAREHOUSE_DATABASE = "analytics_datawarehouse"
MART_DATABASE = "analytics_datamart"

# The ten layer tables with their clustering and their labels (layer, table_type and one
# descriptive key each), as the project's configuration declares them.
TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "bronze", "bronze", BRONZE, BRONZE_DATABASE,
            partition_by=("invoice_date_date",),
            labels={"layer": "bronze", "table_type": "raw", "source": "csv"},
        ),
        TableSpec(
            "dim_customer", "silver", DIM_CUSTOMER, WAREHOUSE_DATABASE,
            cluster_by=("country_name",),
            labels={"layer": "silver", "table_type": "dimension", "entity": "customer"},
        ),
        TableSpec(
            "dim_country", "silver", DIM_COUNTRY, WAREHOUSE_DATABASE,
            cluster_by=("country_name",),
            labels={"layer": "silver", "table_type": "dimension", "entity": "country"},
        ),
        TableSpec(
            "dim_date", "silver", DIM_DATE, WAREHOUSE_DATABASE,
            cluster_by=("year", "month"),
            bounded=True,
            labels={"layer": "silver", "table_type": "dimension", "entity": "date"},
        ),
        TableSpec(
            "dim_product", "silver", DIM_PRODUCT, WAREHOUSE_DATABASE,
            cluster_by=("stock_code",),
            labels={"layer": "silver", "table_type": "dimension", "entity": "product"},
        ),
        TableSpec(
            "fact_transaction", "silver", FACT_TRANSACTION, WAREHOUSE_DATABASE,
            partition_by=("invoice_date_date",),
            cluster_by=("customer_key", "product_key", "country_key"),
            labels={"layer": "silver", "table_type": "fact", "entity": "transaction"},
        ),
        TableSpec(
            "revenue_monthly", "gold", REVENUE_MONTHLY, MART_DATABASE,
            cluster_by=("year", "month"),
            bounded=True,
            labels={"layer": "gold", "table_type": "aggregate", "metric": "revenue",
                    "grain": "monthly"},
        ),
        TableSpec(
            "product_revenue_performance", "gold", PRODUCT_REVENUE_PERFORMANCE, MART_DATABASE,
            cluster_by=("stock_code",),
            bounded=True,
            labels={"layer": "gold", "table_type": "aggregate", "metric": "revenue",
                    "grain": "product"},
        ),
        TableSpec(
            "revenue_country", "gold", REVENUE_COUNTRY, MART_DATABASE,
            cluster_by=("country_name",),
            labels={"layer": "gold", "table_type": "aggregate", "metric": "revenue",
                    "grain": "country"},
        ),
        TableSpec(
            "rfm_analysis", "gold", RFM_ANALYSIS, MART_DATABASE,
            cluster_by=("recency", "frequency"),
            labels={"layer": "gold", "table_type": "analytics", "analysis_type": "rfm"},
        ),
    ]
}


def configured_tables(databases: dict[str, str] | None = None, names: dict[str, str] | None = None,
                      labels: dict[str, dict[str, str]] | None = None) -> dict[str, TableSpec]:
    """The ten layer tables with a caller's own catalog names and labels.

    ``databases`` maps a layer (bronze, silver, gold) to its database; ``names`` and ``labels`` map
    a table of ``TABLES`` to its published name and to all of its labels. What is left out keeps
    its default; an unknown layer or table is an error.
    """
    databases, names, labels = databases or {}, names or {}, labels or {}
    unknown = (set(databases) - {s.layer for s in TABLES.values()}) | ((set(names) | set(labels)) - set(TABLES))
    if unknown:
        raise ValueError(f"unknown layers or tables: {sorted(unknown)}")
    return {
        key: replace(spec, name=names.get(key, spec.name), labels=labels.get(key, spec.labels),
                     database=databases.get(spec.layer, spec.database))
        for key, spec in TABLES.items()
    }


DIMENSIONS = ("dim_customer", "dim_product", "dim_country", "dim_date")
MARTS = ("revenue_monthly", "product_revenue_performance", "revenue_country", "rfm_analysis")
