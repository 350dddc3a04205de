"""Staging and first-load builders of the four dimensions.

Dimensions are built from all lines, cancellations included. Each staged member is one row per
natural key; ``build_dimension`` numbers the members in ascending natural-key order and stamps
them with validity columns. Later loads go through ``operators.scd2.scd2_merge`` instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import calendar_parts, invoice_day
from salesmart.operators.latest import latest_attribute
from salesmart.operators.numbering import number_rows, small_row_number


@dataclass(frozen=True)
class DimensionSpec:
    """How a dimension is keyed: surrogate key column, natural key and versioned attributes.

    ``bounded`` marks dimensions whose member count cannot grow with the data volume (dates of a
    fixed span), which may be numbered in one task and always broadcast.
    """

    name: str
    key: str
    natural_key: str
    attributes: tuple[str, ...]
    bounded: bool = False

    @property
    def columns(self) -> list[str]:
        return [self.key, self.natural_key, *self.attributes]


CUSTOMER = DimensionSpec("dim_customer", "customer_key", "customer_id", ("country_name",))
PRODUCT = DimensionSpec("dim_product", "product_key", "stock_code", ("description",))
COUNTRY = DimensionSpec("dim_country", "country_key", "country_name", ())
DATE = DimensionSpec(
    "dim_date", "date_key", "date",
    ("year", "month", "day", "day_of_week", "week_of_year", "quarter"),
    bounded=True,
)
SPECS = {s.name: s for s in (CUSTOMER, PRODUCT, COUNTRY, DATE)}

UNKNOWN_DESCRIPTION = "Unknown"


def stage_customers(lines: DataFrame, each: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL customer_id with the country of its latest line, for ``each`` delivery if named.

    Latest is by invoice_date descending with NULL times last, then country ascending with NULL
    last; the country is kept as written and may be NULL.
    """
    return latest_attribute(
        lines.where(F.col("customer_id").isNotNull()).select(*each, "customer_id", "invoice_date", "country"),
        [*each, "customer_id"], "invoice_date", "country", out="country_name",
    )


def stage_products(lines: DataFrame) -> DataFrame:
    """One row per non-NULL stock_code, as written, with its latest description or ``Unknown``."""
    return latest_attribute(
        lines.where(F.col("stock_code").isNotNull()).select(
            "stock_code",
            "invoice_date",
            F.coalesce(F.col("description"), F.lit(UNKNOWN_DESCRIPTION)).alias("description"),
        ),
        "stock_code", "invoice_date", "description",
    )


def stage_countries(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL country spellings, exactly as written."""
    return (
        lines.where(F.col("country").isNotNull())
        .select(F.col("country").alias("country_name"))
        .distinct()
    )


def stage_dates(lines: DataFrame) -> DataFrame:
    """Distinct calendar dates of non-NULL invoice times, with their calendar parts."""
    dates = (
        lines.where(F.col("invoice_date").isNotNull())
        .select(invoice_day("invoice_date").alias("date"))
        .distinct()
    )
    return dates.select("date", *[c.alias(n) for n, c in calendar_parts("date").items()])


STAGERS = {
    "dim_customer": stage_customers,
    "dim_product": stage_products,
    "dim_country": stage_countries,
    "dim_date": stage_dates,
}


def scd_columns(load_ts: dt.datetime | Column) -> dict[str, Column]:
    """Validity columns of a new current version that starts at ``load_ts``."""
    start = load_ts if isinstance(load_ts, Column) else F.lit(load_ts)
    return {
        "is_current": F.lit(True),
        "start_date": start.cast("timestamp"),
        "end_date": F.lit(None).cast("timestamp"),
    }


def number_members(staged: DataFrame, spec: DimensionSpec, start: int = 1) -> DataFrame:
    """Surrogate keys start, start+1, ... in ascending natural-key order, without gaps."""
    order = [F.col(spec.natural_key).asc_nulls_first()]
    if spec.bounded:
        return small_row_number(staged, order, spec.key, start)
    return number_rows(staged, order, spec.key, start)


def build_dimension(
    staged: DataFrame, spec: DimensionSpec, load_ts: dt.datetime, start_key: int = 1
) -> DataFrame:
    """A first load: every staged member current from ``load_ts``, keys from ``start_key``."""
    numbered = number_members(staged, spec, start_key)
    return numbered.select(*spec.columns).withColumns(scd_columns(load_ts))


def dim_customer(lines: DataFrame, load_ts: dt.datetime) -> DataFrame:
    return build_dimension(stage_customers(lines), CUSTOMER, load_ts)


def dim_product(lines: DataFrame, load_ts: dt.datetime) -> DataFrame:
    return build_dimension(stage_products(lines), PRODUCT, load_ts)


def dim_country(lines: DataFrame, load_ts: dt.datetime) -> DataFrame:
    return build_dimension(stage_countries(lines), COUNTRY, load_ts)


def dim_date(lines: DataFrame, load_ts: dt.datetime) -> DataFrame:
    return build_dimension(stage_dates(lines), DATE, load_ts)


def current_rows(dim: DataFrame) -> DataFrame:
    """The current version of each member."""
    return dim.where(F.col("is_current"))


# Reference SQL (DuckDB) for the first load of each dimension from ``retail_lines``, with the
# default load time. Tests run it over the same tables and compare it with the jobs.
LOAD_TS_SQL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

DIM_CUSTOMER_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
       country AS country_name, true AS is_current, {LOAD_TS_SQL} AS start_date,
       CAST(NULL AS TIMESTAMPTZ) AS end_date
FROM (
  SELECT customer_id, country,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY invoice_date DESC NULLS LAST, country ASC NULLS LAST) AS rn
  FROM retail_lines WHERE customer_id IS NOT NULL
) WHERE rn = 1
"""

DIM_PRODUCT_SQL = f"""
SELECT row_number() OVER (ORDER BY stock_code) AS product_key, stock_code, description,
       true AS is_current, {LOAD_TS_SQL} AS start_date, CAST(NULL AS TIMESTAMPTZ) AS end_date
FROM (
  SELECT stock_code, coalesce(description, 'Unknown') AS description,
         row_number() OVER (PARTITION BY stock_code
                            ORDER BY invoice_date DESC NULLS LAST,
                                     coalesce(description, 'Unknown') ASC) AS rn
  FROM retail_lines WHERE stock_code IS NOT NULL
) WHERE rn = 1
"""

DIM_COUNTRY_SQL = f"""
SELECT row_number() OVER (ORDER BY country) AS country_key, country AS country_name,
       true AS is_current, {LOAD_TS_SQL} AS start_date, CAST(NULL AS TIMESTAMPTZ) AS end_date
FROM (SELECT DISTINCT country FROM retail_lines WHERE country IS NOT NULL)
"""

DIM_DATE_SQL = f"""
SELECT row_number() OVER (ORDER BY d) AS date_key, d AS date,
       CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
       CAST(dayofweek(d) + 1 AS INT) AS day_of_week, CAST(weekofyear(d) AS INT) AS week_of_year,
       CAST(quarter(d) AS INT) AS quarter,
       true AS is_current, {LOAD_TS_SQL} AS start_date, CAST(NULL AS TIMESTAMPTZ) AS end_date
FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS d FROM retail_lines
      WHERE invoice_date IS NOT NULL)
"""
