"""Data-quality views of the deliveries: per-batch profiles, repeated lines, row-count
reconciliation against the manifest, and re-sent files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import is_cancellation, is_sale, line_revenue, round_money
from salesmart.operators.broadcast import join_dimension
from salesmart.schemas import LINE_FIELDS

NULL_COUNTS = {
    "null_invoice": "invoice",
    "null_stock_code": "stock_code",
    "null_description": "description",
    "null_quantity": "quantity",
    "null_invoice_date": "invoice_date",
    "null_price": "price",
    "null_customer": "customer_id",
    "null_country": "country",
}


def line_quality_profile(lines: DataFrame) -> DataFrame:
    """Per delivery: lines, NULLs per field, cancellations, negative quantities, zero prices and
    repeated lines (rows minus distinct rows over the eight line fields).

    Lines are first collapsed to distinct (batch, line) rows with a copy count, so every measure
    is a weighted sum of that smaller table and the distinct count needs no second pass. Most lines
    differ, so they are dealt out before they are grouped: a task then holds its part of the lines,
    not all the lines of the files that it reads.
    """
    distinct_rows = lines.repartition("batch_id", *LINE_FIELDS).groupBy("batch_id", *LINE_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    profile = distinct_rows.groupBy("batch_id").agg(
        F.sum(n).cast("long").alias("lines"),
        *[weighted(F.col(c).isNull()).alias(name) for name, c in NULL_COUNTS.items()],
        weighted(F.coalesce(is_cancellation("invoice"), F.lit(False))).alias("cancelled"),
        weighted(F.col("quantity") < 0).alias("negative_quantity"),
        weighted(F.col("price") == 0).alias("zero_price"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return profile.withColumn("repeated", (F.col("lines") - F.col("_distinct")).cast("long")).drop(
        "_distinct")


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line (eight fields, NULL equal to NULL) with its first arrival.

    The first arrival is the earliest ``received_at``, ties by smallest ``batch_id``; ``copies``
    counts the group. A single aggregation, combined map-side, so repeated copies of one line are
    merged before they are shuffled.
    """
    grouped = lines.groupBy(*LINE_FIELDS).agg(
        F.min(F.struct("received_at", "batch_id")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select(
        *LINE_FIELDS, F.col("_first.batch_id").alias("batch_id"),
        F.col("_first.received_at").alias("received_at"), "copies",
    )


def delivery_reconciliation(deliveries: DataFrame, lines: DataFrame,
                            csv_lines: DataFrame) -> DataFrame:
    """Declared against received rows per delivered file, with a status and the difference.

    Parquet files count their lines; CSV files count every line after the header, blank and junk
    lines included. A file with no lines has 0.
    """
    parquet_counts = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_parquet"))
    csv_counts = csv_lines.where(F.col("line_no") > 1).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_csv"))
    joined = (
        deliveries.join(parquet_counts, "batch_id", "left").join(csv_counts, "batch_id", "left")
    )
    actual = F.coalesce(
        F.when(F.col("file_format") == "parquet", F.col("_parquet"))
        .when(F.col("file_format") == "csv", F.col("_csv")),
        F.lit(0),
    ).cast("long")
    status = (F.when(F.col("declared_rows").isNull(), "undeclared")
              .when(F.col("declared_rows") == F.col("actual_rows"), "match")
              .otherwise("mismatch"))
    return joined.select("batch_id", "file_name", "declared_rows", actual.alias("actual_rows")).select(
        "batch_id", "file_name", "declared_rows", "actual_rows",
        (F.col("actual_rows") - F.col("declared_rows")).alias("diff"), status.alias("status"),
    )


def resent_file_lines(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Parquet deliveries that repeat an earlier file name, with how many of their lines were
    already received in the first delivery of that name.

    The manifest is small (one row per file); per name it is ordered by delivery time. Lines of a
    re-sent file are matched to the distinct lines of its first delivery with a null-safe join.
    """
    w = Window.partitionBy("file_name").orderBy("delivered_at", "batch_id")
    ranked = deliveries.select(
        "batch_id", "file_name", "file_format",
        F.row_number().over(w).alias("_nth"),
        F.first("batch_id").over(w.rowsBetween(Window.unboundedPreceding,
                                               Window.unboundedFollowing)).alias("first_batch_id"),
    )
    resent = ranked.where((F.col("_nth") > 1) & (F.col("file_format") == "parquet")).select(
        "batch_id", "file_name", "first_batch_id")
    firsts = resent.select(F.col("first_batch_id").alias("batch_id")).distinct()

    resent_lines = join_dimension(lines, resent.select("batch_id", "first_batch_id"), "batch_id",
                                  how="inner")
    first_lines = join_dimension(lines, firsts, "batch_id", how="inner").select(
        F.col("batch_id").alias("first_batch_id"), *[F.col(c).alias(f"_s_{c}") for c in LINE_FIELDS]
    ).distinct().withColumn("_seen", F.lit(True))
    cond = F.col("rl.first_batch_id") == F.col("fl.first_batch_id")
    for c in LINE_FIELDS:
        cond = cond & F.col(f"rl.{c}").eqNullSafe(F.col(f"fl._s_{c}"))
    matched = resent_lines.alias("rl").join(first_lines.alias("fl"), cond, "left")
    counts = matched.groupBy(F.col("rl.batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col("fl._seen")).alias("already_seen"),
    )
    return resent.join(counts, "batch_id", "left").select(
        "batch_id", "file_name", "first_batch_id",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("already_seen"), F.lit(0)).cast("long").alias("already_seen"),
    )


# Reference SQL (DuckDB), written independently of the DataFrame code.
_LINE_COLS_SQL = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"

LINE_QUALITY_PROFILE_SQL = f"""
SELECT batch_id, count(*) AS lines,
  count(*) FILTER (WHERE invoice IS NULL) AS null_invoice,
  count(*) FILTER (WHERE stock_code IS NULL) AS null_stock_code,
  count(*) FILTER (WHERE description IS NULL) AS null_description,
  count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
  count(*) FILTER (WHERE invoice_date IS NULL) AS null_invoice_date,
  count(*) FILTER (WHERE price IS NULL) AS null_price,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
  count(*) FILTER (WHERE country IS NULL) AS null_country,
  count(*) FILTER (WHERE starts_with(invoice, 'C')) AS cancelled,
  count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
  count(*) FILTER (WHERE price = 0) AS zero_price,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_LINE_COLS_SQL} FROM retail_lines r
                                    WHERE r.batch_id = l.batch_id)) AS repeated
FROM retail_lines l GROUP BY batch_id
"""

DEDUPE_LINES_SQL = f"""
SELECT {_LINE_COLS_SQL}, batch_id, received_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY {_LINE_COLS_SQL} ORDER BY received_at, batch_id) AS rn,
         count(*) OVER (PARTITION BY {_LINE_COLS_SQL}) AS copies
  FROM retail_lines
) WHERE rn = 1
"""

DELIVERY_RECONCILIATION_SQL = """
SELECT batch_id, file_name, declared_rows, actual_rows, actual_rows - declared_rows AS diff,
       CASE WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN declared_rows = actual_rows THEN 'match' ELSE 'mismatch' END AS status
FROM (
  SELECT d.batch_id, d.file_name, d.declared_rows,
    CASE WHEN d.file_format = 'parquet'
         THEN (SELECT count(*) FROM retail_lines l WHERE l.batch_id = d.batch_id)
         WHEN d.file_format = 'csv'
         THEN (SELECT count(*) FROM retail_csv c WHERE c.batch_id = d.batch_id AND c.line_no > 1)
         ELSE 0 END AS actual_rows
  FROM deliveries d
)
"""

RESENT_FILE_LINES_SQL = f"""
WITH ranked AS (
  SELECT batch_id, file_name, file_format,
         row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, batch_id) AS nth,
         first_value(batch_id) OVER (PARTITION BY file_name ORDER BY delivered_at, batch_id)
           AS first_batch_id
  FROM deliveries
), resent AS (SELECT * FROM ranked WHERE nth > 1 AND file_format = 'parquet'),
firsts AS (SELECT DISTINCT batch_id, {_LINE_COLS_SQL} FROM retail_lines
           WHERE batch_id IN (SELECT first_batch_id FROM resent))
SELECT r.batch_id, r.file_name, r.first_batch_id,
  (SELECT count(*) FROM retail_lines l WHERE l.batch_id = r.batch_id) AS lines,
  (SELECT count(*) FROM retail_lines l WHERE l.batch_id = r.batch_id AND EXISTS (
     SELECT 1 FROM firsts f WHERE f.batch_id = r.first_batch_id
       AND f.invoice IS NOT DISTINCT FROM l.invoice AND f.stock_code IS NOT DISTINCT FROM l.stock_code
       AND f.description IS NOT DISTINCT FROM l.description
       AND f.quantity IS NOT DISTINCT FROM l.quantity
       AND f.invoice_date IS NOT DISTINCT FROM l.invoice_date
       AND f.price IS NOT DISTINCT FROM l.price
       AND f.customer_id IS NOT DISTINCT FROM l.customer_id
       AND f.country IS NOT DISTINCT FROM l.country)) AS already_seen
FROM resent r
"""


def quarantine_summary(raw_csv: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Quarantined lines per delivery and reason, with the delivery's file and its share of lines."""
    from salesmart.sources.csv import mark_lines

    counts = mark_lines(raw_csv).groupBy("batch_id", "reason").agg(F.count("*").alias("_n"))
    totals = counts.groupBy("batch_id").agg(F.sum("_n").alias("lines"))
    files = deliveries.select("batch_id", "file_name", "store_id", "delivered_at")
    return (counts.where("reason is not null").join(totals, "batch_id").join(files, "batch_id", "left")
            .select("batch_id", "reason", "file_name", "store_id", "delivered_at",
                    F.col("_n").alias("quarantined"), "lines", (F.col("_n") / F.col("lines")).alias("share")))


def mark_withdrawn(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines with ``withdrawn``: whether a later delivery of the same file name replaces theirs.

    Of equal delivery times the largest ``batch_id`` stands. A delivery that is not listed stands.
    """
    newest_first = Window.partitionBy("file_name").orderBy(
        F.col("delivered_at").desc(), F.col("batch_id").desc())
    replaced = deliveries.withColumn("_place", F.row_number().over(newest_first)).where("_place > 1")
    marked = join_dimension(lines, replaced.select("batch_id", F.lit(True).alias("withdrawn")), "batch_id")
    return marked.withColumn("withdrawn", F.coalesce("withdrawn", F.lit(False)))


def resent_file_effect(marked: DataFrame) -> DataFrame:
    """Monthly revenue with and without withdrawn lines, and how many lines were withdrawn."""
    rows = marked.where(is_sale("invoice")).withColumn("_rev", line_revenue("quantity", "price"))
    return rows.groupBy(
        F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(
        round_money(F.sum("_rev")).alias("total_revenue"),
        round_money(F.sum(F.when(~F.col("withdrawn"), F.col("_rev")))).alias("corrected_revenue"),
        F.count_if("withdrawn").alias("withdrawn_lines"),
    )


REPLACE_RESENT_FILES_SQL = """
WITH replaced AS (
  SELECT batch_id FROM deliveries
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, batch_id DESC) > 1
), sold AS (
  SELECT *, CAST(quantity AS DECIMAL(10,0)) * price AS revenue,
         batch_id IN (SELECT batch_id FROM replaced) AS withdrawn
  FROM retail_lines WHERE invoice NOT LIKE 'C%'
)
SELECT CAST(year(invoice_date) AS INT) AS year, CAST(month(invoice_date) AS INT) AS month,
       CAST(round(sum(revenue), 2) AS DECIMAL(18,2)) AS total_revenue,
       CAST(round(sum(revenue) FILTER (NOT withdrawn), 2) AS DECIMAL(18,2)) AS corrected_revenue,
       count(*) FILTER (withdrawn) AS withdrawn_lines
FROM sold GROUP BY ALL
"""


def standard_country_names(lines: DataFrame) -> DataFrame:
    """Each country spelling with its number of lines and the standard name of its country.

    White space is trimmed and runs of it become one space; spellings that are then equal in lower
    case are one country. Its standard name is the trimmed form that most lines carry, ties by
    code-point order; a spelling of white space alone has none.
    """
    spellings = lines.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"))
    # (?U) makes \s stand for all Unicode white space.
    clean = F.trim(F.regexp_replace("country", r"(?U)\s+", " "))
    forms = spellings.withColumn("_form", clean).withColumn("_country", F.lower("_form"))
    forms = forms.withColumn("_form_lines", F.sum("lines").over(Window.partitionBy("_country", "_form")))
    best = F.min(F.struct(-F.col("_form_lines"), F.col("_form"))).over(Window.partitionBy("_country"))
    return forms.withColumn("_best", best).select(
        "country", F.nullif(F.col("_best._form"), F.lit("")).alias("standard_name"), "lines")


STANDARD_COUNTRY_NAMES_SQL = r"""
WITH spellings AS (
  SELECT country, count(*) AS lines, trim(regexp_replace(country,
           '[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
           ' ', 'g')) AS form
  FROM retail_lines WHERE country IS NOT NULL GROUP BY country
), forms AS (
  SELECT lower(form) AS name, form, sum(lines) AS form_lines FROM spellings GROUP BY ALL
), best AS (
  SELECT name, form FROM forms
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY form_lines DESC, form) = 1
)
SELECT country, nullif(best.form, '') AS standard_name, lines
FROM spellings JOIN best ON best.name = lower(spellings.form)
"""
