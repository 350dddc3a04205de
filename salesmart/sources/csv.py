"""CSV deliveries: typed scan, quarantine split, and reads of CSV files on storage.

Deliveries are held as text lines (``batch_id, line_no, line``): line 1 of each file is a header,
whatever its spelling, and empty or carriage-return-only lines are skipped. Each remaining line
gives one row with the eight line fields bound by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.csvtext import (
    field_texts,
    is_blank_line,
    mended_texts,
    quarantine_reason,
    split_fields,
    typed_fields,
)
from salesmart.schemas import LINE_FIELDS


def data_lines(raw: DataFrame) -> DataFrame:
    """Lines after the header (line_no > 1) that are not blank."""
    return raw.where((F.col("line_no") > 1) & ~is_blank_line(F.col("line")))


def _texts(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Data lines split into their eight text fields plus the field count.

    Splitting and typing are separate projections so that each field is split once and each
    generated method stays small.
    """
    split = lines.select(
        "batch_id", "line_no", *(["line"] if keep_line else []),
        split_fields(F.col("line")).alias("_f"),
    )
    return split.select(
        "batch_id", "line_no", *(["line"] if keep_line else []),
        F.size("_f").alias("_n"),
        *[c.alias(n) for n, c in field_texts(F.col("_f")).items()],
    )


def _typed(lines: DataFrame) -> DataFrame:
    typed = typed_fields()
    return _texts(lines).select("batch_id", "line_no", *[typed[n].alias(n) for n in LINE_FIELDS])


def scan_lines(raw: DataFrame) -> DataFrame:
    """Typed rows of CSV text lines: ``batch_id, line_no`` and the eight line columns.

    Text columns keep the field as written (empty is NULL); numbers and times that do not parse
    strictly are NULL. Extra fields are ignored and missing ones are NULL.
    """
    return _typed(data_lines(raw))


def mark_lines(raw: DataFrame) -> DataFrame:
    """Every data line with its typed columns and ``reason`` (NULL when the line is accepted).

    A line is rejected when it has other than eight fields or a non-empty typed field that does
    not parse. Store the result once and split it with ``accepted_rows`` and ``quarantined_lines``:
    the expensive split then runs once per line, and filters on the stored table stay cheap.
    """
    texts = _texts(data_lines(raw), keep_line=True)
    typed = typed_fields()
    return texts.select(
        "batch_id", "line_no", "line",
        quarantine_reason(F.col("_n")).alias("reason"),
        *[typed[n].alias(n) for n in LINE_FIELDS],
    )


def accepted_rows(marked: DataFrame) -> DataFrame:
    return marked.where(F.col("reason").isNull()).select("batch_id", "line_no", *LINE_FIELDS)


def quarantined_lines(marked: DataFrame) -> DataFrame:
    return marked.where(F.col("reason").isNotNull()).select("batch_id", "line_no", "line", "reason")


def mend_lines(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines with their typed columns after mending, and ``fault``: why a line is still
    rejected, or NULL. ``line`` and ``reason`` stay as they were."""
    kept = ["batch_id", "line_no", "line", "reason"]
    texts = quarantined.select(*kept, split_fields(F.col("line")).alias("_f")).select(
        *kept, *[c.alias(n) for n, c in mended_texts(F.col("_f")).items()])
    typed = typed_fields()
    return texts.select(*kept, quarantine_reason(F.col("_n")).alias("fault"),
                        *[typed[n].alias(n) for n in LINE_FIELDS])


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of the CSV files at ``path``: one file, or a folder with its subfolders.

    A record is one line, ended by a line feed. The first line of each file is its header, whatever
    its spelling. Fields are split and typed as in ``scan_lines``; ``batch_id`` and ``line_no`` are
    NULL, as files carry neither.
    """
    # Spark's CSV reader drops each file's header, also when large files are split over tasks. With
    # quotes off and U+FFFF (never a character of text) as the separator, a line is one column.
    lines = (
        spark.read.schema("line string")
        .options(header=True, enforceSchema=True, lineSep="\n", sep="\uffff", quote="",
                 recursiveFileLookup=True)
        .csv(path)
        .where(~is_blank_line(F.col("line")))
    )
    return _typed(lines.select(F.lit(None).cast("long").alias("batch_id"),
                               F.lit(None).cast("long").alias("line_no"), "line"))


# Reference SQL (DuckDB) of the typed scan of ``retail_csv``: the same split (a comma put in front,
# then one comma-led field per match), unquoting and strict parsing, written independently.
_CSV_TEXT_CTES = r"""
WITH split AS (
  SELECT batch_id, line_no, line,
         regexp_extract_all(',' || regexp_replace(line, '\r$', ''),
                            ',((?:"[^"]*"|[^,"])*(?:"[^,]*)?)', 1) AS f
  FROM retail_csv WHERE line_no > 1 AND line <> '' AND line <> chr(13)
), texts AS (
  SELECT batch_id, line_no, line, len(f) AS n,
         [nullif(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                      THEN replace(x[2:-2], '""', '"') ELSE x END, '') FOR x IN f] AS t
  FROM split
), typed AS (
  SELECT batch_id, line_no, line, n, t,
    t[1] AS invoice, t[2] AS stock_code, t[3] AS description,
    CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+') THEN TRY_CAST(t[4] AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(t[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(t[5] AS TIMESTAMP) END AS invoice_date,
    CASE WHEN regexp_full_match(t[6], '[+-]?[0-9]+(\.[0-9]{1,4})?')
         THEN TRY_CAST(t[6] AS DECIMAL(12,4)) END AS price,
    CASE WHEN regexp_full_match(t[7], '[+-]?[0-9]+(\.0+)?')
         THEN TRY_CAST(regexp_extract(t[7], '^([+-]?[0-9]+)', 1) AS BIGINT) END AS customer_id,
    t[8] AS country
  FROM texts
)
"""

CSV_SCAN_SQL = _CSV_TEXT_CTES + """
SELECT batch_id, line_no, invoice, stock_code, description, quantity, invoice_date, price,
       customer_id, country
FROM typed
"""

CSV_QUARANTINE_SQL = _CSV_TEXT_CTES + """
SELECT batch_id, line_no, line, reason FROM (
  SELECT batch_id, line_no, line,
    CASE WHEN n <> 8 THEN 'field_count'
         WHEN t[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
         WHEN t[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date'
         WHEN t[6] IS NOT NULL AND price IS NULL THEN 'price'
         WHEN t[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END AS reason
  FROM typed
) WHERE reason IS NOT NULL
"""

# Quarantined lines that can be read once numbers and dates are put into the strict formats.
REPAIR_QUARANTINE_SQL = _CSV_TEXT_CTES + r"""
, rejected AS (
  SELECT batch_id, line_no,
    CASE WHEN n = 8 THEN t
         WHEN n = 9 AND regexp_full_match(t[6], '[0-9]+') AND regexp_full_match(t[7], '[0-9]+')
         THEN [t[1], t[2], t[3], t[4], t[5], t[6] || '.' || t[7], t[8], t[9]] END AS t
  FROM typed
  WHERE n <> 8 OR (t[4] IS NOT NULL AND quantity IS NULL) OR (t[5] IS NOT NULL AND invoice_date IS NULL)
     OR (t[6] IS NOT NULL AND price IS NULL) OR (t[7] IS NOT NULL AND customer_id IS NULL)
), formats AS (
  SELECT batch_id, line_no, t,
    CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+(\.0+)?')
         THEN TRY_CAST(split_part(t[4], '.', 1) AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(t[5], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(t[5][7:10] || '-' || t[5][4:5] || '-' || t[5][1:2] || t[5][11:] || ':00' AS TIMESTAMP)
         WHEN regexp_full_match(t[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(t[5] AS TIMESTAMP) END AS invoice_date,
    CASE WHEN regexp_full_match(t[6], '£?[+-]?[0-9]+(\.[0-9]{1,4})?')
         THEN TRY_CAST(ltrim(t[6], '£') AS DECIMAL(12,4)) END AS price,
    CASE WHEN regexp_full_match(t[7], '[+-]?[0-9]+(\.0+)?')
         THEN TRY_CAST(split_part(t[7], '.', 1) AS BIGINT) END AS customer_id
  FROM rejected WHERE t IS NOT NULL
)
SELECT batch_id, line_no, t[1] AS invoice, t[2] AS stock_code, t[3] AS description, quantity,
       invoice_date, price, customer_id, t[8] AS country
FROM formats
WHERE (t[4] IS NULL OR quantity IS NOT NULL) AND (t[5] IS NULL OR invoice_date IS NOT NULL)
  AND (t[6] IS NULL OR price IS NOT NULL) AND (t[7] IS NULL OR customer_id IS NOT NULL)
"""

BRONZE_LOAD_SQL = _CSV_TEXT_CTES + """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_time, 'csv' AS source_system,
       CAST(invoice_date AS DATE) AS invoice_date_date, batch_id
FROM typed
"""
