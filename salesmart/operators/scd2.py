"""Slowly changing dimensions of type 2 on plain files: expire, append, next key, as-of.

A merge returns the complete new state of the dimension (expired old rows plus appended versions),
which the caller writes as one new table version; nothing is updated in place.
"""

from __future__ import annotations

import datetime as dt
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.numbering import number_rows, small_row_number

if TYPE_CHECKING:
    from salesmart.plans.dimensions import DimensionSpec

MODES = ("always", "on_change")


def _ts(value: dt.datetime | Column) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast("timestamp")


def next_key(target: DataFrame, key: str) -> int:
    """Largest stored surrogate key over all versions plus one; 1 for an empty table.

    A read error propagates: restarting keys at 1 would collide with stored ones.
    """
    top = target.agg(F.max(F.col(key)).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def next_key_frame(target: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row ``(table_name, next_key)``, computed as a distributed aggregate."""
    return target.agg(
        F.lit(table_name).alias("table_name"),
        (F.coalesce(F.max(F.col(key)), F.lit(0)) + 1).cast("long").alias("next_key"),
    )


def reject_repeated_keys(staged: DataFrame, natural_key: str) -> None:
    """Raise if a staged batch holds a natural key twice; a merge would create two current rows."""
    repeated = (
        staged.groupBy(natural_key).count().where(F.col("count") > 1).limit(1).collect()
    )
    if repeated:
        raise ValueError(
            f"staged batch repeats natural key {natural_key}={repeated[0][natural_key]!r}"
        )


def expire_current(
    target: DataFrame, keys: DataFrame, natural_key: str, load_ts: dt.datetime | Column
) -> DataFrame:
    """Close every current target row whose natural key is in ``keys``.

    Matched current rows get ``is_current = false`` and ``end_date = load_ts``; all other rows are
    returned unchanged and no row is added.
    """
    hits = keys.select(natural_key).distinct().withColumn("_hit", F.lit(True))
    flagged = target.join(hits, natural_key, "left")
    close = F.col("is_current") & F.coalesce(F.col("_hit"), F.lit(False))
    return flagged.select(
        *[
            F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current")
            if c == "is_current"
            else F.when(close, _ts(load_ts)).otherwise(F.col("end_date")).alias("end_date")
            if c == "end_date"
            else F.col(c)
            for c in target.columns
        ]
    )


def repair_versions(target: DataFrame, key: str, natural_key: str) -> DataFrame:
    """Let the versions of each member adjoin again, with the latest one current, and add ``repaired``.

    A load that stopped or ran twice can leave a member with no current version or with two. Versions
    follow each other by start, then surrogate key. Each ends where the next one starts, whatever was
    stored. No row, key or attribute changes, and a second repair changes nothing.
    """
    next_start = F.lead("start_date").over(Window.partitionBy(natural_key).orderBy("start_date", key))
    last = F.lead(F.lit(True), 1, False).over(Window.partitionBy(natural_key).orderBy("start_date", key))
    found = target.withColumn("_end", next_start).withColumn("_current", ~last)
    same = F.col("_end").eqNullSafe(F.col("end_date")) & F.col("_current").eqNullSafe(F.col("is_current"))
    fixed = {"end_date": F.col("_end"), "is_current": F.col("_current")}
    return found.select(*(fixed.get(c, F.col(c)).alias(c) for c in target.columns), (~same).alias("repaired"))


REPAIR_DIMENSIONS_SQL = """
WITH stored AS (
  SELECT 'customer_versions' AS table_name, customer_key AS surrogate_key, customer_id::VARCHAR AS natural_key,
         is_current, start_date, end_date FROM customer_versions
  UNION ALL
  SELECT 'product_versions', product_key, stock_code, is_current, start_date, end_date FROM product_versions
), follow AS (
  SELECT *, lead(start_date) OVER w AS next_start, row_number() OVER w = count(*) OVER (PARTITION BY table_name, natural_key) AS newest
  FROM stored WINDOW w AS (PARTITION BY table_name, natural_key ORDER BY start_date, surrogate_key)
)
SELECT table_name, surrogate_key, natural_key, newest AS is_current, start_date, next_start AS end_date,
       next_start IS DISTINCT FROM end_date OR newest IS DISTINCT FROM is_current AS repaired
FROM follow
"""


def changed_members(target: DataFrame, staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Staged members that need a new version under ``on_change``.

    A member is unchanged when it has exactly one current target row and every attribute equals
    the staged one (NULL equal to NULL, text exact). New members, changed members and members with
    no or several current rows all act.
    """
    nk = spec.natural_key
    current = target.where(F.col("is_current")).groupBy(nk).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.min(F.col(a)).alias(f"_cur_{a}") for a in spec.attributes],
    )
    same = F.col("_n") == 1
    for a in spec.attributes:
        same = same & F.col(a).eqNullSafe(F.col(f"_cur_{a}"))
    joined = staged.join(current, nk, "left")
    return joined.where(~F.coalesce(same, F.lit(False))).select(*staged.columns)


def scd2_merge(
    target: DataFrame,
    staged: DataFrame,
    spec: DimensionSpec,
    load_ts: dt.datetime | Column,
    mode: str = "always",
    check_unique: bool = True,
) -> DataFrame:
    """Merge a staged batch (one row per natural key) into ``target`` as SCD type 2.

    ``always`` expires every matched current row and appends every staged member, so an unchanged
    member is still versioned. ``on_change`` acts only on members whose attributes differ, so
    applying the same batch twice gives the same rows as once. New keys continue from the largest
    stored key plus one, in ascending natural-key order, without gaps. A batch that repeats a
    natural key is rejected; ``check_unique=False`` skips that check for batches that are one row
    per key by construction (the stagers group by the natural key).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    staged = staged.select(spec.natural_key, *spec.attributes)
    if check_unique:
        reject_repeated_keys(staged, spec.natural_key)
    acting = staged if mode == "always" else changed_members(target, staged, spec)
    # Largest stored key + 1 (1 for an empty table), as a scalar subquery evaluated with the write.
    start = target.agg((F.coalesce(F.max(F.col(spec.key)), F.lit(0)) + 1).cast("long")).scalar()
    order = [F.col(spec.natural_key).asc_nulls_first()]
    if spec.bounded:
        numbered = small_row_number(acting, order, spec.key, start)
    else:
        numbered = number_rows(acting, order, spec.key, start)
    appended = numbered.select(
        spec.key, spec.natural_key, *spec.attributes,
        F.lit(True).alias("is_current"),
        _ts(load_ts).alias("start_date"),
        F.lit(None).cast("timestamp").alias("end_date"),
    )
    expired = expire_current(target, acting, spec.natural_key, load_ts)
    return expired.unionByName(appended.select(*target.columns))


def scd2_merge_in_turn(target: DataFrame, staged: DataFrame, spec: DimensionSpec, turn: str, load_ts: str) -> DataFrame:
    """The rows that ``scd2_merge`` with ``on_change`` leaves after one merge per value of ``turn``, in ascending order.

    ``staged`` has one row per turn and natural key, with the load time of its turn, which is never NULL. After a
    member's first turn its one current version equals what was staged last, so each turn is compared with the one
    before and all turns are merged at once.
    """
    nk = spec.natural_key
    in_turn = Window.partitionBy(nk).orderBy(turn)
    current = target.where("is_current").groupBy(nk).agg(
        F.count(F.lit(1)).alias("_n"), F.struct(*(F.min(a).alias(a) for a in spec.attributes)).alias("_stored"))
    known = F.coalesce("_before", "_stored")
    acting = (staged.withColumn("_value", F.struct(*spec.attributes)).withColumn("_before", F.lag("_value").over(in_turn))
              .join(current.where("_n = 1"), nk, "left").where(known.isNull() | ~F.col("_value").eqNullSafe(known))
              .select(turn, nk, *spec.attributes, _ts(F.col(load_ts)).alias("start_date")))
    start = target.agg((F.coalesce(F.max(F.col(spec.key)), F.lit(0)) + 1).cast("long")).scalar()
    number = small_row_number if spec.bounded else number_rows
    numbered = number(acting, [F.col(turn), F.col(nk).asc_nulls_first()], spec.key, start)
    appended = numbered.withColumn("end_date", F.lead("start_date").over(in_turn)).withColumn(
        "is_current", F.col("end_date").isNull())
    closed = numbered.groupBy(nk).agg(F.min_by("start_date", turn).alias("_closed"))
    close = F.col("is_current") & F.col("_closed").isNotNull()
    expired = target.join(closed, nk, "left").withColumns({
        "is_current": F.when(close, F.lit(False)).otherwise(F.col("is_current")),
        "end_date": F.when(close, F.col("_closed")).otherwise(F.col("end_date"))})
    return expired.select(*target.columns).unionByName(appended.select(*target.columns))


def as_of(versions: DataFrame, instant: dt.datetime | Column) -> DataFrame:
    """The versions valid at ``instant``: start_date <= instant < end_date (NULL end = open).

    ``is_current`` is ignored; with a broken history several rows of one member may qualify and
    all are returned.
    """
    t = _ts(instant)
    return versions.where(
        (F.col("start_date") <= t) & (F.col("end_date").isNull() | (t < F.col("end_date")))
    )


# Reference SQL (DuckDB) of the merges of staged members into the stored customer and product
# dimensions at the default load time, written independently of the DataFrame code.
_LOAD_TS_SQL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

STAGED_CUSTOMERS_SQL = """
SELECT customer_id, country AS country_name FROM (
  SELECT customer_id, country,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY invoice_date DESC NULLS LAST, country ASC NULLS LAST) AS rn
  FROM retail_lines WHERE customer_id IS NOT NULL) WHERE rn = 1
"""

STAGED_PRODUCTS_SQL = """
SELECT stock_code, description FROM (
  SELECT stock_code, coalesce(description, 'Unknown') AS description,
         row_number() OVER (PARTITION BY stock_code
                            ORDER BY invoice_date DESC NULLS LAST,
                                     coalesce(description, 'Unknown') ASC) AS rn
  FROM retail_lines WHERE stock_code IS NOT NULL) WHERE rn = 1
"""


def _merge_sql(target: str, key: str, nk: str, attr: str, staged: str, on_change: bool) -> str:
    acting = "SELECT * FROM staged"
    if on_change:
        acting = f"""
SELECT s.* FROM staged s
LEFT JOIN (SELECT {nk}, count(*) AS n, min({attr}) AS a FROM {target} WHERE is_current
           GROUP BY {nk}) c ON s.{nk} = c.{nk}
WHERE NOT coalesce(c.n = 1 AND s.{attr} IS NOT DISTINCT FROM c.a, false)"""
    return f"""
WITH staged AS ({staged}),
acting AS ({acting}),
hits AS (SELECT DISTINCT {nk} FROM acting)
SELECT t.{key}, t.{nk}, t.{attr},
       CASE WHEN t.is_current AND h.{nk} IS NOT NULL THEN false ELSE t.is_current END AS is_current,
       t.start_date,
       CASE WHEN t.is_current AND h.{nk} IS NOT NULL THEN {_LOAD_TS_SQL} ELSE t.end_date END
         AS end_date
FROM {target} t LEFT JOIN hits h ON t.{nk} = h.{nk}
UNION ALL
SELECT (SELECT coalesce(max({key}), 0) FROM {target}) + row_number() OVER (ORDER BY {nk}),
       {nk}, {attr}, true, {_LOAD_TS_SQL}, CAST(NULL AS TIMESTAMPTZ)
FROM acting
"""


SCD2_UPSERT_SQL = _merge_sql("customer_versions", "customer_key", "customer_id", "country_name",
                             STAGED_CUSTOMERS_SQL, on_change=False)
SCD2_UPSERT_ON_CHANGE_SQL = _merge_sql("customer_versions", "customer_key", "customer_id",
                                       "country_name", STAGED_CUSTOMERS_SQL, on_change=True)
SCD2_UPSERT_PRODUCTS_SQL = _merge_sql("product_versions", "product_key", "stock_code",
                                      "description", STAGED_PRODUCTS_SQL, on_change=False)

SCD_EXPIRE_SQL = f"""
SELECT t.customer_key, t.customer_id, t.country_name,
       CASE WHEN t.is_current AND h.customer_id IS NOT NULL THEN false ELSE t.is_current END
         AS is_current,
       t.start_date,
       CASE WHEN t.is_current AND h.customer_id IS NOT NULL THEN {_LOAD_TS_SQL} ELSE t.end_date END
         AS end_date
FROM customer_versions t
LEFT JOIN (SELECT DISTINCT customer_id FROM retail_lines WHERE customer_id IS NOT NULL) h
  ON t.customer_id = h.customer_id
"""

NEXT_KEY_SQL = """
SELECT 'customer_versions' AS table_name, coalesce(max(customer_key), 0) + 1 AS next_key
FROM customer_versions
UNION ALL
SELECT 'product_versions', coalesce(max(product_key), 0) + 1 FROM product_versions
"""

DIM_CUSTOMER_AS_OF_SQL = """
SELECT customer_key, customer_id, country_name, start_date, end_date
FROM customer_versions
WHERE start_date <= TIMESTAMPTZ '2020-01-01 00:00:00+00'
  AND (end_date IS NULL OR TIMESTAMPTZ '2020-01-01 00:00:00+00' < end_date)
"""
