"""Writing layer tables: partitioned and clustered layouts, schema conformance, publishing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def laid_out(df: DataFrame, partition_by: tuple[str, ...] | list[str] = (),
             cluster_by: tuple[str, ...] | list[str] = (),
             spread_by: tuple[str, ...] | list[str] = (),
             single_file: bool = False, in_place: bool = False) -> DataFrame:
    """Arrange rows for a write: range-partition on the partition and clustering columns, then
    sort each task's rows by them.

    Range partitioning keeps each partition value in few tasks (few files per directory) while a
    hot value still spreads over several tasks through the clustering or ``spread_by`` columns.
    Sorted files carry tight min/max statistics, so readers skip row groups by those columns.
    ``single_file`` is for tables whose size is bounded by construction: one shuffle into one
    sorted file, without the sampling pass of range partitioning. ``in_place`` is for a stored table whose
    rows changed a little: each task writes what it read, and nothing is shuffled.
    """
    keys = [*partition_by, *cluster_by]
    if in_place:
        return df.sortWithinPartitions(*keys) if keys else df
    if single_file:
        out = df.repartition(1)
        return out.sortWithinPartitions(*keys) if keys else out
    range_keys = [*keys, *[c for c in spread_by if c not in keys]]
    if not range_keys:
        return df
    return df.repartitionByRange(*range_keys).sortWithinPartitions(*keys or range_keys)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] | list[str] = (),
    cluster_by: tuple[str, ...] | list[str] = (),
    mode: str = "overwrite",
    fmt: str = "parquet",
    spread_by: tuple[str, ...] | list[str] = (),
    options: dict[str, str] | None = None,
    single_file: bool = False,
    in_place: bool = False,
    row_count: Observation | None = None,
) -> None:
    """Write ``df`` to ``path`` with the given layout; ``mode`` is a Spark save mode.

    With ``row_count``, the rows written are counted into that observation (metric ``rows``) in
    the write itself. The count sits after the layout's shuffle, so the sampling pass of range
    partitioning is not counted.
    """
    arranged = laid_out(df, partition_by, cluster_by, spread_by, single_file, in_place)
    if row_count is not None:
        arranged = arranged.observe(row_count, F.count(F.lit(1)).alias("rows"))
    writer = arranged.write.format(fmt).mode(mode)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Hold ``df`` to a declared schema: exactly its column names, in its order, with its types.

    A missing or extra column raises at once. A value that does not fit its declared type raises
    when the rows are computed, whatever the session's ANSI setting, instead of becoming NULL or
    another value: numbers and times must be the same after the cast.
    """
    declared = [f.name for f in schema.fields]
    have = df.columns
    missing = [c for c in declared if c not in have]
    extra = [c for c in have if c not in declared]
    if missing or extra:
        raise ValueError(f"schema mismatch: missing columns {missing}, unexpected columns {extra}")
    cols = []
    for f in schema.fields:
        src = F.col(f.name)
        if df.schema[f.name].dataType == f.dataType:
            cols.append(src)
            continue
        cast = src.try_cast(f.dataType)
        unfit = cast.isNull()
        if not isinstance(df.schema[f.name].dataType, T.StringType):
            unfit |= ~cast.try_cast(df.schema[f.name].dataType).eqNullSafe(src)
        cols.append(
            F.when(src.isNotNull() & unfit,
                   F.raise_error(F.concat(F.lit(f"value of {f.name} does not fit {f.dataType.simpleString()}: "),
                                          src.cast("string"))).cast(f.dataType))
            .otherwise(cast)
            .alias(f.name)
        )
    return df.select(*cols)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    database: str,
    table: str,
    labels: dict[str, str] | None = None,
    fmt: str = "parquet",
    database_location: str | None = None,
) -> None:
    """Make already-written files at ``path`` the rows of the catalog table ``database.table``.

    A new table is created with the declared columns. An existing one is reloaded by a single
    catalog change that points it at the new files: all old rows go and all new ones come at
    once, no data is copied, and the table is never dropped, so a failed reload leaves it with its
    rows, columns and labels. An existing table with other columns is an error.

    Partition columns are discovered from the ``column=value`` directories at read time, so
    filters on them still prune directories. Labels become ``label.``-prefixed table properties.
    A failure is logged and raised.
    """
    name = f"`{database}`.`{table}`"
    try:
        location = f" LOCATION {_quoted(database_location)}" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
        if spark.catalog.tableExists(name):
            stored = {f.name: f.dataType for f in spark.table(name).schema}
            if stored != {f.name: f.dataType for f in schema}:
                raise ValueError(f"published table {name} has other columns than declared: {stored}")
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(path)}")
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} LOCATION {_quoted(path)}")
        if labels:
            props = ", ".join(f"{_quoted('label.' + k)} = {_quoted(v)}" for k, v in sorted(labels.items()))
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
        spark.catalog.refreshTable(name)
    except Exception:
        log.exception("publishing %s failed", name)
        raise


def table_labels(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    """The labels stored with a published table."""
    properties = spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{table}`").collect()
    return {r["key"].removeprefix("label."): r["value"] for r in properties
            if r["key"].startswith("label.")}
