"""Gap-free numbering, exact tiles and top-k without pulling rows into one task.

``row_number()`` and ``ntile()`` over a window with no partition move every row into a single
task. Here the rows are range-partitioned and sorted by Spark, each row is tagged in the same pass
with its partition index and position inside the partition, and the sorted run is written to the
shared folder. A table of per-partition row counts (one row per partition, so its size is bounded
by the partition count) turns into running offsets that are broadcast back, and
``offset + position`` is the global row number. Writing the run fixes the partition boundaries,
which Spark samples and could otherwise move between evaluations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import store

_LOCAL_BITS = 33  # monotonically_increasing_id(): partition index << 33 | row index within it
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def number_rows(
    df: DataFrame,
    order: list[Column],
    name: str,
    start: int | Column = 1,
    total_name: str | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ``order`` (a total order, or ties numbered arbitrarily).

    ``start`` may be a column expression such as a scalar subquery. If ``total_name`` is given,
    also add the total number of rows as that column. The result reads a sorted run written under
    ``spark.checkpoint.dir``, so its lineage starts there; inside ``session.scratch`` it is deleted later.
    """
    run = store(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()), f"numbered-{name}")
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    counts = run.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    numbered = run.join(F.broadcast(offsets), part == F.col("_part"), "inner").withColumn(
        name,
        (F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK))
         + (start if isinstance(start, Column) else F.lit(start))).cast("long"),
    )
    if total_name:
        numbered = numbered.withColumn(total_name, F.col("_total").cast("long"))
    return numbered.drop("_rid", "_part", "_offset", "_total")


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name`` = the sum of ``value`` over all rows before this one in ``order``; 0 for the first.

    Each task adds up its own part of the sorted rows, on top of the sums of the parts before."""
    run = store(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()), f"summed-{name}")
    run = run.withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = run.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        "_part", F.sum("_sum").over(earlier.orderBy("_part")).alias("_offset"))
    inside = F.sum(value).over(earlier.partitionBy("_part").orderBy("_rid"))
    return run.join(F.broadcast(parts), "_part").withColumn(
        name, F.coalesce("_offset", F.lit(0)) + F.coalesce(inside, F.lit(0))).drop("_rid", "_part", "_offset")


def small_row_number(df: DataFrame, order: list[Column], name: str,
                     start: int | Column = 1) -> DataFrame:
    """Numbering for inputs whose size is bounded by construction (countries, calendar dates).

    One task numbers them with a plain window; use ``number_rows`` for anything that grows with
    the data.
    """
    w = Window.orderBy(*order)
    first = start if isinstance(start, Column) else F.lit(start)
    return df.withColumn(name, (F.row_number().over(w) + first - 1).cast("long"))


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """Tile 1..tiles of the 1-based ``position`` among ``total`` rows, as ``ntile(tiles)`` assigns.

    With q = total div tiles and r = total mod tiles, the first r tiles hold q+1 rows, the rest q.
    """
    q = F.floor(total / tiles)
    r = total % tiles
    big = r * (q + 1)
    in_big = F.floor((position - 1) / (q + 1)) + 1
    in_small = r + F.floor((position - 1 - big) / q) + 1
    return F.when(position <= big, in_big).otherwise(in_small).cast("int")


def exact_tiles(df: DataFrame, order: list[Column], name: str, tiles: int = 5) -> DataFrame:
    """Add ``name`` = ``ntile(tiles)`` over ``order`` across all rows, computed distributed."""
    pos, tot = f"_{name}_pos", f"_{name}_total"
    numbered = number_rows(df, order, pos, start=1, total_name=tot)
    return numbered.withColumn(name, tile_of(F.col(pos), F.col(tot), tiles)).drop(pos, tot)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: a partial top-k per task, then a final merge."""
    return df.orderBy(*order).limit(k)
