"""Lookups for lines of which a few keys, or NULL, hold a large share.

A shuffle join sends all lines of one key to one task. Here the matches of frequent keys are broadcast, and
their lines, like those without a key, are spread over all tasks of the shuffle that the other keys need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent above this share of the lines, so there are fewer than a thousand such keys.
FREQUENT_SHARE = 0.001


def frequent_values(df: DataFrame, column: str, share: float = FREQUENT_SHARE) -> list:
    """The non-NULL values that more than ``share`` of all rows hold; fewer than 1 / ``share``."""
    least = df.count() * share
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return [r[0] for r in counts.where(F.col("count") > least).collect()]


def join_lookup(left: DataFrame, lookup: DataFrame, on: str, frequent: list) -> DataFrame:
    """Left join to ``lookup``, which has one row per key; ``frequent`` keys of ``left`` cause no large task.

    The result does not depend on ``frequent``. Rows of ``left`` are told apart by their columns, so
    only exact copies of one row stay together. The key has the same type on both sides.
    """
    if left.schema[on].dataType != lookup.schema[on].dataType:
        raise TypeError(f"{on} has different types in the lines and in the lookup")
    names = [c for c in lookup.columns if c != on]
    matches = lookup.select(on, F.struct(*names).alias("_match"))
    few = matches.where(F.col(on).isin(frequent)).withColumnRenamed("_match", "_frequent")
    apart = F.col(on).isNull() | F.col(on).isin(frequent)
    spread = left.withColumn("_spread", F.when(apart, F.xxhash64(*left.columns)).otherwise(F.xxhash64(on)))
    found = spread.join(F.broadcast(few), on, "left").join(
        matches.withColumn("_spread", F.xxhash64(on)), [on, "_spread"], "left")
    match = F.coalesce("_frequent", "_match")
    return found.select(*left.columns, *(match[c].alias(c) for c in names))
