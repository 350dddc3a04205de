"""Joins to dimension-sized tables.

A dimension whose size cannot grow with the data (countries, calendar dates, a rule or offsets
table) is broadcast explicitly. Any other dimension is joined without a hint: Spark broadcasts it
only when its size statistics are under ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at
run time by adaptive execution on the measured size), and otherwise plans a sort-merge join whose
skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_dimension(
    left: DataFrame,
    dim: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    bounded: bool = False,
) -> DataFrame:
    """Join ``left`` to ``dim``; force a broadcast only for a ``bounded`` dimension."""
    if bounded:
        return left.join(F.broadcast(dim), on, how)
    return left.join(dim, on, how)
