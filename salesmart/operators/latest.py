"""Pick one attribute value per natural key from the key's latest line, skew-safe.

The obvious ``row_number() over (partition by key order by time desc)`` sends all lines of a key to
one task; a single customer can hold a large share of all lines. Both steps here are aggregations
that Spark combines map-side, so a hot key is reduced before it is shuffled:

1. per (key, time): the smallest attribute (NULL only if all are NULL), which settles ties at the
   same instant;
2. per key: the value at the largest time, a NULL time ranking below every real time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_attribute(df: DataFrame, key: str | list[str], time: str, attr: str, out: str | None = None) -> DataFrame:
    """One row per ``key``: ``out`` = ``attr`` of the row first by ``time`` desc NULLs last, then
    ``attr`` asc NULLs last."""
    out = out or attr
    keys = [key] if isinstance(key, str) else key
    per_instant = df.groupBy(*keys, time).agg(F.min(attr).alias("_v"))
    return per_instant.groupBy(*keys).agg(
        F.max_by(F.col("_v"), F.struct(F.col(time))).alias(out)
    )
