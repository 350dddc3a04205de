"""Previous-row lookups within ordered groups, without sending a group to one task.

``lag() over (partition by g order by t)`` puts every row of a group in one task, and one customer
can hold a large share of all rows. Here all rows are numbered globally in (group, order) with the
distributed numbering, and each row is joined to the row numbered one less; the join key is unique
on both sides, so no task receives more than its share however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.numbering import number_rows


def with_previous(df: DataFrame, partition_by: list[str], order: list[Column], cols: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the previous row of the same group
    in ``order`` (NULL on a group's first row). Groups compare NULL equal to NULL."""
    numbered = number_rows(
        df, [*[F.col(c).asc_nulls_first() for c in partition_by], *order], "_seq"
    )
    prev = numbered.select(
        (F.col("_seq") + 1).alias("_seq"),
        *[F.col(c).alias(f"_grp_{c}") for c in partition_by],
        *[F.col(c).alias(f"_val_{c}") for c in cols],
    )
    joined = numbered.join(prev, "_seq", "left")
    same = F.lit(True)
    for c in partition_by:
        same = same & F.col(c).eqNullSafe(F.col(f"_grp_{c}"))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same, F.col(f"_val_{c}")).alias(prefix + c) for c in cols],
    )
    return out
