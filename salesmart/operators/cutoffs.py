"""Exact tiles over several orders at once, without sorting or numbering the rows.

``ntile`` only needs the row that opens each tile. Every pass over the rows counts what lies below and inside
the range that must hold such a row and narrows the range by approximate percentiles, for all tiles and all
orders together. A value that very many rows share, as invoice counts do, is told apart by counting the rows at
both ends of a range, so every pass narrows it. Once few rows are left in the ranges, they come to the driver and
settle the exact row.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one range that may come to the driver.
FEW_ROWS = 5000
#: Parts that percentiles cut a range into, and their accuracy, which is finer than a part.
_PARTS = 100
_ACCURACY = 2000
_KEY = "decimal(38,4)"
#: Least difference between two keys.
_STEP = Decimal("0.0001")
# Below every key a column can hold: a NULL comes first in each order.
_LEAST = Decimal(-(10**33))
_MOST = Decimal(10**33)


@dataclass
class _Range:
    """Where the row at ``position`` of one order must lie: between two values, or among equal values
    between two tie breakers."""

    order: int
    position: int
    low: Decimal = _LEAST
    high: Decimal = _MOST
    tie_low: Decimal = _LEAST
    tie_high: Decimal = _MOST
    inside: int = -1
    below: int = 0

    def _same(self) -> bool:
        return self.low == self.high

    def _bounds(self) -> tuple[Decimal, Decimal]:
        return (self.tie_low, self.tie_high) if self._same() else (self.low, self.high)

    def bounds_of_order(self) -> tuple:
        """What the counts of a range depend on; ranges that share it are counted once."""
        return self.order, self.low, self.high, self.tie_low, self.tie_high

    def one_row(self) -> bool:
        return self._same() and self.tie_low == self.tie_high

    def narrow(self, found) -> None:
        self.inside, self.below = found["inside"], found["below"]
        if self.inside <= FEW_ROWS:
            return
        place = self.position - found["below"]
        low, high = self._bounds()
        if place <= found["at_low"]:
            high = low
        elif place > self.inside - found["at_high"]:
            low = high
        else:
            # The row lies between the ends, which are left out from now on.
            part = place * _PARTS // self.inside
            low = max(found["parts"][part - 1] if part > 1 else found["least"], low + _STEP)
            high = min(found["parts"][part + 2] if part + 2 < _PARTS else found["most"], high - _STEP)
        if self._same():
            self.tie_low, self.tie_high = low, high
        else:
            self.low, self.high = low, high

    def settled(self) -> bool:
        return 0 <= self.inside <= FEW_ROWS or self.one_row()


def _beside_ranges(rows: DataFrame, ranges: list[_Range]) -> DataFrame:
    """Every row beside every range: the range's place in the list, whether the row lies below or inside it, and
    ``x``, which orders the rows inside.

    The ranges are data of one short plan. Spelled out as expressions they take longer to plan and to compile than
    the rows take to count."""
    listed = ", ".join(
        f"struct({place} AS place, {r.order} AS nth, " + ", ".join(
            f"cast('{getattr(r, end):f}' AS {_KEY}) AS {end}" for end in ("low", "high", "tie_low", "tie_high")) + ")"
        for place, r in enumerate(ranges))
    same = F.col("low") == F.col("high")
    return rows.select("keys", "tie", F.expr(f"inline(array({listed}))")).withColumn("key", F.get("keys", F.col("nth"))).select(
        "place", "key", "tie", F.when(same, F.col("tie")).otherwise(F.col("key")).alias("x"),
        F.when(same, F.col("tie_low")).otherwise(F.col("low")).alias("from"),
        F.when(same, F.col("tie_high")).otherwise(F.col("high")).alias("to"),
        ((F.col("key") < F.col("low")) | (same & (F.col("key") == F.col("low")) & (F.col("tie") < F.col("tie_low")))).alias("is_below"),
        (F.col("key").between(F.col("low"), F.col("high")) & (~same | F.col("tie").between(F.col("tie_low"), F.col("tie_high"))))
        .alias("is_inside"))


def _measures(rows: DataFrame, ranges: list[_Range]) -> DataFrame:
    """Counts below, inside and at both ends of each range, and percentiles of what orders the rows inside."""
    inside = F.when(F.col("is_inside"), F.col("x"))
    parts = F.expr(f"array({', '.join(f'{k / _PARTS}D' for k in range(_PARTS + 1))})")
    return _beside_ranges(rows, ranges).groupBy("place").agg(
        F.count_if("is_below").alias("below"), F.count_if("is_inside").alias("inside"), F.min(inside).alias("least"),
        F.max(inside).alias("most"), F.count_if(inside == F.col("from")).alias("at_low"),
        F.count_if(inside == F.col("to")).alias("at_high"),
        F.percentile_approx(inside, parts, F.lit(_ACCURACY)).alias("parts"))


def _first_rows(rows: DataFrame, orders: int, tiles: int) -> list[list[tuple[Decimal, Decimal]]]:
    """For every order the key and tie breaker that open tiles 2, 3, ...; tiles without rows have none."""
    total = rows.count()
    size, larger = divmod(total, tiles)
    opens = [tile * size + min(tile, larger) + 1 for tile in range(1, tiles)]
    ranges = [_Range(order, position) for order in range(orders) for position in opens if position <= total]
    while open_ranges := [r for r in ranges if not r.settled()]:
        if total <= FEW_ROWS:
            for r in open_ranges:
                r.inside = total
            break
        distinct = list({r.bounds_of_order(): r for r in open_ranges}.values())
        found = {distinct[row["place"]].bounds_of_order(): row for row in _measures(rows, distinct).collect()}
        for r in open_ranges:
            r.narrow(found[r.bounds_of_order()])
    distinct = list({r.bounds_of_order(): r for r in ranges if not r.one_row()}.values())
    kept: dict[tuple, list[tuple[Decimal, Decimal]]] = {r.bounds_of_order(): [] for r in distinct}
    if distinct:
        for row in _beside_ranges(rows, distinct).where("is_inside").select("place", "key", "tie").collect():
            kept[distinct[row["place"]].bounds_of_order()].append((row["key"], row["tie"]))
    for keys in kept.values():
        keys.sort()
    out: list[list[tuple[Decimal, Decimal]]] = [[] for _ in range(orders)]
    for r in ranges:
        out[r.order].append((r.low, r.tie_low) if r.one_row() else kept[r.bounds_of_order()][r.position - r.below - 1])
    return out


def exact_tiles_by(df: DataFrame, orders: dict[str, Column], tie: str, tiles: int = 5) -> DataFrame:
    """Add each name in ``orders`` = ``ntile(tiles)`` by that ascending numeric key, then by ``tie``.

    NULLs come first. ``tie`` is an integer column that no two rows share, or one row may have NULL. The
    rows are read several times, so ``df`` should be a stored table. Numbers may have up to four decimals.
    """
    first = lambda c: F.coalesce(c.cast(_KEY), F.lit(_LEAST).cast(_KEY))
    keys = [first(c) for c in orders.values()]
    rows = df.select(F.array(*keys).alias("keys"), first(F.col(tie)).alias("tie"))
    out = {}
    for name, key, opens in zip(orders, keys, _first_rows(rows, len(orders), tiles), strict=True):
        tile = F.lit(1)
        for value, at in opens:
            tile += F.when((key > value) | ((key == value) & (first(F.col(tie)) >= at)), 1).otherwise(0)
        out[name] = tile.cast("int")
    return df.withColumns(out)
