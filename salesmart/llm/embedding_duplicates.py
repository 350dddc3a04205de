"""Near-duplicate embeddings: exact threshold pairs from a dual traversal of a cover tree.

Each label's unit vectors hang under one root, a ball around the origin. A node with more than
``LEAF`` vectors, not all in one spot, is split over up to ``FAN`` of its own members, each vector going to the nearest, and
every node keeps the largest distance from its centre to a vector below. Two nodes can hold a pair only
if their centres are no further apart than both radii and the threshold distance together. The tree is
compared with itself from the roots down, and only pairs of leaves that pass this test are searched.
A leaf is sent once for each of its pairs, so the pairs are dealt to rounds that each send a few times
the number of vectors. A round's files are gone before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.workspace import Workspace

LEAF = 512
FAN = 16
#: Copies of each vector, on average, that one round of the search may send.
COPIES = 4
_SLACK = 1e-6
#: Unit vectors are grouped by their components in steps of this size; multiples of a vector differ by less.
_STEP = 2.0**-46


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each vector the nearest centre of its node: a child node and the distance to it."""
    for batch in batches:
        rows = batch.to_pydict()
        nodes, distances = list(rows["node"]), list(rows["distance"])
        by_node: dict[int, list[int]] = {}
        for i, centres in enumerate(rows["centres"]):
            if centres is not None:
                by_node.setdefault(nodes[i], []).append(i)
        centre = [None] * len(nodes)
        for node, places in by_node.items():
            choices = np.array([c["vector"] for c in rows["centres"][places[0]]])
            names = [c["child"] for c in rows["centres"][places[0]]]
            mine = np.array([rows["vector"][i] for i in places])
            apart = 2 - 2 * mine @ choices.T
            for i, best in zip(places, apart.argmin(axis=1).tolist(), strict=True):
                nodes[i] = names[best]
                distances[i] = float(np.linalg.norm(np.subtract(rows["vector"][i], choices[best])))
                centre[i] = choices[best].tolist()
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), batch.column(2), pa.array(nodes, pa.int64()),
            pa.array(distances, pa.float64())], ["vec_id", "copies", "vector", "node", "distance"])


def _search(limit: float):
    schema = pa.schema([("vec_id", pa.int64()), ("found", pa.int64()), ("near", pa.int64())])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        """Links between two leaves, or within one: per vector the copies linked and one neighbour of its group."""
        empty = schema.empty_table()
        if not left.num_rows or not right.num_rows:
            return empty
        left, right = left.combine_chunks(), right.combine_chunks()
        ids = [t.column("vec_id").to_numpy() for t in (left, right)]
        copies = [t.column("copies").to_numpy() for t in (left, right)]
        a, b = (_vectors(t.column("vector").combine_chunks()) for t in (left, right))
        alone = left.column("one").to_numpy()[0] == left.column("other").to_numpy()[0]
        out, group = [], {}

        def top(x: int) -> int:
            while group.setdefault(x, x) != x:
                group[x] = group[group[x]]
                x = group[x]
            return x

        for k in range(0, len(a), 2048):
            i, j = np.nonzero(a[k : k + 2048] @ b.T >= limit)
            i += k
            apart = ids[0][i] != ids[1][j]
            i, j = i[apart], j[apart]
            out.append((ids[0][i], copies[1][j]))
            if not alone:
                out.append((ids[1][j], copies[0][i]))
            for x, y in zip(ids[0][i].tolist(), ids[1][j].tolist(), strict=True):
                x, y = top(x), top(y)
                if x != y:
                    group[max(x, y)] = min(x, y)
        found, back = np.unique(np.concatenate([o[0] for o in out]), return_inverse=True)
        if not len(found):
            return empty
        sums = np.bincount(back, weights=np.concatenate([o[1] for o in out])).astype(np.int64)
        return pa.table([pa.array(found), pa.array(sums), pa.array([top(x) for x in found.tolist()])], schema=schema)
    return run


def embedding_duplicates(spark: SparkSession, embeddings: DataFrame, cosine: float = 0.98,
                         id_column: str = "vec_id", vector_column: str = "embedding",
                         label_column: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine reaches the threshold, in double precision.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept`` (it is that smallest one).

    Vectors of one direction take part once and count as often as they occur, so copies and multiples
    of a vector cost no pairs. Vectors
    that are null, empty or zero or hold null, infinite or undefined numbers link with nothing, nor do
    those without a label or of another length than the label's others. A row without an id is kept.
    """
    space = Workspace(spark, "embedding-duplicates")
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"),
                             F.transform(vector_column, lambda v: v.cast("double") + 0.0).alias("raw"))
    norm = F.sqrt(F.aggregate("raw", F.lit(0.0), lambda s, v: s + v * v))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("raw") > 0)
              & F.forall("raw", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & (norm > 0) & (norm < float("inf")))
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    direction = F.transform("raw", lambda v: F.rint(v / F.col("norm") / _STEP) * _STEP + 0.0)
    rows = rows.withColumn("usable", usable).withColumn("norm", norm).withColumn(
        "direction", F.when(F.col("usable"), direction))
    classes = space.write(
        rows.where("usable").groupBy("label", "direction")
        .agg(F.min_by(F.struct("raw", "norm"), "vec_id").alias("first"), F.min("vec_id").alias("vec_id"),
             F.count("*").alias("copies"))
        .withColumn("vector", F.transform("first.raw", lambda v: v / F.col("first.norm"))).drop("first"), "classes")
    members = space.write(classes.select(
        "vec_id", "copies", "vector", F.xxhash64("label", F.size("vector")).alias("node"),
        F.lit(1.0).alias("distance")), "members-0")
    # Each tree node: its parent, centre and covering radius; the root is the unit ball.
    tree = members.groupBy("node").agg(F.max(F.size("vector")).alias("width")).select(
        "node", F.lit(None).cast("long").alias("parent"),
        F.array_repeat(F.lit(0.0), F.col("width")).alias("centre"), F.lit(1.0).alias("radius"))
    levels, step = [space.write(tree, "tree-0")], 0
    while True:
        large = members.groupBy("node").agg(F.count("*").alias("size"), F.max("distance").alias("radius")).where(
            (F.col("size") > LEAF) & (F.col("radius") > _SLACK)).select("node")
        spread = F.xxhash64("vec_id", F.lit(step))
        centres = space.write(
            members.join(large, "node", "left_semi").groupBy("node", F.pmod(spread, F.lit(FAN)).alias("slot"))
            .agg(F.min_by("vector", spread).alias("vector"))
            .select("node", F.xxhash64("node", "slot", F.lit(step)).alias("child"), "vector"), f"centres-{step}")
        if centres.isEmpty():
            break
        step += 1
        offered = centres.groupBy("node").agg(F.collect_list(F.struct("child", "vector")).alias("centres"))
        members = space.write(
            members.join(offered, "node", "left").select("vec_id", "copies", "vector", "node", "distance", "centres")
            .mapInArrow(_descend, "vec_id long, copies long, vector array<double>, node long, distance double"),
            f"members-{step}")
        radii = members.groupBy("node").agg(F.max("distance").alias("radius"))
        levels.append(space.write(
            centres.select(F.col("child").alias("node"), F.col("node").alias("parent"), F.col("vector").alias("centre"))
            .join(radii, "node"), f"tree-{step}"))
        space.drop(f"members-{step - 1}", f"centres-{step - 1}")

    reach = float(np.sqrt(2 - 2 * cosine)) + _SLACK
    pairs = levels[0].select(F.col("node").alias("one"), F.col("node").alias("other"))
    for depth, level in enumerate(levels[1:], 1):
        # Nodes of the level above that were not split stay as they are.
        down = level.select("parent", "node", "centre", "radius")
        one, other = (pairs.select(side).distinct().join(down, F.col(side) == down.parent, "left").select(
            side, F.coalesce("node", side).alias(f"next_{side}"), F.col("centre").alias(f"centre_{side}"),
            F.col("radius").alias(f"radius_{side}")) for side in ("one", "other"))
        apart = F.sqrt(F.aggregate(F.zip_with("centre_one", "centre_other", lambda x, y: (x - y) * (x - y)),
                                   F.lit(0.0), lambda s, v: s + v))
        pairs = space.write(
            pairs.join(one, "one").join(other, "other")
            .where(F.coalesce(apart <= F.col("radius_one") + F.col("radius_other") + reach, F.lit(True)))
            .select(F.least("next_one", "next_other").alias("one"), F.greatest("next_one", "next_other").alias("other"))
            .distinct(), f"pairs-{depth}")
        if depth > 1:
            space.drop(f"pairs-{depth - 1}")
    keyed = members.select("vec_id", "copies", "vector", "node")
    sizes = members.groupBy("node").agg(F.count("*").alias("size"))
    sent = pairs.select(F.explode(F.array("one", "other")).alias("node")).join(sizes, "node").agg(F.sum("size")).first()[0] or 0
    rounds = 1 + sent // (COPIES * max(1, members.count()))
    parts = []
    for k in range(rounds):
        dealt = pairs.where(F.pmod(F.xxhash64("one", "other"), F.lit(rounds)) == k)
        sides = [dealt.join(keyed, F.col(side) == F.col("node")).select(
            *(F.col(c).alias(c) for c in ("one", "other", "vec_id", "copies", "vector"))) for side in ("one", "other")]
        parts.append(space.write(
            sides[0].groupBy("one", "other").cogroup(sides[1].groupBy("one", "other"))
            .applyInArrow(_search(cosine), "vec_id long, found long, near long"), f"found-{k}"))
    found = reduce(DataFrame.unionByName, parts)
    space.drop(f"members-{step}")
    labels = connected_components(space, found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")), "components")
    counts = found.groupBy("vec_id").agg(F.sum("found").alias("found"))
    groups = (classes.join(counts, "vec_id", "left").join(labels, F.col("vec_id") == labels.node, "left")
              .select("label", "direction", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "vec_id").alias("component")))
    result = rows.join(groups, ["label", "direction"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))
    return space.write(result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))),
                       "result")
