"""Exact k-means over vectors that are stored by blocks of dimensions.

Vectors become integers, so every distance and every centroid is exact and no order of adding matters. A
tile holds one block of dimensions of some thousand vectors. Each tile meets only its slice of the centroids
and gives partial distances; those of one set of vectors are added up, and the nearest centroid wins. Then
each block sums its own part of the new centroids. Only these sums come to the driver: clusters times
dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.workspace import Workspace

#: Dimensions in a tile.
BLOCK = 16
#: Largest size of an integer component for which no squared distance passes 64 bits.
LARGEST = 1 << 27


def _whole(vector: Column, dimensions: int, scale: int) -> Column:
    """The vector's components as integers, or null if it is no finite vector of that many dimensions."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(scale * x.cast("double")) <= LARGEST, F.lit(False)))
    return F.when((F.size(vector) == dimensions) & usable,
                  F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("int")))


def _tiles(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``part, block, ids, tile``: the vectors of one Arrow batch by blocks; ``ids`` stands in the first block."""
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
            ids = pa.ListArray.from_arrays(pa.array([0, len(matrix)], pa.int32()), batch["vec_id"])
            for block, first in enumerate(range(0, dimensions, BLOCK)):
                tile = np.ascontiguousarray(matrix[:, first : first + BLOCK], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([block], pa.int32()), ids if block == 0 else pa.nulls(1, ids.type),
                     pa.array([tile.tobytes()], pa.binary())], ["part", "block", "ids", "tile"])
            part += 1

    return vectors.mapInArrow(cut, f"part bigint, block int, ids array<{id_type}>, tile binary")


def _slice(centroids: np.ndarray, block: int) -> np.ndarray:
    return centroids[:, block * BLOCK : (block + 1) * BLOCK]


def _assign(tiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``part, nearest, distance``: for each set of vectors their closest centroids, ties to the first."""
    clusters = len(centroids)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, None
        packed = lambda: pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([total.tobytes()], pa.binary())], ["part", "distances"])
        for batch in batches:
            for at, block, tile in zip(*(batch[name].to_pylist() for name in ("part", "block", "tile")), strict=True):
                own = _slice(centroids, block)
                x = np.frombuffer(tile, np.int32).reshape(-1, own.shape[1]).astype(np.int64)
                distances = (x * x).sum(axis=1)[:, None] - 2 * (x @ own.T) + (own * own).sum(axis=1)
                if at == part:  # blocks that lie together are added before they travel
                    total += distances
                    continue
                if part is not None:
                    yield packed()
                part, total = at, distances
        if part is not None:
            yield packed()

    def nearest(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(d, np.int64) for d in group["distances"].to_pylist()).reshape(-1, clusters)
        best = total.argmin(axis=1)
        return pa.table({"part": group["part"][:1],
                         "nearest": pa.array([best.astype(np.int32).tobytes()], pa.binary()),
                         "distance": pa.array([total[np.arange(len(best)), best].tobytes()], pa.binary())})

    partials = tiles.select("part", "block", "tile").mapInArrow(partial, "part bigint, distances binary")
    return partials.groupBy("part").applyInArrow(nearest, "part bigint, nearest binary, distance binary")


def _move(tiles: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""
    clusters = len(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, tile, nearest in zip(*(batch[n].to_pylist() for n in ("block", "tile", "nearest")), strict=True):
                nearest = np.frombuffer(nearest, np.int32)
                x = np.frombuffer(tile, np.int32).reshape(len(nearest), -1)
                total = sums.setdefault(block, np.zeros((clusters, x.shape[1] + 1), dtype=np.int64))
                np.add.at(total, nearest, np.column_stack([x, np.ones(len(x), dtype=np.int64)]))
        for block, total in sums.items():
            rows, columns = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, block, np.int32)), pa.array(rows.ravel().astype(np.int32)),
                 pa.array(columns.ravel().astype(np.int32)), pa.array(total.ravel())],
                ["block", "cluster", "place", "total"])

    joined = tiles.select("part", "block", "tile").join(assigned.select("part", "nearest"), "part")
    summed = joined.select("block", "tile", "nearest").mapInArrow(add, "block int, cluster int, place int, total bigint")
    totals = {(block, cluster, place): int(total) for block, cluster, place, total in summed.groupBy(
        "block", "cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()}
    moved = centroids.copy()
    for cluster in range(clusters):
        for dimension in range(centroids.shape[1]):
            block, place = divmod(dimension, BLOCK)
            count = totals[block, cluster, min(BLOCK, centroids.shape[1] - block * BLOCK)]
            if count:
                moved[cluster, dimension] = totals[block, cluster, place] // count
    return moved


def cluster_embeddings(spark: SparkSession, embeddings: DataFrame, clusters: int = 16, rounds: int = 3,
                       dimensions: int = 64, scale: int = 64, seed: str = "1") -> DataFrame:
    """Each vector with its cluster after ``rounds`` of moving the centroids.

    ``embeddings`` needs ``vec_id`` and ``embedding``. Components are taken as ``floor(scale * x)``. The
    vectors whose ids, behind the seed, have the smallest hashes are the first centroids.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``: the squared distance, its sums
    over the cluster and over all vectors, and the final centroid. Vectors that are null, of another
    length, or hold null, non-finite or huge components (over 2**27 when scaled, where distances pass 64 bits)
    are left out. Repeated rows each count, a row without an id never starts a centroid, and other columns
    are ignored. With fewer vectors than clusters there are fewer clusters, with none no rows.
    """
    space = Workspace(spark, "centroids")
    vectors = embeddings.select("vec_id", _whole(F.col("embedding"), dimensions, scale).alias("vector")).where(
        F.col("vector").isNotNull())
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where(F.col("vec_id").isNotNull()).orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, dimensions)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance bigint, cluster_inertia bigint, "
                                         "inertia bigint, centroid array<bigint>")
    tiles = space.write(_tiles(vectors, dimensions), "tiles")
    for _ in range(rounds):
        centroids = _move(tiles, _assign(tiles, centroids), centroids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][k].values, pa.array(np.frombuffer(batch["nearest"][k].as_py(), np.int32)),
                     pa.array(np.frombuffer(batch["distance"][k].as_py(), np.int64))], ["vec_id", "cluster", "distance"])

    members = tiles.where("block = 0").select("part", "ids").join(_assign(tiles, centroids), "part")
    members = space.write(members.select("ids", "nearest", "distance").mapInArrow(
        unpack, f"vec_id {id_type}, cluster int, distance bigint"), "members")
    final = spark.createDataFrame([(k, row) for k, row in enumerate(centroids.tolist())],
                                  "cluster int, centroid array<bigint>")
    total = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = members.groupBy("cluster").agg(total.alias("own"))
    whole = sums.agg(F.sum("own").alias("all"))
    about = F.broadcast(sums.crossJoin(whole).join(final, "cluster"))  # one row per cluster
    return members.join(about, "cluster").select(
        "vec_id", "cluster", "distance", F.col("own").try_cast("bigint").alias("cluster_inertia"),
        F.col("all").try_cast("bigint").alias("inertia"), "centroid")
