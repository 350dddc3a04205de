"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.workspace import Workspace


def connected_components(space: Workspace, links: DataFrame, name: str) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; the component is its smallest node.

    Each round a node takes the smallest label among its own and its neighbours', then the label
    of that label, so chains shorten by half and stars finish at once. Labels are combined before
    they are shuffled, so a node with very many links is no burden. Every round is written to the
    shared folder, which keeps the lineage short. Without links the result is empty.
    """
    links = links.where("a <> b")
    edges = space.write(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), f"{name}-edges")
    labels = space.write(
        edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")),
        f"{name}-0")
    step = 0
    while True:
        near = (edges.join(labels, edges.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("seen")))
        closer = labels.join(near, labels.node == near.a, "left").select(
            "node", F.col("component").alias("before"),
            F.least("component", F.coalesce("seen", "component")).alias("mid"))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("beyond"))
        step += 1
        after = space.write(
            closer.join(jump, closer.mid == jump["at"], "left").select(
                "node", F.least("mid", F.coalesce("beyond", "mid")).alias("component"), "before"),
            f"{name}-{step}")
        moved = after.where("component <> before").limit(1).count()
        space.drop(f"{name}-{step - 1}")
        labels = after.select("node", "component")
        if not moved:
            space.drop(f"{name}-edges")
            return labels
