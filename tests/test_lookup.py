"""A lookup keeps its tasks even when one key, or none at all, stands on most lines."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from salesmart.operators.lookup import frequent_values, join_lookup


def test_frequent_keys_are_spread_over_tasks(spark):
    key = F.when(F.col("id") % 10 < 6, 5).when(F.col("id") % 10 < 8, None).otherwise(F.col("id"))
    lines = spark.range(0, 80000, numPartitions=8).select(key.alias("k"), F.col("id").alias("line"))
    lookup = spark.range(0, 80000, 3).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v")).union(
        spark.createDataFrame([(5, 10)], "k long, v long"))
    frequent = frequent_values(lines, "k")
    assert frequent == [5]
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        joined = join_lookup(lines, lookup, "k", frequent)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sorted(map(tuple, joined.collect()), key=lambda r: r[1]) == sorted(
            map(tuple, lines.join(lookup, "k", "left").collect()), key=lambda r: r[1])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(sizes) == 8 and max(sizes) < 2 * statistics.median(sizes)
    assert join_lookup(lines, lookup, "k", []).where("v is not null").count() == joined.where("v is not null").count()
