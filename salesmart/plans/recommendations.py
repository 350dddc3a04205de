"""Products that a customer has not bought yet and that similar customers buy.

Alternating least squares gives every customer and every product a short vector, whose product is high where
the customer is likely to buy. The best products are then found block by block: a block of customers meets a
block of products in one matrix product, so neither side has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import is_sale
from salesmart.operators.numbering import number_rows
from salesmart.session import store

CUSTOMERS_PER_BLOCK = 512
PRODUCTS_PER_BLOCK = 4096
# Few, strongly regularised dimensions: with weak tastes the order then nears that of the best sellers.
RANK = 8
ALPHA = 1.0
REGULARISATION = 1.0


def purchases(lines: DataFrame) -> DataFrame:
    """``customer_id, stock_code, invoices``: on how many sales each known customer bought each product."""
    sold = is_sale("invoice") & F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & (F.col("quantity") > 0)
    return lines.where(sold).groupBy("customer_id", "stock_code").agg(F.count_distinct("invoice").alias("invoices"))


def _best_of_blocks(k: int, width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The ``k`` best products of each product block for each customer, those already bought left out."""
        for batch in batches:
            for row in batch.itertuples():
                tastes = np.asarray(row.tastes, dtype=np.float32).reshape(len(row.users), -1)
                traits = np.asarray(row.traits, dtype=np.float32).reshape(len(row.items), -1)
                items = np.asarray(row.items)
                scores = tastes @ traits.T
                place = np.full(width, -1)
                place[items % width] = np.arange(len(items))
                bought = np.asarray(row.bought, dtype=np.int64)
                owner = np.repeat(np.arange(len(row.users)), row.sizes)
                here = bought // width == row.item_block
                scores[owner[here], place[bought[here] % width]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                values = np.take_along_axis(scores, best, axis=1)
                known = np.isfinite(values)
                yield pd.DataFrame({"user": np.repeat(row.users, best.shape[1])[known.ravel()],
                                    "item": items[best[known]], "score": values[known].astype(np.float64)})
    return run


def recommend_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """``customer_id, rank, stock_code, score``: up to ``k`` products for each customer with a sale, best first.

    No product that the customer has bought is among them, so who has bought everything gets none. The more
    invoices hold a product, the surer the model is that the customer wants it. Ties go to the smaller code.
    """
    bought = store(purchases(lines), "purchases")
    users = store(number_rows(bought.select("customer_id").distinct(), [F.col("customer_id")], "user", start=0), "users")
    items = store(number_rows(bought.select("stock_code").distinct(), [F.col("stock_code")], "item", start=0), "items")
    rated = store(bought.join(users, "customer_id").join(items, "stock_code").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.log1p("invoices").cast("float").alias("strength")), "rated")
    if rated.isEmpty():
        return bought.select("customer_id", F.lit(0).alias("rank"), "stock_code", F.lit(0.0).alias("score"))
    model = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=RANK, alpha=ALPHA,
                regParam=REGULARISATION, maxIter=10, seed=1).fit(rated)

    member = F.collect_list(F.struct("id", "features", "own"))
    own = rated.groupBy(F.col("user").alias("id")).agg(F.collect_list("item").alias("own"))
    user_blocks = model.userFactors.join(own, "id").groupBy(F.floor(F.col("id") / CUSTOMERS_PER_BLOCK).alias("b")).agg(
        member.alias("m")).select(F.col("m.id").alias("users"), F.flatten("m.features").alias("tastes"),
                                  F.flatten("m.own").alias("bought"), F.transform("m.own", F.size).alias("sizes"))
    item_blocks = model.itemFactors.groupBy(F.floor(F.col("id") / PRODUCTS_PER_BLOCK).alias("item_block")).agg(
        F.array_sort(F.collect_list(F.struct("id", "features"))).alias("m")).select(
        "item_block", F.col("m.id").alias("items"), F.flatten("m.features").alias("traits"))
    found = user_blocks.crossJoin(item_blocks).mapInPandas(
        _best_of_blocks(k, PRODUCTS_PER_BLOCK), "user long, item long, score double")
    order = Window.partitionBy("user").orderBy(F.col("score").desc(), "item")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(users, "user").join(items, "item").select("customer_id", "rank", "stock_code", "score")
