"""How likely each customer is to buy again soon, learned from an earlier cut of the same sales."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import is_sale

FEATURES = ["invoices", "since_last", "since_first", "pace"]


def _at(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def _months_from(day: dt.date, months: int) -> dt.date:
    """The first day of the month that many months away from the day's own."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def buying_history(lines: DataFrame, cutoff: dt.date, until: dt.date) -> DataFrame:
    """What each customer did before ``cutoff``, and whether they bought from then until before ``until``.

    One row per customer with a dated sale before the cutoff. Counts and days are on a log scale, as a tenth
    invoice says less than a second one. Later lines only decide ``returned``.
    """
    when, before = F.col("invoice_date"), F.col("invoice_date") < _at(cutoff)
    days = lambda first: F.datediff(F.lit(cutoff), F.to_date(first))
    rows = lines.where(is_sale("invoice") & F.col("customer_id").isNotNull() & (when < _at(until)))
    history = rows.groupBy("customer_id").agg(
        F.count_distinct(F.when(before, F.col("invoice"))).alias("n"), F.max(F.when(before, when)).alias("last"),
        F.min(F.when(before, when)).alias("first"), (F.max(when) >= _at(cutoff)).alias("returned"))
    return history.where("n > 0").select(
        "customer_id", "returned", F.log1p("n").alias("invoices"), F.log1p(days("last")).alias("since_last"),
        F.log1p(days("first")).alias("since_first"), F.log1p(30 * F.col("n") / (days("first") + 30)).alias("pace"))


def return_probability(lines: DataFrame, cutoff: dt.date, months: int = 6) -> DataFrame:
    """``customer_id, returned, probability`` for every customer with a dated sale before ``cutoff``.

    ``cutoff`` is the first day of a month. The probability of buying in the ``months`` after it comes from a logistic
    regression that was fitted to the same question asked ``months`` earlier, so no later line has a part in it.
    If all customers, or none, returned at that time, or there were none, everyone gets the same probability.
    """
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    earlier = buying_history(lines, _months_from(cutoff, -months), cutoff)
    known = {r["returned"]: r["count"] for r in earlier.groupBy("returned").count().collect()}
    asked = buying_history(lines, cutoff, _months_from(cutoff, months))
    if len(known) < 2:
        share = (known.get(True, 0) + 1) / (sum(known.values()) + 2)
        return asked.select("customer_id", "returned", F.lit(share).alias("probability"))
    model = LogisticRegression(labelCol="label", regParam=0.001, maxIter=50).fit(
        assemble.transform(earlier.withColumn("label", F.col("returned").cast("double"))))
    # The fitted model keeps a summary with the session in it, which cannot be sent to tasks. Its weights can.
    margin = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist(), strict=True):
        margin += F.col(name) * weight
    return asked.select("customer_id", "returned", (1 / (1 + F.exp(-margin))).alias("probability"))
