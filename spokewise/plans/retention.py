"""How likely customers are to buy again, learnt from their past orders."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.settings import shared_dir

FEATURES = ("orders", "recent_orders", "products", "spend", "days_since_last", "days_since_first", "order_gap")


def year_before(day: dt.date) -> dt.date:
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def buying_behaviour(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per customer with a dated line before ``cutoff``, described by those lines alone."""
    day = F.lit(cutoff)
    lines = sales.where(F.col("customer_id").isNotNull() & (F.col("order_date") < day))
    recent = F.when(F.col("order_date") >= F.lit(year_before(cutoff)), F.col("order_number"))
    totals = lines.groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("n_orders"),
        F.count_distinct(recent).alias("n_recent"),
        F.count_distinct("product_key").alias("n_products"),
        F.coalesce(F.sum(F.greatest("sales_amount", F.lit(0))), F.lit(0)).alias("spent"),
        F.datediff(day, F.max("order_date")).alias("since_last"),
        F.datediff(day, F.min("order_date")).alias("since_first"),
    )
    # Counts and amounts are skewed, so their logarithms enter the model.
    return totals.select(
        "customer_id",
        F.log1p("n_orders").alias("orders"), F.log1p("n_recent").alias("recent_orders"), F.log1p("n_products").alias("products"),
        F.log1p("spent").alias("spend"), F.log1p("since_last").alias("days_since_last"), F.log1p("since_first").alias("days_since_first"),
        F.log1p((F.col("since_first") - F.col("since_last")) / F.greatest("n_orders", F.lit(1))).alias("order_gap"),
    )


def buyers_in_year_from(sales: DataFrame, start: dt.date) -> DataFrame:
    """Customers with a line dated in the year from ``start`` on, marked ``bought``."""
    bought = sales.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.add_months(F.lit(start), 12)))
    return bought.where("customer_id IS NOT NULL").select("customer_id", F.lit(True).alias("bought")).distinct()


def repeat_purchase_scores(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer with a line before ``cutoff``: the chance of buying in the year from then on, and whether they did.

    ``sales`` is the sales fact. The model learns from the year before the cut-off: how customers
    behaved until that year began, and who then bought during it. Later lines only enter ``bought``.
    If all of them bought, or none did, that share is everyone's score; without customers to learn
    from it is 0.5.
    """
    shared_dir(sales.sparkSession)
    start = year_before(cutoff)

    def labelled(day: dt.date) -> DataFrame:
        behaviour = buying_behaviour(sales, day).join(buyers_in_year_from(sales, day), "customer_id", "left")
        return behaviour.withColumn("bought", F.coalesce("bought", F.lit(False)))

    # Buyers of the training year are by definition lines before the cut-off.
    training = labelled(start).select(*FEATURES, F.col("bought").cast("double").alias("label")).checkpoint()
    known, share = training.agg(F.count(F.lit(1)), F.avg("label")).head()
    scored = labelled(cutoff)
    if not known or share in (0.0, 1.0):
        return scored.select("customer_id", F.lit(share if known else 0.5).cast("double").alias("score"), "bought")
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(assemble.transform(training))
    odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        odds += F.lit(float(weight)) * F.col(name)
    return scored.select("customer_id", (1 / (1 + F.exp(-odds))).alias("score"), "bought")
