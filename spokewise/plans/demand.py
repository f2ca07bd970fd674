"""How many units of each product will be sold in the coming months, learnt from past sales."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.plans.retention import year_before
from spokewise.settings import shared_dir

MONTHS = 12
FEATURES = ("year_mean", "recent_mean", "same_month", "growth", "growth_ahead")


def monthly_units(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product and month of the dated silver lines whose product is known."""
    known = products.select(F.col("prd_key").alias("sls_prd_key")).distinct()
    lines = sales.where(F.col("sls_order_dt").isNotNull())
    units = lines.groupBy(F.col("sls_prd_key"), F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.coalesce(F.sum("sls_quantity"), F.lit(0)).alias("units")
    )
    return units.join(known, "sls_prd_key", "leftsemi").withColumnRenamed("sls_prd_key", "product_number")


def outlook(units: DataFrame, start: dt.date) -> DataFrame:
    """A row per product sold before ``start`` and month of the year from then on, described by earlier months alone."""
    day = F.lit(start)

    def sold(first: int, end: int) -> Column:
        """Units from ``first`` up to ``end`` months before the start."""
        during = (F.col("month") >= F.add_months(day, -first)) & (F.col("month") < F.add_months(day, -end))
        return F.coalesce(F.sum(F.when(during, F.col("units"))), F.lit(0)).cast("double")

    past = units.where(F.col("month") < day).groupBy("product_number").agg(
        (sold(12, 0) / 12).alias("year_mean"), (sold(3, 0) / 3).alias("recent_mean"),
        ((sold(12, 0) - sold(24, 12)) / 144).alias("growth"),
        F.array(*(sold(MONTHS - i, MONTHS - i - 1) for i in range(MONTHS))).alias("last_year"),
    )
    months = past.select("*", F.posexplode("last_year").alias("ahead", "same_month"))
    return months.select(
        "product_number", F.add_months(day, F.col("ahead")).alias("month"),
        *FEATURES[:-1], (F.col("growth") * (F.col("ahead") + 1)).alias("growth_ahead"),
    )


def demand_forecast(sales: DataFrame, products: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected and actual units per product and month in the year from ``cutoff``, the first day of a month.

    Takes cleansed sales lines and products. A linear model learns how the year before the cut-off
    followed from the months before it; later lines only enter ``actual``. Where that year teaches
    nothing, each product's monthly mean is its forecast.
    """
    if cutoff.day != 1:
        raise ValueError("the cut-off must be the first day of a month")
    shared_dir(sales.sparkSession)
    units = monthly_units(sales, products).checkpoint()
    before = units.where(F.col("month") < F.lit(cutoff))
    keys = ["product_number", "month"]
    training = outlook(before, year_before(cutoff)).join(before, keys, "left").select(
        *FEATURES, F.coalesce("units", F.lit(0)).cast("double").alias("label")
    )
    expected = F.col("year_mean")
    if training.agg(F.stddev("label")).head()[0]:
        assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = LinearRegression(fitIntercept=False, regParam=1e-3).fit(assemble.transform(training))
        expected = sum((F.lit(float(w)) * F.col(name) for name, w in zip(FEATURES, model.coefficients, strict=True)), F.lit(0.0))
    return outlook(units, cutoff).join(units, keys, "left").select(
        *keys, F.greatest(expected, F.lit(0.0)).alias("forecast"), F.coalesce("units", F.lit(0)).alias("actual")
    )
