"""Approximate measures with stated error bounds, for dashboards over very large facts.

HyperLogLog++ sketches (``approx_count_distinct``) and Greenwald-Khanna quantile
summaries (``percentile_approx``) are mergeable, fixed-size aggregation buffers: each task
summarises its rows and only the sketches are shuffled, so the cost does not grow with
the number of distinct values the way an exact distinct count does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans.analysis import order_year
from spokewise.plans.exploration import dated
from spokewise.plans.star import Star

# Relative standard deviation asked of the distinct-count sketches. 0.0125 selects 2^13
# registers (standard error 1.106 / sqrt(8192), about 1.2%), so the promised 5% bound is
# more than four standard errors away; the next tighter size (rsd 0.01) doubles the registers.
DISTINCT_RSD = 0.0125
# Rank accuracy of the quantile summaries: the rank error is at most n / accuracy, here a
# tenth of the promised 0.01 * n, with summaries a tenth the size of Spark's default.
QUANTILE_ACCURACY = 1_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_order_count(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    return star.sales.agg(F.approx_count_distinct("order_number", rsd).cast("double").alias("order_estimate"))


def approx_customers_with_orders(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    lines = dated(star.sales).filter(F.col("customer_id").isNotNull())
    return lines.groupBy(order_year()).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customer_estimate")
    )


def approx_line_amount_quantiles(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    lines = dated(star.sales).filter(F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", list(QUANTILES), accuracy)
    per_year = lines.groupBy(order_year()).agg(q.alias("q"))
    return per_year.select(
        "order_year",
        F.col("q")[0].cast("int").alias("amount_p50"),
        F.col("q")[1].cast("int").alias("amount_p90"),
        F.col("q")[2].cast("int").alias("amount_p99"),
    )
