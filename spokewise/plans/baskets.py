"""Market baskets: which products customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of product numbers that share at least one order, with order counts and lift.

    ``sales`` has ``sls_ord_num`` and ``sls_prd_key``; lines of unknown products or without an
    order number don't take part. An order counts once for a pair, however many lines it has.
    ``lift`` tells how much more often the two meet than if products were bought independently.

    An order is reduced to its set of products before and after the shuffle. A set has at most as
    many members as the catalogue, which doesn't grow with sales, so an order with very many
    lines is no larger than others. Pairs are counted as they are made and never stored.
    """
    known = products.select(F.col("prd_key").alias("sls_prd_key")).distinct()
    lines = sales.where(F.col("sls_ord_num").isNotNull()).join(known, "sls_prd_key", "leftsemi")
    orders = lines.groupBy("sls_ord_num").agg(F.array_sort(F.collect_set("sls_prd_key")).alias("held"))
    each = orders.select(F.posexplode("held").alias("place", "product_a"), "held")
    later = F.slice("held", F.col("place") + 2, F.greatest(F.size("held"), F.lit(1)))
    pairs = each.select("product_a", F.explode(later).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    per_product = each.groupBy("product_a").agg(F.count(F.lit(1)).alias("orders_a"))
    other = per_product.select(F.col("product_a").alias("product_b"), F.col("orders_a").alias("orders_b"))
    total = orders.agg(F.count(F.lit(1)).alias("orders"))
    counted = together.join(per_product, "product_a").join(other, "product_b").join(F.broadcast(total))  # one row
    lift = F.col("orders_together") * F.col("orders").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
