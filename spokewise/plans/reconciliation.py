"""Why reported revenue differs from the amounts that the sales feed delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.plans.cleansing import repair_sales_columns

AMOUNTS = ("feed_sales", "repair_change", "product_repeats", "customer_repeats", "reported_sales", "repeated_line_sales")


def _rows_per_key(dimension: DataFrame, key: str, name: str) -> DataFrame:
    return dimension.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{name}_key")).agg(F.count(F.lit(1)).alias(name))


def revenue_reconciliation(crm_sales_details: DataFrame, products: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Per order year, the steps from delivered amounts to the revenue in the sales fact.

    ``feed_sales + repair_change + product_repeats + customer_repeats`` equals ``reported_sales``,
    which is read from the fact itself, so a fact that lost or gained lines shows up as a difference.
    ``repeated_line_sales`` is what lines delivered more than once add; it is part of the other sums.

    Equal lines collapse first. What is left is added up per customer and year before customers are
    looked up, so a customer with very many lines, or lines without one, are a few rows by then.
    """
    lines = crm_sales_details.groupBy(*crm_sales_details.columns).agg(F.count(F.lit(1)).alias("copies"))
    repaired = lines.select("*", F.struct(*repair_sales_columns()).alias("silver"))

    def amount(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast("bigint")

    copies, matches = F.col("copies"), F.coalesce("product_rows", F.lit(1))
    known = repaired.select(
        F.year("silver.sls_order_dt").alias("order_year"), "sls_prd_key", "sls_cust_id", "copies",
        amount("sls_sales").alias("delivered"), amount("silver.sls_sales").alias("repaired"),
    ).join(_rows_per_key(products, "product_number", "product_rows"), F.col("sls_prd_key") == F.col("product_rows_key"), "left")
    per_customer = known.groupBy("order_year", "sls_cust_id").agg(
        F.sum(F.col("delivered") * copies).alias("feed_sales"),
        F.sum((F.col("repaired") - F.col("delivered")) * copies).alias("repair_change"),
        F.sum(F.col("repaired") * copies * (matches - 1)).alias("product_repeats"),
        F.sum(F.col("repaired") * copies * matches).alias("matched"),
        F.sum(F.col("repaired") * (copies - 1)).alias("repeated_line_sales"),
    ).join(_rows_per_key(customers, "customer_id", "customer_rows"), F.col("sls_cust_id") == F.col("customer_rows_key"), "left")
    explained = per_customer.withColumn("customer_repeats", F.col("matched") * (F.coalesce("customer_rows", F.lit(1)) - 1))
    reported = sales.groupBy(F.year("order_date").alias("order_year")).agg(F.sum("sales_amount").alias("reported_sales"))
    return (
        explained.select("order_year", *(name for name in AMOUNTS if name != "reported_sales"))
        .unionByName(reported, allowMissingColumns=True)
        .groupBy("order_year").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in AMOUNTS))
    )
