"""Exploration queries over the star schema: dimensions, measures, magnitudes and rankings.

Wherever a query joins the fact to a dimension, the fact is first aggregated per join key
(a partial, map-side-combined aggregation) and only the per-key totals are joined. The
join then sees one row per product or customer instead of one per sales line, which is
what keeps these queries cheap when the fact is many terabytes. A join to
``dim_customers`` repeats a customer's lines once per dimension row of its id; the
pre-aggregated totals are joined the same way, so the result is identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import completed_years
from spokewise.functions.numeric import mean_rounded
from spokewise.plans.star import Star


# -- shared building blocks ------------------------------------------------------------
def revenue_by_product_key(fact: DataFrame, *group: str) -> DataFrame:
    """Per product key (and ``group`` columns): revenue and line count."""
    return fact.groupBy("product_key", *group).agg(
        F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def with_product(per_product: DataFrame, products: DataFrame, *attrs: str) -> DataFrame:
    """Attach product attributes by ``product_key`` (unique in the dimension); unmatched
    keys, including NULL, get NULL attributes."""
    dim = products.select(F.col("product_key").alias("_pk"), *attrs)
    joined = per_product.join(dim, per_product["product_key"] == dim["_pk"], "left")
    return joined.drop("_pk")


def with_customer(per_customer: DataFrame, customers: DataFrame, *attrs: str) -> DataFrame:
    """Attach customer attributes by ``customer_id``: one output row per matching
    dimension row (none: NULL attributes)."""
    dim = customers.select(F.col("customer_id").alias("_cid"), *attrs)
    joined = per_customer.join(dim, per_customer["customer_id"] == dim["_cid"], "left")
    return joined.drop("_cid")


def dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def sorted_small(df: DataFrame, *order) -> DataFrame:
    """Order a result that has one row per value of a small dimension (country, category,
    gender, year, month, band, segment) in a single task. Its input is already reduced by
    partial aggregation, and a global sort would first run a job to sample range bounds."""
    return df.coalesce(1).orderBy(*order)


# -- dimensions --------------------------------------------------------------------------
def distinct_countries(star: Star) -> DataFrame:
    return star.customers.select("country").distinct()


def distinct_categories(star: Star) -> DataFrame:
    return star.products.select("category").distinct()


def customers_by_country(star: Star) -> DataFrame:
    counts = star.customers.groupBy("country").agg(F.count("customer_key").alias("total_cust"))
    return sorted_small(counts, F.desc("total_cust"))


def customers_by_gender(star: Star) -> DataFrame:
    counts = star.customers.groupBy("gender").agg(F.count("customer_key").alias("total_cust"))
    return sorted_small(counts, F.desc("total_cust"))


def products_by_category(star: Star) -> DataFrame:
    counts = star.products.groupBy("category").agg(F.count("product_key").alias("total_product"))
    return sorted_small(counts, F.desc("total_product"))


def average_cost_by_category(star: Star) -> DataFrame:
    means = star.products.groupBy("category").agg(mean_rounded(F.col("cost"), 2).alias("average_cost"))
    return sorted_small(means, F.desc_nulls_last("average_cost"))


# -- dates ---------------------------------------------------------------------------------
def order_date_range(star: Star) -> DataFrame:
    """First and last order date and the completed years between them."""
    bounds = star.sales.agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    return bounds.select(
        "first_order", "last_order",
        completed_years(F.col("first_order"), F.col("last_order")).alias("span_years"),
    )


def birth_date_range(star: Star) -> DataFrame:
    return star.customers.agg(F.min("birth_date").alias("oldest"), F.max("birth_date").alias("youngest"))


# -- measures ------------------------------------------------------------------------------
def total_sales(star: Star) -> DataFrame:
    return star.sales.agg(F.sum("sales_amount").alias("total_sales"))


def items_sold(star: Star) -> DataFrame:
    return star.sales.agg(F.sum("quantity").alias("item_count"))


def average_price(star: Star) -> DataFrame:
    """Unweighted mean line price, unrounded."""
    return star.sales.agg(F.avg(F.col("price").cast("double")).alias("avg_price"))


def order_line_count(star: Star) -> DataFrame:
    return star.sales.agg(F.count("order_number").alias("total_orders"))


def order_count(star: Star) -> DataFrame:
    return star.sales.agg(F.count_distinct("order_number").alias("total_orders"))


def product_count(star: Star) -> DataFrame:
    return star.products.agg(F.count_distinct("product_key").alias("product_count"))


def customer_count(star: Star) -> DataFrame:
    return star.customers.agg(F.count("customer_id").alias("customer_count"))


def ordering_customer_count(star: Star) -> DataFrame:
    return star.sales.agg(F.count_distinct("customer_id").alias("customers_with_orders"))


KPI_NAMES = (
    "Total_sales", "Total_qty", "Avg_price", "Order_count", "Distinct_order_count",
    "Product_count", "Customer_count", "Customers_with_orders",
)


def kpi_summary(star: Star) -> DataFrame:
    """Eight headline measures as (measure_name, measure_value decimal(38,2)) rows.

    One aggregation per input table (the fact is scanned once for its six measures); each
    one-row result is unpivoted into name/value rows and the rows are unioned.
    """
    value = "decimal(38,2)"
    fact = star.sales.agg(
        F.sum("sales_amount").cast(value).alias("Total_sales"),
        F.sum("quantity").cast(value).alias("Total_qty"),
        mean_rounded(F.col("price"), 2).cast(value).alias("Avg_price"),
        F.count("order_number").cast(value).alias("Order_count"),
        F.count_distinct("order_number").cast(value).alias("Distinct_order_count"),
        F.count_distinct("customer_id").cast(value).alias("Customers_with_orders"),
    )
    products = star.products.agg(F.count_distinct("product_key").cast(value).alias("Product_count"))
    customers = star.customers.agg(F.count("customer_id").cast(value).alias("Customer_count"))
    parts = [df.unpivot([], df.columns, "measure_name", "measure_value") for df in (fact, products, customers)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- magnitudes ----------------------------------------------------------------------------
def revenue_by_category(star: Star) -> DataFrame:
    per_product = revenue_by_product_key(star.sales)
    joined = with_product(per_product, star.products, "category")
    totals = joined.groupBy("category").agg(F.sum("revenue").alias("total_revenue"))
    return sorted_small(totals, F.desc_nulls_first("total_revenue"))


def revenue_by_customer(star: Star) -> DataFrame:
    totals = star.sales.groupBy("customer_id").agg(F.sum("sales_amount").alias("sale_per_customer"))
    return totals.orderBy(F.desc_nulls_first("sale_per_customer"))


def order_lines_by_country(star: Star) -> DataFrame:
    """Order lines (not units) per customer country; a customer with two dimension rows
    counts its lines twice."""
    per_customer = star.sales.groupBy("customer_id").agg(F.count("order_number").alias("lines"))
    joined = with_customer(per_customer, star.customers, "country")
    totals = joined.groupBy("country").agg(F.sum("lines").alias("order_count"))
    return sorted_small(totals, F.desc("order_count"))


# -- rankings ------------------------------------------------------------------------------
def revenue_by_product_name(star: Star) -> DataFrame:
    """Revenue per product name (distinct products sharing a name merge; unmatched lines
    form the NULL name)."""
    per_product = revenue_by_product_key(star.sales)
    joined = with_product(per_product, star.products, "product_name")
    return joined.groupBy("product_name").agg(F.sum("revenue").alias("total_revenue"))


def top_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue, a NULL total ranking first."""
    ranked = revenue_by_product_name(star).orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("product_name"))
    return ranked.limit(n)


def top_products_ranked(star: Star, n: int = 5) -> DataFrame:
    """``top_products`` with a 1..n rank; tied totals take consecutive ranks."""
    top = top_products(star, n)
    # The window runs over at most n rows, after the distributed top-n.
    order = Window.orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("product_name"))
    return top.select("product_name", "total_revenue", F.row_number().over(order).alias("rank"))


def bottom_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest revenue, a NULL total ranking last."""
    ranked = revenue_by_product_name(star).orderBy(F.asc_nulls_last("total_revenue"), F.asc_nulls_last("product_name"))
    return ranked.limit(n)
