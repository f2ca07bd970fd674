"""Silver -> gold: the customer and product dimensions and the sales fact.

Joins are left outer equi-joins on one key; no key is assumed unique, so repeated ERP
or product rows multiply rows exactly as the warehouse rules say. Surrogate keys are
gap-free and numbered in parallel (see ``operators.keys``). Join strategies are left to
Spark: the product dimension and category lookup are small and fixed in size, so
adaptive execution broadcasts them at run time once their measured size is below the
broadcast threshold. Customers grow with the data: their dimension is built by sort-merge
joins, and the fact looks their ids up without moving sales lines (``operators.lookups``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import codes
from spokewise.operators.keys import with_gap_free_key
from spokewise.operators.lookups import with_matched_id

CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birth_date", "create_date",
)
PRODUCT_COLUMNS = (
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "sub_category", "maintenance", "cost", "product_line", "start_date",
)
FACT_COLUMNS = (
    "order_number", "product_key", "customer_id", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
)


@dataclass(frozen=True)
class Star:
    """The gold star schema: two dimensions and the sales fact."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    gender_fallback: bool = False,
    key_partitions: int | None = None,
) -> DataFrame:
    """Customer dimension: each silver customer with ERP birth date and country.

    Demographics and locations match when their ``cid`` equals ``cst_key`` exactly;
    duplicate ERP rows multiply the customer. ``customer_key`` numbers all rows 1..N by
    ``cst_id`` ascending, NULL last (ties broken by the remaining columns). Gender is the CRM gender; with ``gender_fallback`` an
    unknown CRM gender takes a known ERP gender instead.
    """
    # Customers without a number match nothing. They get different stand-ins for the join, which
    # spreads them over all tasks; the number itself still decides what matches.
    number = F.coalesce("cst_key", F.concat(F.lit("none-"), F.xxhash64(*customers.columns).cast("string")))
    cu = customers.withColumn("_spread", number).alias("cu")
    az = demographics.select(F.col("cid").alias("az_cid"), "bdate", F.col("gen").alias("erp_gen"))
    lo = locations.select(F.col("cid").alias("lo_cid"), "cntry")
    joined = (
        cu.join(az, (F.col("_spread") == F.col("az_cid")) & F.col("cst_key").isNotNull(), "left")
        .join(lo, (F.col("_spread") == F.col("lo_cid")) & F.col("cst_key").isNotNull(), "left")
    )
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
        F.col("erp_gen"),
    )
    # Ties on the id (ERP duplicates, NULL ids) are broken by the other columns in order,
    # the ERP gender last; the fallback variant is numbered exactly like the plain one.
    order = [F.col(c).asc_nulls_last() for c in (*CUSTOMER_COLUMNS[1:], "erp_gen")]
    keyed = with_gap_free_key(rows, order, "customer_key", key_partitions)
    if gender_fallback:
        fallback = F.coalesce(
            codes.known_gender(F.col("gender")), codes.known_gender(F.col("erp_gen")), F.lit(codes.CRM_UNKNOWN)
        )
        keyed = keyed.withColumn("gender", fallback)
    return keyed.select(*CUSTOMER_COLUMNS)


def dim_product(products: DataFrame, categories: DataFrame, key_partitions: int | None = None) -> DataFrame:
    """Product dimension: current versions (no end date) with category data.

    Categories match when ``id`` equals ``cat_id`` exactly (repeated ids multiply).
    ``product_key`` numbers rows 1..N by start date ascending with NULL last, then product
    number in code-point order.
    """
    current = products.filter(F.col("prd_end_dt").isNull())
    cat = categories.select(F.col("id").alias("cat_key"), "cat", "subcat", "maintenance")
    joined = current.join(cat, F.col("cat_id") == F.col("cat_key"), "left")
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    # Start date, then product number; remaining ties by the other columns in order.
    rest = [c for c in PRODUCT_COLUMNS[1:] if c not in ("start_date", "product_number")]
    order = [F.col(c).asc_nulls_last() for c in ("start_date", "product_number", *rest)]
    keyed = with_gap_free_key(rows, order, "product_key", key_partitions)
    return keyed.select(*PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact: every silver line with the product key and matched customer id.

    A line repeats once per current product row of its product number and per customer
    dimension row of its customer id; lines without a match stay once with NULL there.
    """
    prod = products.select(F.col("product_number").alias("_pn"), "product_key")
    with_product = sales.join(prod, F.col("sls_prd_key") == F.col("_pn"), "left")
    joined = with_matched_id(with_product, "sls_cust_id", customers, "customer_id", "_cid")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("_cid").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
