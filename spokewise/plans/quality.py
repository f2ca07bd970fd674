"""Data-quality reports over the feeds and the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import codes
from spokewise.plans.cleansing import repair_sales_columns


def duplicate_customer_records(crm_cust_info: DataFrame) -> DataFrame:
    """CRM customer ids (NULL ids as one group) that arrive on more than one row, with
    their number of rows and of distinct rows (all columns compared, NULLs equal).

    Two aggregations, both combined on the map side: identical rows collapse first, then
    the per-id totals are taken over the distinct rows.
    """
    distinct_rows = crm_cust_info.groupBy(*crm_cust_info.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct_rows.groupBy("cst_id").agg(
        F.sum("copies").alias("record_count"), F.count(F.lit(1)).alias("distinct_records")
    )
    return per_id.filter(F.col("record_count") > 1)


def orphan_sales_lines(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales lines whose product number or customer id has no dimension row
    (NULL keys included), as two rows ``unknown_product`` and ``unknown_customer``.

    Lines are counted per product number and per customer id first, so only one row per key
    looks for its dimension row, however many lines a key has.
    """

    def unmatched(reason: str, key: str, dimension: DataFrame, dimension_key: str) -> DataFrame:
        lines = sales.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("lines"))
        missing = lines.join(dimension.select(F.col(dimension_key).alias("key")), "key", "leftanti")
        return missing.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("line_count")).select(F.lit(reason).alias("reason"), "line_count")

    by_product = unmatched("unknown_product", "sls_prd_key", products, "product_number")
    return by_product.unionByName(unmatched("unknown_customer", "sls_cust_id", customers, "customer_id"))


REPAIR_RULES = ("order_date", "ship_date", "due_date", "amount", "quantity", "price")


def sales_repair_audit(crm_sales_details: DataFrame) -> DataFrame:
    """Per repair rule, the number of sales lines whose value the silver cleansing changed.

    The silver values are computed next to the raw ones in the same row, so this is one
    scan and one aggregation. A date counts when its raw integer is set but its date is
    NULL; a measure counts when it differs, NULL against a value counting as different.
    """
    both = crm_sales_details.select("*", F.struct(*repair_sales_columns(strict_dates=True)).alias("new"))
    columns = {
        "order_date": "sls_order_dt", "ship_date": "sls_ship_dt", "due_date": "sls_due_dt",
        "amount": "sls_sales", "quantity": "sls_quantity", "price": "sls_price",
    }
    checks = []
    for rule in REPAIR_RULES:
        raw, new = F.col(columns[rule]), F.col(f"new.{columns[rule]}")
        if rule.endswith("_date"):
            changed = raw.isNotNull() & new.isNull()
        else:
            changed = ~raw.eqNullSafe(new)
        checks.append(F.count_if(changed).alias(rule))
    counts = both.agg(*checks)
    return counts.unpivot([], list(REPAIR_RULES), "rule", "line_count")


def customer_source_mismatches(crm_cust_info: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer numbers that don't occur exactly once in the CRM and in both ERP tables, or
    whose gender differs between CRM and ERP; unknown genders never differ.

    Takes the raw CRM feed and the cleansed ERP tables. Each is counted per number on its own,
    so the three never multiply each other's rows.
    """

    def counted(rows: DataFrame, number: str, column: str, count: Column, gender: Column) -> DataFrame:
        said = [F.coalesce(F.max(gender == value), F.lit(False)).alias(f"{column}_{value}") for value in ("Male", "Female")]
        return rows.where(F.col(number).isNotNull()).groupBy(F.col(number).alias("customer_number")).agg(count.alias(column), *said)

    ids = F.count_distinct("cst_id") + F.max(F.col("cst_id").isNull().cast("int"))
    rows = F.count(F.lit(1))
    parts = [
        counted(crm_cust_info, "cst_key", "crm_customers", ids, codes.crm_gender(F.col("cst_gndr"))),
        counted(demographics, "cid", "demographics_rows", rows, F.col("gen")),
        counted(locations, "cid", "location_rows", rows, F.lit(None).cast("string")),
    ]
    merged = parts[0].unionByName(parts[1], True).unionByName(parts[2], True).groupBy("customer_number")
    counts = ["crm_customers", "demographics_rows", "location_rows"]
    genders = [f"{source}_{value}" for source in counts[:2] for value in ("Male", "Female")]
    found = merged.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in counts),
        *(F.coalesce(F.max(name), F.lit(False)).alias(name) for name in genders),
    )
    crm_male, crm_female, erp_male, erp_female = map(F.col, genders)
    conflict = (crm_male & erp_female) | (crm_female & erp_male)
    listed = found.select("customer_number", *counts, conflict.alias("gender_conflict"))
    once = (F.col(counts[0]) == 1) & (F.col(counts[1]) == 1) & (F.col(counts[2]) == 1)
    return listed.where(~once | F.col("gender_conflict"))
