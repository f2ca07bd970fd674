"""Incremental loads into the silver layer: new CRM customer records and new product
versions merged into the stored tables.

A merge writes the whole merged table as a new copy and then makes it the current one, so a failed
or stopped merge changes nothing, and repeating a merge gives the same rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import instant
from spokewise.operators.dedup import latest_per_key, newest_first
from spokewise.plans import cleansing
from spokewise.plans.loading import SILVER, read_layer
from spokewise.sources import schemas
from spokewise.sources.warehouse import Warehouse

CUSTOMERS, PRODUCTS = schemas.CRM_CUST_INFO, schemas.CRM_PRD_INFO


def load_customers(warehouse: Warehouse, crm_cust_info: DataFrame, as_of: dt.datetime) -> tuple:
    """Full load of the silver customer table from a batch of raw CRM records."""
    return warehouse.replace(SILVER, CUSTOMERS, cleansing.clean_customers(crm_cust_info, as_of))


def upsert_customers(warehouse: Warehouse, crm_cust_info: DataFrame, as_of: dt.datetime) -> tuple:
    """Merge a batch of raw CRM customer records into the stored silver customer table.

    New ids are inserted; for a known id the stored record is replaced when a batch record
    wins by the silver rule (newest create date, a NULL date counting as newest). Rerunning
    the same batch changes nothing, since the stored winner wins against it again.
    """
    batch = cleansing.standardise_customers(crm_cust_info).select("*", instant(as_of).alias(cleansing.STAMP))
    candidates = warehouse.read(SILVER, CUSTOMERS).unionByName(batch)
    record = [name for name in candidates.columns if name != cleansing.STAMP]
    # A record that arrives again keeps the time of its first load.
    distinct = candidates.groupBy(*record).agg(F.min(cleansing.STAMP).alias(cleansing.STAMP))
    return warehouse.replace(SILVER, CUSTOMERS, latest_per_key(distinct, ["cst_id"], newest_first("cst_create_date")))


def load_products(warehouse: Warehouse, crm_prd_info: DataFrame, as_of: dt.datetime) -> tuple:
    """Full load of the silver product table from a batch of raw product versions."""
    return warehouse.replace(SILVER, PRODUCTS, cleansing.clean_products(crm_prd_info, as_of))


_VERSION = ("prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", cleansing.SOURCE_KEY)


def merge_product_versions(warehouse: Warehouse, crm_prd_info: DataFrame, as_of: dt.datetime) -> tuple:
    """Merge newly arrived raw product versions into the stored silver product history.

    A version already stored is not added again: per distinct version the merged table
    holds as many copies as the larger of the stored and the incoming count, so rerunning
    a batch adds nothing while repeats inside one batch are kept. End dates are recomputed
    over the merged history.
    """
    stamp = cleansing.STAMP
    stored = warehouse.read(SILVER, PRODUCTS).select(*_VERSION, stamp, F.lit(1).alias("_s"), F.lit(0).alias("_b"))
    batch = cleansing.clean_products(crm_prd_info, as_of).select(*_VERSION, stamp, F.lit(0).alias("_s"), F.lit(1).alias("_b"))
    # A version that arrives again keeps the time of its first load.
    copies = F.greatest(F.sum("_s"), F.sum("_b"))
    counts = stored.unionByName(batch).groupBy(*_VERSION).agg(copies.alias("_n"), F.min(stamp).alias(stamp))
    versions = counts.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))))
    key = [F.col(name) for name in (cleansing.SOURCE_KEY, "prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line")]
    merged = versions.withColumn("prd_end_dt", cleansing.product_version_end(*key))
    return warehouse.replace(SILVER, PRODUCTS, merged.select(*schemas.published_columns(SILVER, PRODUCTS), cleansing.SOURCE_KEY))


def silver_customers_table(warehouse: Warehouse) -> DataFrame:
    return read_layer(warehouse, SILVER, CUSTOMERS)


def silver_products_table(warehouse: Warehouse) -> DataFrame:
    return read_layer(warehouse, SILVER, PRODUCTS)
