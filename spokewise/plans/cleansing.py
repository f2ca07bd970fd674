"""Bronze -> silver cleansing jobs, one per feed.

Each job is a pure DataFrame transform of one bronze table plus the load instant
``as_of``, stamped on every row as ``dwh_creation_date``. Row-wise repairs are a single
``select`` over the raw columns (every rule reads raw values, never another rule's
output), so they run as one narrow, code-generated stage. Only the customer jobs
(one record per id; the change history) and the product job (version end dates) shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import codes, dates
from spokewise.functions.numeric import trunc_div
from spokewise.operators.dedup import latest_per_key, newest_first
from spokewise.operators.history import validity_end

STAMP = "dwh_creation_date"
# Storage-only column of the silver product table: the raw product key, which groups the
# versions of one product history (the split key halves cannot always restore it).
SOURCE_KEY = "source_key"


def _stamp(as_of: dt.datetime):
    return dates.instant(as_of).alias(STAMP)


def standardise_customers(crm_cust_info: DataFrame) -> DataFrame:
    """Row-wise part of the customer job: trimmed names and decoded codes."""
    c = F.col
    return crm_cust_info.select(
        c("cst_id"),
        c("cst_key"),
        F.trim(c("cst_firstname")).alias("cst_firstname"),
        F.trim(c("cst_lastname")).alias("cst_lastname"),
        codes.marital_status(c("cst_marital_status")).alias("cst_marital_status"),
        codes.crm_gender(c("cst_gndr")).alias("cst_gndr"),
        c("cst_create_date"),
    )


def newest_customer_records(customers: DataFrame) -> DataFrame:
    """One record per ``cst_id`` (NULL ids form one group): the newest ``cst_create_date``,
    a NULL date counting as newer than any date."""
    return latest_per_key(customers, ["cst_id"], newest_first("cst_create_date"))


def clean_customers(crm_cust_info: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silver customers: newest record per id, names trimmed of spaces, marital status and
    gender decoded ('Married'/'Single', 'Male'/'Female', else 'N/A')."""
    newest = newest_customer_records(standardise_customers(crm_cust_info))
    return newest.select("*", _stamp(as_of))


def customer_history(crm_cust_info: DataFrame) -> DataFrame:
    """Change history of customers: every distinct cleaned record with its validity.

    A record is valid from its create date to the day before the next later one of the same
    customer (NULL ids being one customer); records of one date share their validity. Undated
    records never end. The newest records are current: the undated ones if there are any.

    Validity is worked out per customer and date, of which there are few even for an id that
    holds a large share of all records, and then joined to the records.
    """
    records = standardise_customers(crm_cust_info).distinct()
    created = F.col("cst_create_date")
    dates_of_customer = records.select("cst_id", "cst_create_date").distinct()
    undated = F.max(created.isNull()).over(Window.partitionBy("cst_id"))
    later = F.lead(created).over(Window.partitionBy("cst_id").orderBy(created.asc_nulls_last()))
    validity = dates_of_customer.select(
        F.col("cst_id").alias("_id"), created.alias("_from"), F.date_sub(later, 1).alias("valid_to"),
        (created.isNull() | (~undated & later.isNull())).alias("is_current"),
    )
    same = F.col("cst_id").eqNullSafe(F.col("_id")) & created.eqNullSafe(F.col("_from"))
    return records.join(validity, same).select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"), F.col("cst_gndr").alias("gender"),
        created.alias("valid_from"), "valid_to", "is_current",
    )


def clean_products(crm_prd_info: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silver product versions.

    ``cat_id`` is characters 1-5 of the raw key with '-' -> '_'; ``prd_key`` is character 7
    onward. NULL cost becomes 0; the product line is decoded case-sensitively. The source
    end date is discarded: each version ends the day before the next version of the same
    raw key starts. The raw key is kept as ``source_key`` so later merges can regroup the
    history; it is not part of the published table.
    """
    c = F.col
    raw_key = c("prd_key")
    cost = F.coalesce(c("prd_cost"), F.lit(0))
    line = codes.product_line(c("prd_line"))
    return crm_prd_info.select(
        c("prd_id"),
        F.replace(F.substring(raw_key, 1, 5), F.lit("-"), F.lit("_")).alias("cat_id"),
        F.substring(raw_key, 7, 2147483647).alias("prd_key"),
        c("prd_nm"),
        cost.alias("prd_cost"),
        line.alias("prd_line"),
        c("prd_start_dt"),
        product_version_end(raw_key, c("prd_start_dt"), c("prd_id"), c("prd_nm"), cost, line).alias("prd_end_dt"),
        _stamp(as_of),
        raw_key.alias(SOURCE_KEY),
    )


def product_version_end(raw_key, start, prd_id, name, cost, line):
    """End date of a product version within its raw key's history. Versions starting on
    the same day are ordered by id, name, cost and line (cleaned values), so a merge that
    only sees stored silver rows recomputes exactly the same ends."""
    return validity_end(raw_key, start, [prd_id, name, cost, line])


def repair_sales_columns(strict_dates: bool = True) -> list:
    """Silver sales columns as expressions over the raw bronze columns.

    Dates: NULL, 0 or not 8 digits give NULL, else ``YYYYMMDD``; an impossible 8-digit date
    fails the job when ``strict_dates``, else gives NULL. With raw amount s, quantity q and
    price p: amount is q*|p| when s is NULL, s <= 0 or s differs from a known q*p; quantity
    is s/p when q is NULL or <= 0; price is s/q when p is NULL or <= 0. Divisions use raw
    values, truncate toward zero and give NULL for a zero divisor.
    """
    c = F.col
    s, q, p = c("sls_sales"), c("sls_quantity"), c("sls_price")
    bad_amount = s.isNull() | (s <= 0) | (s != q * p)
    return [
        c("sls_ord_num"),
        c("sls_prd_key"),
        c("sls_cust_id"),
        dates.int_to_date(c("sls_order_dt"), strict_dates).alias("sls_order_dt"),
        dates.int_to_date(c("sls_ship_dt"), strict_dates).alias("sls_ship_dt"),
        dates.int_to_date(c("sls_due_dt"), strict_dates).alias("sls_due_dt"),
        F.when(bad_amount, q * F.abs(p)).otherwise(s).cast("int").alias("sls_sales"),
        F.when(q.isNull() | (q <= 0), trunc_div(s, p)).otherwise(q).cast("int").alias("sls_quantity"),
        F.when(p.isNull() | (p <= 0), trunc_div(s, q)).otherwise(p).cast("int").alias("sls_price"),
    ]


def clean_sales(crm_sales_details: DataFrame, as_of: dt.datetime, strict_dates: bool = True) -> DataFrame:
    """Silver sales: every line kept, dates parsed and measures repaired (no shuffle)."""
    return crm_sales_details.select(*repair_sales_columns(strict_dates), _stamp(as_of))


def clean_demographics(erp_cust_az12: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silver demographics: one upper-case leading 'NAS' removed from the id, birth dates
    after the ``as_of`` day nulled (no lower bound), gender decoded (else 'n/a')."""
    c = F.col
    cid = c("cid")
    return erp_cust_az12.select(
        F.when(cid.startswith("NAS"), F.substring(cid, 4, 2147483647)).otherwise(cid).alias("cid"),
        F.when(c("bdate") <= dates.day_of(as_of), c("bdate")).alias("bdate"),
        codes.erp_gender(c("gen")).alias("gen"),
        _stamp(as_of),
    )


def clean_locations(erp_loc_a101: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silver locations: every '-' removed from the id, country names standardised."""
    c = F.col
    return erp_loc_a101.select(
        F.replace(c("cid"), F.lit("-"), F.lit("")).alias("cid"),
        codes.country(c("cntry")).alias("cntry"),
        _stamp(as_of),
    )


def clean_categories(erp_px_cat_g1v2: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silver categories: the four columns copied exactly, plus the load stamp."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance", _stamp(as_of))
