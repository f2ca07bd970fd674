"""Layer loads: CSV feeds, failure isolation, reruns, merges and the publish log."""

import datetime as dt

from pyspark.sql import functions as F

from spokewise.operators.keys import with_gap_free_key
from spokewise.plans import cleansing, merges
from spokewise.sources.tables import read_feed
from spokewise.sources.warehouse import Warehouse

AS_OF = dt.datetime(2025, 7, 1)


def write_feed(path, text):
    with open(path.replace("file:", ""), "w") as fh:
        fh.write(text)


def test_upsert_equals_full_cleanse_and_is_idempotent(spark, scratch, sf001):
    raw = read_feed(spark, sf001, "crm_cust_info")
    early = F.col("cst_create_date") <= F.lit(dt.date(2020, 12, 31))
    warehouse = Warehouse(spark, f"{scratch}/wh")
    merges.load_customers(warehouse, raw.filter(early), AS_OF)
    late = raw.filter(~F.coalesce(early, F.lit(False)))
    merges.upsert_customers(warehouse, late, AS_OF)
    merged = merges.silver_customers_table(warehouse)
    full = cleansing.clean_customers(raw, AS_OF)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    before = warehouse.row_count("silver", "crm_cust_info")
    merges.upsert_customers(warehouse, late, AS_OF)
    assert warehouse.row_count("silver", "crm_cust_info") == before
    assert merges.silver_customers_table(warehouse).exceptAll(full).count() == 0


def test_product_merge_equals_full_cleanse_and_is_idempotent(spark, scratch, odd):
    raw = read_feed(spark, odd, "crm_prd_info")
    early = F.col("prd_start_dt") < F.lit(dt.date(2019, 1, 1))
    warehouse = Warehouse(spark, f"{scratch}/wh")
    merges.load_products(warehouse, raw.filter(early), AS_OF)
    late = raw.filter(~F.coalesce(early, F.lit(False)))
    merges.merge_product_versions(warehouse, late, AS_OF)
    merges.merge_product_versions(warehouse, late, AS_OF)
    merged = merges.silver_products_table(warehouse)
    full = cleansing.clean_products(raw, AS_OF).drop(cleansing.SOURCE_KEY)
    assert merged.count() == raw.count()
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_gap_free_keys_match_a_global_row_number(spark, odd):
    sales = read_feed(spark, odd, "crm_sales_details")
    order = [F.col(c).asc_nulls_last() for c in sales.columns]
    keyed = with_gap_free_key(sales, order, "k", partitions=7)
    keys = sorted(r.k for r in keyed.select("k").collect())
    assert keys == list(range(1, sales.count() + 1))
    from pyspark.sql import Window

    expected = sales.select(F.row_number().over(Window.orderBy(*order)).alias("k"), *sales.columns)
    assert keyed.exceptAll(expected).count() == 0
