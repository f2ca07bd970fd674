"""Feeds that change, break or arrive empty: answers stay current, and nothing stored is lost."""

import datetime as dt

import pytest

from spokewise.plans import jobs, loading, merges
from spokewise.sources import schemas
from spokewise.sources.warehouse import Warehouse

JULY, AUGUST = dt.datetime(2025, 7, 1), dt.datetime(2025, 8, 1)
CUSTOMERS = [(i, f"CU{i}", f"First{i}", "Last", "M", "F", dt.date(2020, 1, i)) for i in range(1, 21)]
PRODUCTS = [(1, "AA-BB-X1", "Old", 5, "M", dt.date(2020, 1, 1), None), (2, "AA-BB-X2", "New", 6, "R", dt.date(2021, 1, 1), None)]
SALE = ("SO1", "X2", 1, 20230101, 20230102, 20230103, 10, 1, 10)
FEEDS = {
    schemas.CRM_CUST_INFO: CUSTOMERS,
    schemas.CRM_PRD_INFO: PRODUCTS,
    schemas.CRM_SALES_DETAILS: [SALE],
    schemas.ERP_CUST_AZ12: [("CU1", dt.date(1990, 1, 1), "F")],
    schemas.ERP_LOC_A101: [("CU-1", "DE")],
    schemas.ERP_PX_CAT_G1V2: [("AA_BB", "Gear", "Bags", "No")],
}


def feed(spark, name, rows):
    return spark.createDataFrame(rows, schemas.BRONZE_DDL[name])


def write(spark, folder, name, rows):
    feed(spark, name, rows).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def feeds(spark, scratch):
    for name, rows in FEEDS.items():
        write(spark, scratch, name, rows)
    return scratch


def test_a_changed_feed_changes_the_answer(spark, feeds):
    assert jobs.total_sales(spark, feeds).head()[0] == 10
    write(spark, feeds, schemas.CRM_SALES_DETAILS, [SALE] * 5)
    assert jobs.total_sales(spark, feeds).head()[0] == 50


def test_one_impossible_date_stops_only_what_reads_sales(spark, feeds):
    write(spark, feeds, schemas.CRM_SALES_DETAILS, [(*SALE[:3], 20230230, *SALE[4:])])
    statuses = {r.table_name: r.status for r in jobs.silver_load(spark, feeds).collect()}
    assert statuses.pop(schemas.CRM_SALES_DETAILS) == "failed" and set(statuses.values()) == {"ok"} and len(statuses) == 5
    assert jobs.dim_customers(spark, feeds).count() == 20 and jobs.dim_product(spark, feeds).count() == 2
    with pytest.raises(jobs.LoadFailed):
        jobs.total_sales(spark, feeds)


def sold_products(warehouse):
    star = loading.read_star(warehouse)
    return [r[0] for r in star.sales.join(star.products, "product_key").select("product_name").collect()]


def test_gold_relations_are_published_together_or_not_at_all(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    bronze = {name: feed(spark, name, rows) for name, rows in FEEDS.items()}
    loading.load_silver(warehouse, JULY, bronze)
    loading.publish_gold(warehouse, JULY, register=False)
    assert sold_products(warehouse) == ["New"]
    # An older product moves every key up by one, and the fact can't be built.
    older = (3, "AA-BB-X0", "Older", 5, "M", dt.date(2010, 1, 1), None)
    loading.load_silver(warehouse, JULY, bronze | {schemas.CRM_PRD_INFO: feed(spark, schemas.CRM_PRD_INFO, [*PRODUCTS, older])})
    warehouse.replace("silver", schemas.CRM_SALES_DETAILS, spark.createDataFrame([(1,)], "unrelated int"))
    audit = loading.publish_gold(warehouse, JULY, register=False).collect()
    assert {r.status for r in audit} == {"failed"} and len(audit) == 4
    assert sold_products(warehouse) == ["New"] and ("gold", schemas.FACT_SALES) in warehouse.errors


def test_a_repeated_merge_changes_nothing(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    merges.load_customers(warehouse, feed(spark, schemas.CRM_CUST_INFO, CUSTOMERS), JULY)
    merges.load_products(warehouse, feed(spark, schemas.CRM_PRD_INFO, PRODUCTS), JULY)
    before = [sorted(map(str, t(warehouse).collect())) for t in (merges.silver_customers_table, merges.silver_products_table)]
    merges.upsert_customers(warehouse, feed(spark, schemas.CRM_CUST_INFO, CUSTOMERS[:1]), AUGUST)
    merges.merge_product_versions(warehouse, feed(spark, schemas.CRM_PRD_INFO, PRODUCTS[:1]), AUGUST)
    reopened = Warehouse(spark, scratch)
    assert before == [sorted(map(str, t(reopened).collect())) for t in (merges.silver_customers_table, merges.silver_products_table)]


def test_a_failed_merge_loses_nothing(spark, scratch, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    merges.load_customers(warehouse, feed(spark, schemas.CRM_CUST_INFO, CUSTOMERS), JULY)
    broken = feed(spark, schemas.CRM_CUST_INFO, CUSTOMERS[:1])
    monkeypatch.setattr(merges, "latest_per_key", lambda df, *_: df.selectExpr("*", "raise_error('stopped') AS x").drop("cst_key").withColumnRenamed("x", "cst_key"))
    assert merges.upsert_customers(warehouse, broken, AUGUST)[2:] == ("failed", 20)
    assert merges.silver_customers_table(Warehouse(spark, scratch)).count() == 20


def test_an_empty_first_batch_can_be_read_and_merged(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    assert merges.load_customers(warehouse, feed(spark, schemas.CRM_CUST_INFO, []), JULY)[2:] == ("ok", 0)
    assert merges.load_products(warehouse, feed(spark, schemas.CRM_PRD_INFO, []), JULY)[2:] == ("ok", 0)
    assert merges.silver_customers_table(warehouse).count() == merges.silver_products_table(warehouse).count() == 0
    assert merges.upsert_customers(warehouse, feed(spark, schemas.CRM_CUST_INFO, CUSTOMERS), JULY)[3] == 20
    assert merges.merge_product_versions(warehouse, feed(spark, schemas.CRM_PRD_INFO, PRODUCTS), JULY)[3] == 2
