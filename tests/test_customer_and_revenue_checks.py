"""Revenue reconciliation, duplicate customers, demand forecasts and set-aside feed lines.

All rows are made up for the tests.
"""

import datetime as dt
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from spokewise.plans import cleansing, demand, loading, reconciliation, star
from spokewise.sources import schemas
from spokewise.sources.warehouse import Warehouse

D = dt.date
AS_OF = dt.datetime(2025, 7, 1)


def test_reconciliation_explains_the_reported_revenue(spark):
    lines = [
        ("A", "P1", 1, 20200105, 0, 0, 10, 1, 10), ("A", "P1", 1, 20200105, 0, 0, 10, 1, 10),  # delivered twice
        ("B", "P2", 2, 20200301, 0, 0, -5, 2, 10),  # repaired to 20; two products and three customers match
        ("C", "P9", None, None, 0, 0, None, None, None), ("D", None, 1, 20210101, 0, 0, 7, 1, 7),
    ]
    feed = spark.createDataFrame(lines, schemas.BRONZE_DDL[schemas.CRM_SALES_DETAILS])
    products = spark.createDataFrame([(1, "P1"), (2, "P2"), (3, "P2"), (4, None)], "product_key bigint, product_number string")
    customers = spark.createDataFrame([(1,), (2,), (2,), (2,), (None,)], "customer_id bigint")
    fact = star.fact_sales(cleansing.clean_sales(feed, AS_OF), products, customers)
    found = reconciliation.revenue_reconciliation(feed, products, customers, fact)
    assert {tuple(row) for row in found.collect()} == {
        (2020, 15, 25, 20, 80, 140, 10), (2021, 7, 0, 0, 0, 7, 0), (None, 0, 0, 0, 0, 0, 0),
    }


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def growing_sales(spark):
    """Four years of made-up lines of products that grow by different amounts, with a high season."""
    months = spark.range(48).select(F.add_months(F.lit(D(2021, 1, 1)), F.col("id").cast("int")).alias("sls_order_dt"), F.col("id").alias("n"))
    products = spark.range(1, 31).select(F.concat(F.lit("P"), "id").alias("sls_prd_key"), F.col("id").alias("p"))
    season = F.when(F.month("sls_order_dt") == 12, 40).otherwise(0)
    return months.join(products).select("sls_prd_key", "sls_order_dt", (F.col("n") * F.col("p") + season).cast("int").alias("sls_quantity"))


def test_forecast_follows_growth_and_ignores_what_came_later(spark):
    sales, cutoff = growing_sales(spark), D(2024, 1, 1)
    products = sales.where("sls_prd_key != 'P30'").select(F.col("sls_prd_key").alias("prd_key"))
    late = spark.createDataFrame([("P1", None, 5), (None, D(2022, 1, 1), 5)], "sls_prd_key string, sls_order_dt date, sls_quantity int")
    rows = demand.demand_forecast(sales.unionByName(late), products, cutoff).collect()
    assert len(rows) == 29 * 12 and {r.month for r in rows} == {D(2024, m, 1) for m in range(1, 13)}
    sold = {(r.sls_prd_key, r.sls_order_dt): r.sls_quantity for r in sales.collect()}
    assert all(r.actual == sold[(r.product_number, r.month)] and r.forecast >= 0 for r in rows)
    mean = {p: sum(sold[(p, D(2023, m, 1))] for m in range(1, 13)) / 12 for p in {r.product_number for r in rows}}
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    assert error < 0.2 * sum((mean[r.product_number] - r.actual) ** 2 for r in rows)
    earlier = demand.demand_forecast(sales.where(F.col("sls_order_dt") < F.lit(cutoff)), products, cutoff).collect()
    assert {(r.product_number, r.month): r.forecast for r in earlier} == pytest.approx({(r.product_number, r.month): r.forecast for r in rows})
    assert {r.actual for r in earlier} == {0}


def test_forecast_without_a_year_to_learn_from_is_the_mean(spark):
    sales = spark.createDataFrame([("P", D(2023, 12, 5), 24)], "sls_prd_key string, sls_order_dt date, sls_quantity int")
    products = spark.createDataFrame([("P",)], "prd_key string")
    assert {r.forecast for r in demand.demand_forecast(sales, products, D(2024, 1, 1)).collect()} == {2.0}
    assert demand.demand_forecast(sales.limit(0), products, D(2024, 1, 1)).count() == 0


FEED_FILES = {  # deliberately broken lines among good ones
    schemas.CRM_CUST_INFO: 'id,key,first,last,m,g,d\n1,K1,"A, ""b""",,M,F,2020-01-02\nx,K2,"two\nlines",B,M,F,2020-13-45\n3,K3,C,"",M,F,2020-13-45\n',
    schemas.CRM_PRD_INFO: "id,key,nm,cost,line,start,end\n1,AA-BB-C,Bike,5,R,2020-01-01,\n",
    schemas.CRM_SALES_DETAILS: "a,b,c,d,e,f,g,h,i\nS1,P,1,20200101,0,0, 7,1,7\nS2,P,1,20200101,0,0,7,x,7\nS2,P,1,20200101,0,0,7,x,7\n",
    schemas.ERP_CUST_AZ12: "cid,b,g\nN1,1980-01-01,M\n",
    schemas.ERP_LOC_A101: 'cid,cntry\nL1,US\nL2,"US, x",x\nL3\n,\n',
    schemas.ERP_PX_CAT_G1V2: "id,cat,sub,m\n",
}


def test_unreadable_lines_are_set_aside(spark, scratch):
    for feed, text in FEED_FILES.items():
        lines = spark.createDataFrame([(text.rstrip("\n"),)], "value string").coalesce(1)
        lines.write.text(f"{scratch}/feeds/{feed}.csv")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    for _ in range(2):  # a rerun adds nothing
        audit = loading.load_readable_lines(warehouse, f"{scratch}/feeds").collect()
    assert [(r.status, r.row_count) for r in audit] == [("ok", n) for n in (1, 1, 1, 1, 2, 0)]
    found = loading.quarantine(Warehouse(spark, warehouse.root)).collect()
    sales = (schemas.CRM_SALES_DETAILS, "sls_quantity", "x", "S2,P,1,20200101,0,0,7,x,7")
    assert sorted(map(tuple, found), key=str) == sorted([
        (schemas.CRM_CUST_INFO, "cst_id", "x", 'x,K2,"two\nlines",B,M,F,2020-13-45'),
        (schemas.CRM_CUST_INFO, "cst_create_date", "2020-13-45", '3,K3,C,"",M,F,2020-13-45'),
        sales, sales,
        (schemas.ERP_LOC_A101, None, None, 'L2,"US, x",x'), (schemas.ERP_LOC_A101, None, None, "L3"),
    ], key=str)
    assert tuple(loading.read_layer(warehouse, "bronze", schemas.CRM_CUST_INFO).first()) == (1, "K1", 'A, "b"', None, "M", "F", D(2020, 1, 2))
    assert loading.read_layer(warehouse, "bronze", schemas.CRM_SALES_DETAILS).first().sls_sales == 7
    loading.load_bronze(warehouse, f"{scratch}/feeds")  # replaces what it can read whole, here products, demographics and categories
    assert len(loading.quarantine(warehouse).collect()) == 6
    spark.createDataFrame([("cid,cntry\nL1,US",)], "value string").coalesce(1).write.mode("overwrite").text(f"{scratch}/feeds/{schemas.ERP_LOC_A101}.csv")
    loading.load_bronze(warehouse, f"{scratch}/feeds")
    assert schemas.ERP_LOC_A101 not in {r.table_name for r in loading.quarantine(warehouse).collect()}
