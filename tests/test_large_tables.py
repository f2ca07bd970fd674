"""Plans and files that keep work per task, and rows moved, from growing with the tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from spokewise.operators.distinct import large_groups, with_distinct_counts
from spokewise.operators.lookups import with_matched_id
from spokewise.plans import analysis, star
from spokewise.sources import schemas
from spokewise.sources.warehouse import Warehouse
from spokewise.streaming import ingest, revenue


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_matched_ids_equal_a_left_join(spark):
    ids = [-65, -64, -1, 0, 1, 63, 64, 2**62, -(2**63), None]
    rows = spark.createDataFrame([(i, n) for n, i in enumerate([*ids, 5, 1])], "a bigint, n int")
    others = spark.createDataFrame([(i,) for i in [*ids, 1, 1, -64, None, 7]], "b bigint")
    got = with_matched_id(rows, "a", others, "b", "match").select("a", "n", "match").collect()
    want = rows.join(others, F.col("a") == F.col("b"), "left").select("a", "n", "b").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, map(tuple, want)))


def test_sales_lines_are_not_shuffled_for_their_customers(spark):
    sales = spark.range(1000).select(
        F.lit("o").alias("sls_ord_num"), F.lit("p").alias("sls_prd_key"), F.col("id").alias("sls_cust_id"),
        *(F.lit(dt.date(2024, 1, 1)).alias(f"sls_{day}_dt") for day in ("order", "ship", "due")),
        *(F.lit(1).alias(f"sls_{figure}") for figure in ("sales", "quantity", "price")),
    )
    products = spark.createDataFrame([("p", 1)], "product_number string, product_key bigint")
    customers = spark.range(0, 3_000_000, 2).select(F.col("id").alias("customer_id"))
    fact = star.fact_sales(sales, F.broadcast(products), customers)
    assert fact.where("customer_id IS NOT NULL").count() == 500 and fact.count() == 1000
    assert "SortMergeJoin" not in physical_plan(fact)


def test_running_revenue_keeps_few_state_partitions(spark, scratch):
    line = "h\nSO1,P,1,20240105,20240106,20240107,10,1,10"
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(f"{scratch}/in/a")
    stream = ingest.feed_stream(spark, f"{scratch}/in/*/*.txt", schemas.CRM_SALES_DETAILS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = revenue.start_revenue_by_year(stream, warehouse := Warehouse(spark, f"{scratch}/w"), f"{scratch}/c")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] <= revenue.STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert [tuple(row) for row in revenue.read_revenue_by_year(warehouse).collect()] == [(2024, 10, 1)]


def test_distinct_counts_use_more_tasks_for_more_rows(spark):
    rows = [(key, n % 5 if n % 4 else None, f"o{n % 7}", n) for n in range(60) for key in (1, 2, None)] + [(3, None, None, None)]
    lines = spark.createDataFrame(rows, "k bigint, a bigint, b string, n bigint")
    totals = {"total": F.sum("n"), "first": F.min("n")}
    few, many = (with_distinct_counts(lines, "k", {"as": "a", "bs": "b"}, totals, len(rows), rows_per_task=n) for n in (1000, 10))
    want = lines.groupBy("k").agg(F.count_distinct("a"), F.count_distinct("b"), F.sum("n"), F.min("n"))
    assert sorted(map(str, map(tuple, many.collect()))) == sorted(map(str, map(tuple, want.collect())))
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))
    assert ", 19)" in physical_plan(many) and ", 19)" not in physical_plan(few)


def test_product_report_collects_no_values_before_they_are_sent_on(spark):
    line = ("o", 1, 7, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3), 5, 1, 5)
    sales = spark.createDataFrame([line], "order_number string, product_key bigint, customer_id bigint, order_date date, "
                                          "shipping_date date, due_date date, sales_amount int, quantity int, price int")
    products = spark.createDataFrame([(1, "P", "p", "c", "s", 2)], "product_key bigint, product_number string, product_name string, "
                                                                   "category string, sub_category string, cost int")
    report = analysis.product_report(star.Star(None, products, sales), dt.datetime(2025, 7, 1))
    assert [(row.total_orders, row.total_customers, row.total_sales_amount) for row in report.collect()] == [(1, 1, 5)]
    assert "Expand" not in physical_plan(report)


def test_customer_report_sends_each_value_on_once(spark):
    sales = spark.createDataFrame(
        [(f"o{n // 2}", n % 3, n % 2 or None, dt.date(2024, 1, 1 + n), 5, 1) for n in range(6)],
        "order_number string, product_key bigint, customer_id bigint, order_date date, sales_amount int, quantity int",
    )
    customers = spark.createDataFrame([(9, 1, "C", "a", "b", dt.date(1980, 1, 1))], "customer_key bigint, customer_id bigint, "
                                      "customer_number string, first_name string, last_name string, birth_date date")
    report = analysis.customer_report(star.Star(customers, None, sales), dt.datetime(2025, 7, 1))
    rows = {row.customer_key: (row.total_orders, row.total_products, row.total_sales_amount, row.last_order.day) for row in report.collect()}
    assert rows == {9: (3, 3, 15, 6), None: (3, 3, 15, 5)}
    assert "Expand" not in physical_plan(report)


def test_distinct_counts_send_each_row_once_unless_its_group_is_large(spark):
    rows = [(n // 3, n % 2, f"o{n % 5}", n) for n in range(300)] + [(key, n % 4, f"o{n}", n) for n in range(90) for key in (None, 7)]
    lines = spark.createDataFrame(rows, "k bigint, a bigint, b string, n bigint")
    totals = {"total": F.sum("n"), "last": F.max("n")}
    got = with_distinct_counts(lines, "k", {"as": "a", "bs": "b"}, totals, len(rows), rows_per_task=100)
    want = lines.groupBy("k").agg(F.count_distinct("a"), F.count_distinct("b"), F.sum("n"), F.max("n"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, want.collect())))
    assert set(large_groups(lines, "k", 100)) == {None, 7}
    small = with_distinct_counts(lines.where("k > 7"), "k", {"as": "a", "bs": "b"}, totals, 276, rows_per_task=100)
    assert physical_plan(small).count("Exchange") == 1
