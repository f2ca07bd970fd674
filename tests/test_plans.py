"""Physical plans stay distributed: no Python UDFs, no cartesian products, no
single-partition window over unaggregated rows, and filters reach the Parquet scan."""

import datetime as dt
import re

import pytest

from spokewise.operators import profile
from spokewise.plans import analysis, jobs, quality, star
from spokewise.sources.tables import read_feed


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_distributed(plan):
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


@pytest.mark.parametrize("name", ["top_customers_per_country", "kpi_summary", "sales_by_month"])
def test_no_python_or_cartesian(spark, sf001, name):
    assert_distributed(physical(getattr(jobs, name)(spark, sf001)))


def test_fact_and_customer_report_are_built_without_python_or_cartesian(spark, sf001):
    tables = jobs.feed_star(spark, sf001)
    fact = star.fact_sales(tables.silver("crm_sales_details"), tables.products, tables.customers)
    report = physical(analysis.customer_report(star.Star(tables.customers, tables.products, fact), dt.datetime(2025, 7, 1)))
    assert report.count("Join") >= 3
    assert_distributed(physical(fact))
    assert_distributed(report)


def test_column_profile_reads_one_column_at_a_time_and_expands_no_row(spark, sf001):
    plan = physical(profile.column_profile(read_feed(spark, sf001, "crm_sales_details")))
    assert "Expand" not in plan and plan.count("ReadSchema: struct<") == 9
    assert not re.search(r"ReadSchema: struct<[^>]*,", plan)


def test_orphan_lines_are_counted_per_key_before_the_join(spark, sf001):
    tables = jobs.feed_star(spark, sf001)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)  # as with dimensions too large to broadcast
    try:
        plan = physical(quality.orphan_sales_lines(tables.silver("crm_sales_details"), tables.products, tables.customers))
    finally:
        spark.conf.set(threshold, before)
    assert plan.count("functions=[partial_count(1)]") == 2 and plan.index("LeftAnti") < plan.index("functions=[partial_count(1)]")


def test_gap_free_keys_do_not_use_a_global_window(spark, sf001):
    plan = physical(jobs.gap_free_surrogate_keys(spark, sf001))
    rows_branch, offsets_branch = plan.split("BroadcastExchange", 1)
    # The numbered rows never pass through a window or a one-partition exchange; only the
    # broadcast offset table (one row per partition) does.
    assert "Window" not in rows_branch and "SinglePartition" not in rows_branch
    assert "HashAggregate(keys=[_key_part" in offsets_branch


def test_filters_and_columns_pushed_to_scan(spark, sf001):
    sales = read_feed(spark, sf001, "crm_sales_details").filter("sls_order_dt > 20240101").select("sls_sales")
    plan = physical(sales)
    assert "PushedFilters: [IsNotNull(sls_order_dt), GreaterThan(sls_order_dt,20240101)]" in plan
    assert "ReadSchema: struct<sls_order_dt:int,sls_sales:int>" in plan


def test_top_n_per_country_limits_before_the_shuffle(spark, sf001):
    plan = physical(jobs.top_customers_per_country(spark, sf001))
    partial = plan.index("row_number(), 3, Partial")
    assert "Exchange hashpartitioning(country" in plan[:partial]  # the limit runs below the shuffle
