"""Runnable jobs: each takes a Spark session and a folder of feed tables and returns a
DataFrame.

The folder holds the six feeds as Parquet (``<feed>.parquet``); they serve as the bronze
layer. A job builds and stores just the silver and gold tables it needs, so a broken feed
stops only the jobs that read it. Later jobs of the same application read the stored tables
again, after checking that the feeds behind them haven't changed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property, lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.history import version_valid_on
from spokewise.operators.keys import with_gap_free_key
from spokewise.operators.profile import column_profile as profile_columns
from spokewise.plans import (
    analysis, approx, baskets, cleansing, demand, exploration, loading, matching, quality, reconciliation, retention, star,
)
from spokewise.plans.loading import GOLD, SILVER
from spokewise.settings import resolve_as_of, warehouse_dir
from spokewise.sources import schemas
from spokewise.sources.storage import content_state
from spokewise.sources.tables import read_feed, read_feeds
from spokewise.sources.warehouse import Warehouse

# The feeds that each relation built from more than its own feed, or from another one, depends on.
_CUSTOMER_FEEDS = (schemas.CRM_CUST_INFO, schemas.ERP_CUST_AZ12, schemas.ERP_LOC_A101)
_PRODUCT_FEEDS = (schemas.CRM_PRD_INFO, schemas.ERP_PX_CAT_G1V2)
_SOURCES = {
    schemas.CUSTOMER_HISTORY: (schemas.CRM_CUST_INFO,),
    schemas.DIM_CUSTOMERS: _CUSTOMER_FEEDS,
    schemas.DIM_PRODUCT: _PRODUCT_FEEDS,
    schemas.FACT_SALES: (schemas.CRM_SALES_DETAILS, *_CUSTOMER_FEEDS, *_PRODUCT_FEEDS),
    schemas.CUSTOMER_REPORT: (schemas.CRM_SALES_DETAILS, *_CUSTOMER_FEEDS, *_PRODUCT_FEEDS),
}
_SILVER_JOBS = loading.SILVER_JOBS | {schemas.CUSTOMER_HISTORY: lambda feed, _: cleansing.customer_history(feed)}


class LoadFailed(RuntimeError):
    """A table that a job needs could not be built."""


class FeedTables:
    """The silver and gold tables of one feed folder, each built when a job first needs it."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.datetime):
        self.spark, self.source_dir, self.as_of = spark, source_dir, as_of
        self.warehouse = Warehouse(spark, f"{warehouse_dir(spark)}/feeds-{uuid.uuid4().hex[:12]}")
        self._built: dict[tuple[str, str], tuple] = {}

    def feed_state(self, feed: str) -> str:
        return content_state(self.spark, f"{self.source_dir}/{feed}.parquet")

    def read(self, layer: str, table: str, states: dict[str, str]) -> DataFrame:
        """The table as built from feeds in the given states."""
        feeds = _SOURCES.get(table, (table,))
        wanted = tuple(states[feed] for feed in feeds)
        if self._built.get((layer, table)) != wanted:
            if layer == SILVER:
                plan = _SILVER_JOBS[table](read_feed(self.spark, self.source_dir, feeds[0]), self.as_of)
            else:
                loading.concurrently({feed: partial(self.read, SILVER, feed, states) for feed in feeds})
                plan = self._gold_plan(table, states)
            if self.warehouse.replace(layer, table, plan)[2] != "ok":
                raise LoadFailed(f"{layer}.{table} could not be built") from self.warehouse.errors.get((layer, table))
            if layer == SILVER and self.feed_state(feeds[0]) != wanted[0]:
                raise LoadFailed(f"{feeds[0]} changed while it was read; run the job again")
            self._built[(layer, table)] = wanted
        return self.warehouse.read(layer, table, schemas.published_columns(layer, table))

    def _gold_plan(self, table: str, states: dict[str, str]) -> DataFrame:
        if table == schemas.DIM_CUSTOMERS:
            return star.dim_customers(*(self.read(SILVER, feed, states) for feed in _CUSTOMER_FEEDS))
        if table == schemas.DIM_PRODUCT:
            return star.dim_product(*(self.read(SILVER, feed, states) for feed in _PRODUCT_FEEDS))
        customers, products = (self.read(GOLD, name, states) for name in (schemas.DIM_CUSTOMERS, schemas.DIM_PRODUCT))
        if table == schemas.FACT_SALES:
            return star.fact_sales(self.read(SILVER, schemas.CRM_SALES_DETAILS, states), products, customers)
        return analysis.customer_report(star.Star(customers, products, self.read(GOLD, schemas.FACT_SALES, states)), self.as_of)


class FeedStar:
    """What one report sees of a feed folder: all its relations come from the same state of the feeds.

    The feeds are looked at once; a relation is built only when the report asks for it.
    """

    def __init__(self, tables: FeedTables):
        self._tables = tables
        self._states = {feed: tables.feed_state(feed) for feed in schemas.FEEDS}

    def silver(self, table: str) -> DataFrame:
        return self._tables.read(SILVER, table, self._states)

    @cached_property
    def customers(self) -> DataFrame:
        return self._tables.read(GOLD, schemas.DIM_CUSTOMERS, self._states)

    @cached_property
    def products(self) -> DataFrame:
        return self._tables.read(GOLD, schemas.DIM_PRODUCT, self._states)

    @cached_property
    def sales(self) -> DataFrame:
        return self._tables.read(GOLD, schemas.FACT_SALES, self._states)

    @cached_property
    def customer_report(self) -> DataFrame:
        return self._tables.read(GOLD, schemas.CUSTOMER_REPORT, self._states)


@lru_cache(maxsize=16)
def _tables_of(application: str, source_dir: str, as_of: dt.datetime) -> FeedTables:
    return FeedTables(SparkSession.active(), source_dir, as_of)


def feed_tables(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> FeedTables:
    """The tables of ``source_dir``, shared by the jobs of this application."""
    return _tables_of(spark.sparkContext.applicationId, source_dir.rstrip("/"), resolve_as_of(spark, as_of))


def feed_star(spark: SparkSession, source_dir: str) -> FeedStar:
    return FeedStar(feed_tables(spark, source_dir))


def _silver(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The cleansed table, built from its feed alone."""
    return feed_star(spark, source_dir).silver(table)


# -- silver ----------------------------------------------------------------------------------
def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, schemas.CRM_CUST_INFO)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, schemas.CRM_PRD_INFO)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, schemas.CRM_SALES_DETAILS)


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, schemas.ERP_CUST_AZ12)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, schemas.ERP_LOC_A101)


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, schemas.ERP_PX_CAT_G1V2)


def silver_sales_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales repair in which an impossible 8-digit date becomes NULL instead of failing."""
    sales = read_feed(spark, source_dir, schemas.CRM_SALES_DETAILS)
    return cleansing.clean_sales(sales, resolve_as_of(spark), strict_dates=False)


def silver_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all six silver tables from the feeds; one audit row per table."""
    warehouse = feed_tables(spark, source_dir).warehouse
    return loading.load_silver(warehouse, resolve_as_of(spark), bronze=read_feeds(spark, source_dir))


# -- gold ------------------------------------------------------------------------------------
def gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the four gold relations from the feeds and publish them by name; one audit row each."""
    silver_load(spark, source_dir).collect()
    return loading.publish_gold(feed_tables(spark, source_dir).warehouse, resolve_as_of(spark))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_star(spark, source_dir).customers


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_star(spark, source_dir).products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_star(spark, source_dir).sales


def dim_customers_gender_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension whose unknown CRM gender falls back to a known ERP gender."""
    tables = feed_star(spark, source_dir)
    return star.dim_customers(*map(tables.silver, _CUSTOMER_FEEDS), gender_fallback=True)


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_star(spark, source_dir).customer_report


def customer_report_fixed_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer report whose age groups follow their labels (30-39, then 40 and over),
    derived from the published report and the customers' birth dates."""
    s = feed_star(spark, source_dir)
    return analysis.with_age_bands(s.customer_report, s.customers, resolve_as_of(spark), analysis.AGE_BANDS_BY_LABEL)


def customer_report_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.customer_report_summary(customer_report(spark, source_dir))


# -- exploration -------------------------------------------------------------------------------
def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.distinct_countries(feed_star(spark, source_dir))


def distinct_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.distinct_categories(feed_star(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.order_date_range(feed_star(spark, source_dir))


def birth_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.birth_date_range(feed_star(spark, source_dir))


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.total_sales(feed_star(spark, source_dir))


def items_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.items_sold(feed_star(spark, source_dir))


def average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.average_price(feed_star(spark, source_dir))


def order_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.order_line_count(feed_star(spark, source_dir))


def order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.order_count(feed_star(spark, source_dir))


def product_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.product_count(feed_star(spark, source_dir))


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.customer_count(feed_star(spark, source_dir))


def ordering_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.ordering_customer_count(feed_star(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.kpi_summary(feed_star(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.customers_by_country(feed_star(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.customers_by_gender(feed_star(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.products_by_category(feed_star(spark, source_dir))


def average_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.average_cost_by_category(feed_star(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.revenue_by_category(feed_star(spark, source_dir))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.revenue_by_customer(feed_star(spark, source_dir))


def order_lines_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.order_lines_by_country(feed_star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.top_products(feed_star(spark, source_dir))


def top_products_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.top_products_ranked(feed_star(spark, source_dir))


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.bottom_products(feed_star(spark, source_dir))


# -- analyses ----------------------------------------------------------------------------------
def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.sales_by_year(feed_star(spark, source_dir))


def cumulative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.cumulative_sales(feed_star(spark, source_dir))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.product_performance(feed_star(spark, source_dir))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.category_share(feed_star(spark, source_dir))


def cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.cost_segments(feed_star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.customer_segments(feed_star(spark, source_dir))


def revenue_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.revenue_by_country_year(feed_star(spark, source_dir))


def category_year_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.category_year_performance(feed_star(spark, source_dir))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.sales_by_month(feed_star(spark, source_dir))


def top_customers_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.top_customers_per_country(feed_star(spark, source_dir))


def revenue_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.revenue_by_product_line(feed_star(spark, source_dir))


# -- approximate measures --------------------------------------------------------------------
def approx_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_order_count(feed_star(spark, source_dir))


def approx_customers_with_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_customers_with_orders(feed_star(spark, source_dir))


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_line_amount_quantiles(feed_star(spark, source_dir))


# -- quality and history -------------------------------------------------------------------------
def duplicate_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_customer_records(read_feed(spark, source_dir, schemas.CRM_CUST_INFO))


def orphan_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = feed_star(spark, source_dir)
    return quality.orphan_sales_lines(s.silver(schemas.CRM_SALES_DETAILS), s.products, s.customers)


def sales_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_repair_audit(read_feed(spark, source_dir, schemas.CRM_SALES_DETAILS))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the sales feed's columns."""
    return profile_columns(read_feed(spark, source_dir, schemas.CRM_SALES_DETAILS))


def sales_at_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each silver sales line matched to the product version valid on its order date."""
    tables = feed_star(spark, source_dir)
    sales = tables.silver(schemas.CRM_SALES_DETAILS).select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
    )
    versions = tables.silver(schemas.CRM_PRD_INFO).select(
        F.col("prd_key").alias("version_key"), "prd_start_dt", "prd_end_dt",
        F.col("prd_id").alias("product_id"), "cat_id", "prd_cost",
    )
    matched = version_valid_on(sales, versions, "product_number", "order_date", "version_key", "prd_start_dt", "prd_end_dt")
    return matched.select("order_number", "product_number", "order_date", "sales_amount", "product_id", "cat_id", "prd_cost")


def gap_free_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales feed lines numbered 1..N by order date then order number, NULLs last."""
    sales = read_feed(spark, source_dir, schemas.CRM_SALES_DETAILS)
    # Lines tied on both columns are ordered by their remaining columns, so keys are stable.
    first = ["sls_order_dt", "sls_ord_num"]
    order = [F.col(c).asc_nulls_last() for c in first + [c for c in sales.columns if c not in first]]
    return with_gap_free_key(sales, order, "line_key", input_order_fixed=True)  # a plain file scan


# -- further reports ---------------------------------------------------------------------------
def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product report over dated sales (orders, customers, revenue, recency, segment)."""
    return analysis.product_report(feed_star(spark, source_dir), resolve_as_of(spark))


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipment and late shipments per order year."""
    return analysis.shipping_lead_times(_silver(spark, source_dir, schemas.CRM_SALES_DETAILS))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by year of first order and the share still buying in each later year."""
    return analysis.cohort_retention(feed_star(spark, source_dir))


def category_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per category, year and unit-price band."""
    return analysis.category_price_bands(feed_star(spark, source_dir))


def product_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly margin per product at the cost valid when each line was ordered."""
    tables = feed_star(spark, source_dir)
    return analysis.product_margins(tables.silver(schemas.CRM_SALES_DETAILS), tables.silver(schemas.CRM_PRD_INFO))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct record of each customer with the days on which it was valid."""
    return _silver(spark, source_dir, schemas.CUSTOMER_HISTORY)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance."""
    products = _silver(spark, source_dir, schemas.CRM_PRD_INFO)
    return baskets.products_bought_together(read_feed(spark, source_dir, schemas.CRM_SALES_DETAILS), products)


def repeat_purchase_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every customer of the years before 2024 the chance of buying again in 2024."""
    return retention.repeat_purchase_scores(feed_star(spark, source_dir).sales, dt.date(2024, 1, 1))


def customer_source_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer numbers on which the CRM and the two ERP feeds disagree."""
    crm = read_feed(spark, source_dir, schemas.CRM_CUST_INFO)
    tables = feed_star(spark, source_dir)
    return quality.customer_source_mismatches(crm, tables.silver(schemas.ERP_CUST_AZ12), tables.silver(schemas.ERP_LOC_A101))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order year, what lies between the delivered amounts and the reported revenue."""
    feed, tables = read_feed(spark, source_dir, schemas.CRM_SALES_DETAILS), feed_star(spark, source_dir)
    return reconciliation.revenue_reconciliation(feed, tables.products, tables.customers, tables.sales)


def possible_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of customer ids that share a birth date and have nearly the same name."""
    customers = read_feed(spark, source_dir, schemas.CRM_CUST_INFO)
    return matching.possible_duplicate_customers(customers, _silver(spark, source_dir, schemas.ERP_CUST_AZ12))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected and actual units of every product in each month of 2024, learnt from the years before."""
    tables = feed_star(spark, source_dir)
    sales, products = tables.silver(schemas.CRM_SALES_DETAILS), tables.silver(schemas.CRM_PRD_INFO)
    return demand.demand_forecast(sales, products, dt.date(2024, 1, 1))
