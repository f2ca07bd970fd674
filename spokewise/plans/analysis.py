"""Trend, share, segment and customer analyses over the star schema.

As in ``exploration``, the fact is aggregated per join key (and year or month) before it
meets a dimension. Windows only ever run over aggregated rows whose number is bounded by
the dimensions (years, months, product names, categories, customers per country), and
the per-country top-N uses a window group limit, which Spark applies partially on the map
side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import dates
from spokewise.functions.numeric import ratio_rounded, percent_text, trunc_div
from spokewise.functions.text import full_name
from spokewise.operators.distinct import with_distinct_counts
from spokewise.operators.history import validity_end, version_valid_on
from spokewise.plans.exploration import dated, revenue_by_product_key, sorted_small, with_customer, with_product
from spokewise.plans.star import Star

# Customer segments: at least this many months between first and last order, and spend
# above the threshold for VIP (at most it for Regular); everyone else is New.
SEGMENT_MIN_MONTHS = 12
SEGMENT_VIP_SPEND = 5000

# Cost bands of current products: (upper bound inclusive, label); anything above the last
# bound or unknown falls in the final label.
COST_BANDS = ((99, "Below 100"), (500, "100-500"), (1000, "500-1000"))
COST_BAND_ABOVE = "Above 1000"

# Age groups of the customer report, as the warehouse has always labelled them: ages 30 to
# 99 carry the label '30-39'; 100 and over, or unknown, are 'Above 40'.
AGE_BANDS = ((19, "Under 20"), (29, "20-29"), (99, "30-39"))
# Age groups whose ranges follow their labels.
AGE_BANDS_BY_LABEL = ((19, "Under 20"), (29, "20-29"), (39, "30-39"))
AGE_BAND_ABOVE = "Above 40"


def band(value: Column, bands, above: str) -> Column:
    """Label of the first band whose inclusive upper bound holds ``value``; NULL -> above."""
    expr = None
    for upper, label in bands:
        expr = F.when(value <= upper, label) if expr is None else expr.when(value <= upper, label)
    return expr.otherwise(above)


def segment(lifespan_months: Column, spend: Column) -> Column:
    """'VIP', 'Regular' or 'New' from lifespan and spend (NULLs fall to 'New')."""
    long_enough = lifespan_months >= SEGMENT_MIN_MONTHS
    return (
        F.when(long_enough & (spend > SEGMENT_VIP_SPEND), "VIP")
        .when(long_enough & (spend <= SEGMENT_VIP_SPEND), "Regular")
        .otherwise("New")
    )


def change_label(diff: Column, up: str, down: str, flat: str) -> Column:
    return F.when(diff > 0, up).when(diff < 0, down).otherwise(flat)


def order_year(col: str = "order_date") -> Column:
    return F.year(col).cast("int").alias("order_year")


# -- trends --------------------------------------------------------------------------------
def yearly_totals(star: Star) -> DataFrame:
    return dated(star.sales).groupBy(order_year()).agg(
        F.sum("sales_amount").alias("total"), F.count("sales_amount").alias("amount_count")
    )


def sales_by_year(star: Star) -> DataFrame:
    totals = yearly_totals(star).select("order_year", F.col("total").alias("total_order"))
    return sorted_small(totals, "order_year")


def cumulative_sales(star: Star) -> DataFrame:
    """Running revenue, and the running plain mean of each year's mean line amount (each
    rounded half away from zero to 2 places), by year."""
    yearly = yearly_totals(star).select(
        "order_year", "total",
        ratio_rounded(F.col("total"), F.col("amount_count"), 2).alias("year_mean"),
    )
    # One row per year: this window is small whatever the size of the fact.
    upto = Window.orderBy("order_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cents = (F.col("year_mean") * 100).cast("decimal(38,0)")
    return yearly.select(
        "order_year",
        F.sum("total").over(upto).alias("running_sales"),
        ratio_rounded(F.sum(cents).over(upto), F.count(cents).over(upto) * 100, 2).alias("running_avg_sales"),
    ).orderBy("order_year")


def sales_by_month(star: Star) -> DataFrame:
    """Monthly revenue, lines, distinct buying customers and running revenue."""
    month = F.trunc("order_date", "month").alias("order_month")
    monthly = dated(star.sales).groupBy(month).agg(
        F.sum("sales_amount").alias("total_sales"),
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("customer_id").alias("customers"),
    )
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("*", F.sum("total_sales").over(upto).alias("running_sales")).orderBy("order_month")


def _year_over_year(per_group: DataFrame, group: str) -> DataFrame:
    prior = Window.partitionBy(group).orderBy("order_year")
    previous = F.lag("current_sales").over(prior)
    return per_group.select("*", previous.alias("pre_year_sales")).select(
        "*",
        (F.col("current_sales") - F.col("pre_year_sales")).alias("diff_pre_year"),
    ).withColumn("diff_change", change_label(F.col("diff_pre_year"), "Increase", "Decrease", "No change"))


def product_performance(star: Star) -> DataFrame:
    """Yearly revenue per product name against the name's mean yearly revenue (rounded to
    an integer) and against its previous year with sales."""
    per_product = revenue_by_product_key(dated(star.sales).withColumn("order_year", order_year()), "order_year")
    named = with_product(per_product, star.products, "product_name")
    yearly = named.groupBy("order_year", "product_name").agg(F.sum("revenue").alias("current_sales"))
    whole = Window.partitionBy("product_name")
    mean = ratio_rounded(F.sum("current_sales").over(whole), F.count("current_sales").over(whole), 0)
    with_mean = yearly.select("*", mean.cast("bigint").alias("avg_sales"))
    with_mean = with_mean.withColumn("diff_avg", F.col("current_sales") - F.col("avg_sales")).withColumn(
        "avg_change", change_label(F.col("diff_avg"), "Above avg", "Below avg", "Avg")
    )
    result = _year_over_year(with_mean, "product_name")
    return result.select(
        "order_year", "product_name", "current_sales", "avg_sales", "diff_avg", "avg_change",
        "pre_year_sales", "diff_pre_year", "diff_change",
    ).orderBy(F.asc_nulls_last("product_name"), "order_year")


def category_year_performance(star: Star) -> DataFrame:
    """Yearly revenue per category against its previous year with sales."""
    per_product = revenue_by_product_key(dated(star.sales).withColumn("order_year", order_year()), "order_year")
    named = with_product(per_product, star.products, "category")
    yearly = named.groupBy("category", "order_year").agg(F.sum("revenue").alias("current_sales"))
    result = _year_over_year(yearly, "category")
    return result.select(
        "category", "order_year", "current_sales", "pre_year_sales", "diff_pre_year", "diff_change"
    ).orderBy(F.asc_nulls_last("category"), "order_year")


# -- shares and segments -------------------------------------------------------------------
def category_share(star: Star) -> DataFrame:
    """Each category's share of all revenue as text such as '12.50%'; ``overall_sales`` is
    the grand total on every row; rows ordered by the category's own revenue."""
    per_product = revenue_by_product_key(star.sales)
    per_category = with_product(per_product, star.products, "category").groupBy("category").agg(
        F.sum("revenue").alias("category_sales")
    )
    grand = Window.partitionBy()  # over one row per category
    overall = F.sum("category_sales").over(grand)
    shares = per_category.select(
        "category", "category_sales", overall.alias("overall_sales"),
    ).withColumn("percentage", percent_text(F.col("category_sales"), F.col("overall_sales")))
    return shares.orderBy(F.desc_nulls_first("category_sales")).select("category", "overall_sales", "percentage")


def revenue_by_product_line(star: Star) -> DataFrame:
    per_product = revenue_by_product_key(star.sales)
    joined = with_product(per_product, star.products, "product_line")
    return joined.groupBy("product_line").agg(
        F.sum("revenue").alias("total_revenue"), F.sum("lines").alias("order_lines")
    )


def cost_segments(star: Star) -> DataFrame:
    """Current products per cost band, most first."""
    banded = star.products.select(band(F.col("cost"), COST_BANDS, COST_BAND_ABOVE).alias("cost_range"))
    counts = banded.groupBy("cost_range").agg(F.count(F.lit(1)).alias("total_product"))
    return sorted_small(counts.select("total_product", "cost_range"), F.desc("total_product"))


def customer_spending(star: Star) -> DataFrame:
    """Per customer id over all fact lines (the unmatched lines form the NULL id):
    spend and lifespan, each line counted once per dimension row of its customer."""
    per_id = star.sales.groupBy("customer_id").agg(
        F.sum("sales_amount").alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    rows_per_id = star.customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("dim_rows"))
    joined = with_customer(per_id, rows_per_id, "dim_rows")
    return joined.select(
        "customer_id",
        (F.col("spend") * F.coalesce(F.col("dim_rows"), F.lit(1))).alias("spend"),
        dates.completed_months(F.col("first_order"), F.col("last_order")).alias("lifespan_months"),
    )


def customer_segments(star: Star) -> DataFrame:
    """Customers per spend-and-lifespan segment, most first (the NULL id counts 0)."""
    spending = customer_spending(star)
    labelled = spending.select("customer_id", segment(F.col("lifespan_months"), F.col("spend")).alias("customer_segment"))
    counts = labelled.groupBy("customer_segment").agg(F.count("customer_id").alias("total_cust"))
    return sorted_small(counts.select("total_cust", "customer_segment"), F.desc("total_cust"))


# -- geography ---------------------------------------------------------------------------
def revenue_by_country_year(star: Star) -> DataFrame:
    per_customer = dated(star.sales).groupBy("customer_id", order_year()).agg(
        F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    joined = with_customer(per_customer, star.customers, "country")
    return joined.groupBy("country", "order_year").agg(
        F.sum("revenue").alias("total_sales"), F.sum("lines").alias("order_lines")
    )


def top_customers_per_country(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue customers of each country (NULL totals last)."""
    per_customer = star.sales.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("sales_amount").alias("revenue")
    )
    joined = with_customer(per_customer, star.customers, "country")
    totals = joined.groupBy("country", "customer_id").agg(F.sum("revenue").alias("total_revenue"))
    order = Window.partitionBy("country").orderBy(F.desc_nulls_last("total_revenue"), F.asc("customer_id"))
    ranked = totals.select("*", F.row_number().over(order).alias("rank")).filter(F.col("rank") <= n)
    return ranked.select("country", "customer_id", "total_revenue", "rank")


# -- customer report -----------------------------------------------------------------------
REPORT_COLUMNS = (
    "customer_key", "customer_number", "customer_name", "age_group", "customer_segment",
    "total_orders", "total_sales_amount", "total_quantity", "total_products", "last_order",
    "recency_years", "recency_months", "recency_days", "lifespan_months", "avg_sales_val",
    "avg_monthly_spend",
)


def customer_report(star: Star, as_of: dt.datetime, age_bands=AGE_BANDS) -> DataFrame:
    """One row per customer dimension row with dated sales, plus one row (NULL key) for
    dated lines of unmatched customers.

    The fact is aggregated per customer id first (distinct orders and products, sums,
    first and last order); those totals are then joined to every dimension row of the id,
    so each dimension row gets its customer's totals.
    """
    per_id = with_distinct_counts(
        dated(star.sales), "customer_id",
        distinct={"total_orders": "order_number", "total_products": "product_key"},
        totals={
            "total_sales_amount": F.sum("sales_amount"),
            "total_quantity": F.sum("quantity"),
            "first_order": F.min("order_date"),
            "last_order": F.max("order_date"),
        },
        row_count=star.sales.count(),
    )
    joined = with_customer(per_id, star.customers, "customer_key", "customer_number", "first_name", "last_name", "birth_date")
    today = dates.day_of(as_of)
    known = F.col("customer_key").isNotNull()
    age = dates.completed_years(F.col("birth_date"), today)
    lifespan = dates.completed_months(F.col("first_order"), F.col("last_order")).cast("int")
    years, months, days = dates.calendar_interval(F.col("last_order"), today)
    sales = F.col("total_sales_amount")
    orders = F.col("total_orders")
    report = joined.select(
        "customer_key",
        "customer_number",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        band(F.when(known, age), age_bands, AGE_BAND_ABOVE).alias("age_group"),
        segment(lifespan, sales).alias("customer_segment"),
        "total_orders",
        "total_sales_amount",
        "total_quantity",
        "total_products",
        "last_order",
        years.alias("recency_years"),
        months.alias("recency_months"),
        days.alias("recency_days"),
        lifespan.alias("lifespan_months"),
        F.when(orders == 0, F.lit(0).cast("bigint")).otherwise(trunc_div(sales, orders)).cast("bigint").alias("avg_sales_val"),
        F.when(lifespan == 0, sales.cast("decimal(38,2)"))
        .otherwise(ratio_rounded(sales, lifespan, 2))
        .cast("decimal(38,2)")
        .alias("avg_monthly_spend"),
    )
    return report.select(*REPORT_COLUMNS)


def with_age_bands(report: DataFrame, customers: DataFrame, as_of: dt.datetime, age_bands) -> DataFrame:
    """A published customer report with its age groups recomputed under other bands: each
    row takes its customer's birth date by ``customer_key`` (one dimension row per key), so
    the sales are not aggregated again."""
    births = customers.select(F.col("customer_key").alias("_key"), "birth_date")
    joined = report.join(births, report["customer_key"] == births["_key"], "left")
    age = dates.completed_years(F.col("birth_date"), dates.day_of(as_of))
    relabelled = joined.withColumn("age_group", band(age, age_bands, AGE_BAND_ABOVE))
    return relabelled.select(*REPORT_COLUMNS)


def customer_report_summary(report: DataFrame) -> DataFrame:
    """Customers and revenue per (age group, segment) of the customer report."""
    return report.groupBy("age_group", "customer_segment").agg(
        F.count("customer_key").alias("customers"),
        F.sum("total_sales_amount").alias("total_sales"),
    )


# -- product report and fulfilment ------------------------------------------------------------
# Product segments by revenue over dated sales: at least the first bound 'High-Performer',
# at least the second 'Mid-Range', otherwise (NULL too) 'Low-Performer'.
PRODUCT_SEGMENTS = ((50_000, "High-Performer"), (10_000, "Mid-Range"))
PRODUCT_SEGMENT_LOW = "Low-Performer"

PRODUCT_REPORT_COLUMNS = (
    "product_key", "product_number", "product_name", "category", "sub_category", "cost",
    "product_segment", "total_orders", "total_customers", "total_sales_amount", "total_quantity",
    "last_sale", "recency_months", "lifespan_months", "avg_order_revenue", "avg_monthly_revenue",
)


def product_report(star: Star, as_of: dt.datetime) -> DataFrame:
    """One row per product dimension row with dated sales, plus one row (NULL key) for dated
    lines whose product is unknown: distinct orders and customers, revenue, units, last
    sale, months since it, months between first and last sale, a revenue segment, revenue
    per order (truncated) and per month of lifespan (rounded half away to 2 places).

    The fact is aggregated per product key before the (small) product dimension is joined.
    """
    per_key = with_distinct_counts(
        dated(star.sales), "product_key",
        distinct={"total_orders": "order_number", "total_customers": "customer_id"},
        totals={
            "total_sales_amount": F.sum("sales_amount"),
            "total_quantity": F.sum("quantity"),
            "first_sale": F.min("order_date"),
            "last_sale": F.max("order_date"),
        },
        row_count=star.sales.count(),
    )
    joined = with_product(per_key, star.products, "product_number", "product_name", "category", "sub_category", "cost")
    sales = F.col("total_sales_amount")
    lifespan = dates.completed_months(F.col("first_sale"), F.col("last_sale")).cast("int")
    segment_expr = None
    for lower, label in PRODUCT_SEGMENTS:
        segment_expr = F.when(sales >= lower, label) if segment_expr is None else segment_expr.when(sales >= lower, label)
    report = joined.select(
        "*",
        segment_expr.otherwise(PRODUCT_SEGMENT_LOW).alias("product_segment"),
        dates.completed_months(F.col("last_sale"), dates.day_of(as_of)).cast("int").alias("recency_months"),
        lifespan.alias("lifespan_months"),
        F.when(F.col("total_orders") == 0, F.lit(0).cast("bigint"))
        .otherwise(trunc_div(sales, F.col("total_orders"))).cast("bigint").alias("avg_order_revenue"),
        F.when(lifespan == 0, sales.cast("decimal(38,2)"))
        .otherwise(ratio_rounded(sales, lifespan, 2)).cast("decimal(38,2)").alias("avg_monthly_revenue"),
    )
    return report.select(*PRODUCT_REPORT_COLUMNS)


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order year of the repaired sales lines (each line once, undated lines left
    out): lines, lines with a ship date, mean and longest days from order to shipment
    (mean rounded half away to 2 places) and lines shipped after their due date."""
    lead = F.datediff("sls_ship_dt", "sls_order_dt")
    lines = sales.filter(F.col("sls_order_dt").isNotNull()).select(
        order_year("sls_order_dt"), lead.alias("lead_days"), (F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late")
    )
    return lines.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count("lead_days").alias("shipped_lines"),
        ratio_rounded(F.sum("lead_days"), F.count("lead_days"), 2).alias("avg_ship_days"),
        F.max("lead_days").alias("max_ship_days"),
        F.count_if(F.col("late")).alias("late_lines"),
    )


# -- retention and price mix -----------------------------------------------------------------
def cohort_retention(star: Star) -> DataFrame:
    """Customers by year of first order, and the share of them who bought in each year since.

    Years up to the latest one with sales are listed even if nobody of the cohort bought. Lines
    are first reduced to the few years each customer bought in, so a busy customer costs no more
    than a quiet one after that.
    """
    bought = dated(star.sales).where(F.col("customer_id").isNotNull()).groupBy("customer_id")
    years = bought.agg(F.collect_set(F.year("order_date")).alias("years"))
    active = years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("order_year"))
    counts = active.groupBy("cohort_year", "order_year").agg(F.count(F.lit(1)).alias("customers"))
    cohorts = counts.groupBy("cohort_year").agg(
        F.map_from_entries(F.collect_list(F.struct("order_year", "customers"))).alias("active"),
        F.max("order_year").alias("last_year"),
    )
    spans = cohorts.withColumn("last_year", F.max("last_year").over(Window.partitionBy()))
    rows = spans.select("cohort_year", "active", F.explode(F.sequence("cohort_year", "last_year")).alias("order_year"))
    size = F.try_element_at("active", F.col("cohort_year"))
    still = F.coalesce(F.try_element_at("active", F.col("order_year")), F.lit(0).cast("bigint"))
    return rows.select(
        "cohort_year", "order_year", size.alias("cohort_customers"), still.alias("active_customers"),
        (still / size).alias("retention"),
    )


def category_price_bands(star: Star) -> DataFrame:
    """Units and revenue per category, order year and band of the line's unit price.

    The bands are those of the product costs. A line without a price has no band, and lines
    without a known product or category form one group.
    """
    price_band = F.when(F.col("price").isNotNull(), band(F.col("price"), COST_BANDS, COST_BAND_ABOVE)).alias("price_band")
    per_product = dated(star.sales).groupBy("product_key", order_year(), price_band).agg(
        F.sum("quantity").alias("units"), F.sum("sales_amount").alias("revenue")
    )
    joined = with_product(per_product, star.products, "category")
    return joined.groupBy("category", "order_year", "price_band").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )


def product_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly margin per product number, at the cost valid on each line's order date.

    ``sales`` and ``products`` are the cleansed tables. A version counts from its start until the
    next start of the same product number, whatever its category; of versions with one start the
    dearest counts. Lines without an amount, a quantity or a known cost are left out of the margin.
    Lines are summed per product and day before they meet the versions.
    """
    amount, quantity = F.col("sls_sales"), F.col("sls_quantity")
    complete = amount.isNotNull() & quantity.isNotNull()
    daily = sales.where(F.col("sls_order_dt").isNotNull()).groupBy("sls_prd_key", "sls_order_dt").agg(
        F.sum(amount).alias("total"),
        F.sum(F.when(complete, amount)).alias("complete_sales"),
        F.sum(F.when(complete, quantity)).alias("complete_units"),
    )
    starts = products.where(F.col("prd_start_dt").isNotNull()).groupBy("prd_key", "prd_start_dt").agg(F.max("prd_cost").alias("cost"))
    versions = starts.withColumn("prd_end_dt", validity_end(F.col("prd_key"), F.col("prd_start_dt")))
    matched = version_valid_on(daily, versions, "sls_prd_key", "sls_order_dt", "prd_key", "prd_start_dt", "prd_end_dt")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    known = F.col("cost") > 0
    yearly = matched.groupBy(F.col("sls_prd_key").alias("product_number"), order_year("sls_order_dt")).agg(
        total(F.col("total")).alias("total_sales"),
        total(F.when(known, F.col("complete_sales"))).alias("costed_sales"),
        total(F.when(known, F.col("complete_units") * F.col("cost"))).alias("cost_of_sales"),
    )
    margin = F.col("costed_sales") - F.col("cost_of_sales")
    share = F.when(F.col("costed_sales") != 0, 100 * margin / F.col("costed_sales"))
    return yearly.select("*", margin.alias("margin"), share.cast("double").alias("margin_pct"))
