"""The business reports, run on a loaded warehouse and stored there.

They read the stored star schema alone, so they need no feeds and work in any later session.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans import analysis, exploration
from spokewise.plans.loading import concurrently, failure_reason, read_star
from spokewise.sources.warehouse import Warehouse

REPORTS_LAYER = "reports"
# Each report with the column whose total is a check on its content, if it has one.
REPORTS = {
    "sales_by_year": (analysis.sales_by_year, "total_order"),
    "cumulative_sales": (analysis.cumulative_sales, "running_sales"),
    "product_performance": (analysis.product_performance, "current_sales"),
    "category_share": (analysis.category_share, "overall_sales"),
    "cost_segments": (analysis.cost_segments, "total_product"),
    "customer_segments": (analysis.customer_segments, "total_cust"),
    "customer_report": (analysis.customer_report, "total_sales_amount"),
    "customers_by_country": (exploration.customers_by_country, "total_cust"),
    "customers_by_gender": (exploration.customers_by_gender, "total_cust"),
    "products_by_category": (exploration.products_by_category, "total_product"),
    "revenue_by_category": (exploration.revenue_by_category, "total_revenue"),
    "revenue_by_customer": (exploration.revenue_by_customer, "sale_per_customer"),
    "order_lines_by_country": (exploration.order_lines_by_country, "order_count"),
    "top_products_ranked": (exploration.top_products_ranked, "total_revenue"),
    "bottom_products": (exploration.bottom_products, "total_revenue"),
    "kpi_summary": (exploration.kpi_summary, None),
    "distinct_countries": (exploration.distinct_countries, None),
    "distinct_categories": (exploration.distinct_categories, None),
    "order_date_range": (exploration.order_date_range, None),
    "birth_date_range": (exploration.birth_date_range, None),
    "average_cost_by_category": (exploration.average_cost_by_category, None),
}


def store_reports(warehouse: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Run every report on the stored star schema and store it as ``reports.<name>``, replacing the last one.

    Returns ``report``, ``row_count`` and ``control_total``, the sum of the report's main figure. If
    a report fails, the others are stored all the same and the first failure is raised.
    """
    star = read_star(warehouse)

    def store(name: str) -> tuple:
        report, figure = REPORTS[name]
        rows = report(star, as_of) if name == "customer_report" else report(star)
        if warehouse.replace(REPORTS_LAYER, name, rows)[2] != "ok":
            return (name, None, None)
        total = F.sum(figure).cast("bigint") if figure else F.lit(None).cast("bigint")
        return (name, *warehouse.read(REPORTS_LAYER, name).agg(F.count(F.lit(1)), total).head())

    stored = concurrently({name: partial(store, name) for name in REPORTS})
    warehouse.register(REPORTS_LAYER)
    for name, rows, _ in stored.values():
        if rows is None:
            error = warehouse.errors[(REPORTS_LAYER, name)]
            raise RuntimeError(f"report {name} failed: {failure_reason(error)}") from error
    return warehouse.spark.createDataFrame(list(stored.values()), "report string, row_count bigint, control_total bigint")
