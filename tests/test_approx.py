"""Approximate measures stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from spokewise.plans import jobs


def test_distinct_estimates_within_five_percent(spark, sf001):
    star = jobs.feed_star(spark, sf001)
    exact = star.sales.agg(F.count_distinct("order_number")).collect()[0][0]
    estimate = jobs.approx_order_count(spark, sf001).collect()[0].order_estimate
    assert abs(estimate - exact) <= 0.05 * exact
    lines = star.sales.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    exact_by_year = {
        r[0]: r[1] for r in lines.groupBy(F.year("order_date")).agg(F.count_distinct("customer_id")).collect()
    }
    estimates = {r.order_year: r.customer_estimate for r in jobs.approx_customers_with_orders(spark, sf001).collect()}
    assert set(estimates) == set(exact_by_year)
    for year, count in exact_by_year.items():
        assert abs(estimates[year] - count) <= 0.05 * count


def test_quantiles_are_values_of_the_right_rank(spark, sf001):
    star = jobs.feed_star(spark, sf001)
    amounts = star.sales.filter(F.col("order_date").isNotNull() & F.col("sales_amount").isNotNull())
    per_year = {}
    for r in amounts.select(F.year("order_date").alias("y"), "sales_amount").collect():
        per_year.setdefault(r.y, []).append(r.sales_amount)
    for row in jobs.approx_line_amount_quantiles(spark, sf001).collect():
        values = sorted(per_year[row.order_year])
        n = len(values)
        for p, got in ((0.5, row.amount_p50), (0.9, row.amount_p90), (0.99, row.amount_p99)):
            assert got in values
            # Some position of this value in the sorted list lies within 0.01*n of p*n.
            first, last = values.index(got) + 1, n - values[::-1].index(got)
            assert first - 0.01 * n <= p * n <= last + 0.01 * n
