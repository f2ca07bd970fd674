"""Properties that must hold for any input: checked on generated rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise.functions import dates, numeric
from spokewise.operators.dedup import latest_per_key, newest_first
from spokewise.operators.keys import with_gap_free_key
from spokewise.plans import exploration, jobs

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
small_ints = st.one_of(st.none(), st.integers(-3, 3))


@SLOW
@given(rows=st.lists(st.tuples(small_ints, small_ints), min_size=0, max_size=60), parts=st.integers(1, 9))
def test_gap_free_keys_equal_a_global_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int")
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    keyed = with_gap_free_key(df, order, "k", partitions=parts)
    got = sorted((r.k, r.a, r.b) for r in keyed.collect())
    expected = sorted((r.k, r.a, r.b) for r in df.select(F.row_number().over(Window.orderBy(*order)).alias("k"), "a", "b").collect())
    assert got == expected


@SLOW
@given(pairs=st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_rounding_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(numeric.ratio_rounded(F.col("n"), F.col("d"), 2)).collect()]
    expected = [(Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for n, d in pairs]
    assert got == expected


@SLOW
@given(days=st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)), st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31))), min_size=1, max_size=40))
def test_completed_months_is_a_calendar_count(spark, days):
    df = spark.createDataFrame(days, "a date, b date")
    got = [r[0] for r in df.select(dates.completed_months(F.col("a"), F.col("b"))).collect()]

    def months(a, b):
        sign = 1
        if b < a:
            a, b, sign = b, a, -1
        count = (b.year - a.year) * 12 + b.month - a.month - (1 if b.day < a.day else 0)
        return sign * count

    assert got == [months(a, b) for a, b in days]


@SLOW
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 9))), st.integers(0, 3)), max_size=50))
def test_latest_record_is_the_newest_of_its_key(spark, rows):
    df = spark.createDataFrame(rows, "k int, d date, v int")
    winners = {r.k: r for r in latest_per_key(df, ["k"], newest_first("d")).collect()}
    assert set(winners) == {k for k, _, _ in rows}
    for key, row in winners.items():
        dates_of_key = [d for k, d, _ in rows if k == key]
        if None in dates_of_key:
            assert row.d is None
        else:
            assert row.d == max(dates_of_key)


def test_category_revenues_add_up_to_total_sales(spark, sf001):
    star = jobs.feed_star(spark, sf001)
    total = exploration.total_sales(star).collect()[0][0]
    by_category = sum(r.total_revenue or 0 for r in exploration.revenue_by_category(star).collect())
    assert by_category == total


def test_fact_keeps_every_silver_line(spark, sf001):
    star = jobs.feed_star(spark, sf001)
    sales = jobs.silver_sales(spark, sf001)
    # Every line appears at least once; only duplicate dimension rows repeat it.
    assert star.sales.select("order_number").distinct().count() == sales.select("sls_ord_num").distinct().count()
    assert star.sales.count() >= sales.count()


def test_gender_fallback_keeps_the_dimension_keys(spark, odd):
    plain = jobs.dim_customers(spark, odd)
    fallback = jobs.dim_customers_gender_fallback(spark, odd)
    others = [c for c in plain.columns if c != "gender"]
    assert plain.select(*others).exceptAll(fallback.select(*others)).count() == 0
    changed = plain.alias("p").join(fallback.alias("f"), "customer_key").filter(F.col("p.gender") != F.col("f.gender"))
    assert changed.filter(F.col("p.gender") != "N/A").count() == 0  # only unknown CRM genders change


text_values = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\n\té\'x')), max_size=8),
)
