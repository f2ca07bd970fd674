"""Cleansing and reporting rules on small hand-made rows with hand-derived answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spokewise.functions import codes, dates, numeric
from spokewise.plans import analysis, cleansing, quality
from spokewise.plans.star import Star, dim_customers, dim_product, fact_sales
from spokewise.sources.schemas import BRONZE_DDL

AS_OF = dt.datetime(2025, 7, 1)
D = dt.date


def sales_rows(spark, rows):
    """Sales lines with only amount, quantity and price set (made up for the test)."""
    full = [("SO1", "P-1", 1, 20240101, 20240105, 20240110, s, q, p) for s, q, p in rows]
    return spark.createDataFrame(full, BRONZE_DDL["crm_sales_details"])


def test_sales_repair_reads_raw_values(spark):
    cases = [
        ((50, 2, 25), (50, 2, 25)),
        ((None, 2, 25), (50, 2, 25)),
        ((-50, 2, 25), (50, 2, 25)),
        ((40, 2, 25), (50, 2, 25)),
        ((50, 2, -25), (50, 2, 25)),
        ((51, 2, None), (51, 2, 25)),
        ((50, None, 25), (50, 2, 25)),
        ((50, 2, 0), (0, 2, 25)),
        ((50, 0, 25), (0, 2, 25)),
        ((50, -2, 25), (-50, 2, 25)),
        ((-7, 2, None), (None, 2, -3)),
        ((50, 0, 0), (0, None, None)),
    ]
    out = cleansing.clean_sales(sales_rows(spark, [c[0] for c in cases]), AS_OF).collect()
    got = [(r.sls_sales, r.sls_quantity, r.sls_price) for r in out]
    assert got == [c[1] for c in cases]


def test_integer_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (1234,), (None,), (199501011,)], "d int")
    got = [r[0] for r in df.select(dates.int_to_date(F.col("d"))).collect()]
    assert got == [D(2024, 2, 29), None, None, None, None]


def test_impossible_date_fails_strict_and_nulls_lenient(spark):
    df = spark.createDataFrame([(20230230,)], "d int")
    with pytest.raises(PySparkException):
        df.select(dates.int_to_date(F.col("d"))).collect()
    assert df.select(dates.int_to_date(F.col("d"), strict=False)).collect()[0][0] is None


def test_code_maps(spark):
    df = spark.createDataFrame(
        [(" m ", "R ", " US ", "NASCU1"), ("x", "r", "USA", "nasCU1"), (None, None, "de", "CU2"), ("s", "\tM", " ", None)],
        "ms string, line string, cntry string, cid string",
    )
    got = df.select(
        codes.marital_status(F.col("ms")), codes.product_line(F.col("line")), codes.country(F.col("cntry"))
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Married", "Road", "United States"),
        ("N/A", "n/a", "USA"),
        ("N/A", "n/a", "de"),
        ("Single", "n/a", "n/a"),  # a tab is not trimmed, so '\tM' is no known line
    ]
    erp = spark.createDataFrame([("NASCU1", D(2025, 7, 1), " female "), ("nasCU1", D(2025, 7, 2), "X")], BRONZE_DDL["erp_cust_az12"])
    rows = cleansing.clean_demographics(erp, AS_OF).collect()
    assert [(r.cid, r.bdate, r.gen) for r in rows] == [("CU1", D(2025, 7, 1), "Female"), ("nasCU1", None, "n/a")]


def test_newest_record_per_id_prefers_undated(spark):
    rows = [
        (1, "CU1", " Ann ", "Lee", "m", "f", D(2020, 1, 1)),
        (1, "CU1", "Ann", "Lee", "s", "f", D(2021, 1, 1)),
        (1, "CU1", "Undated", "Lee", "s", "f", None),
        (None, "XX0", None, None, None, None, D(2020, 1, 1)),
        (None, "XX1", None, None, None, None, D(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, BRONZE_DDL["crm_cust_info"])
    out = {r.cst_id: r for r in cleansing.clean_customers(df, AS_OF).collect()}
    assert len(out) == 2
    assert out[1].cst_firstname == "Undated" and out[1].cst_create_date is None
    assert out[None].cst_key in ("XX0", "XX1")


def test_product_split_and_history(spark):
    rows = [
        (1, "AB-CD-P-1", "A", None, "R ", D(2019, 1, 1), None),
        (2, "AB-CD-P-1", "A", 5, "r", D(2020, 3, 1), D(2000, 1, 1)),
        (3, "AB", "B", 7, None, None, None),
    ]
    df = spark.createDataFrame(rows, BRONZE_DDL["crm_prd_info"])
    out = {r.prd_id: r for r in cleansing.clean_products(df, AS_OF).collect()}
    assert (out[1].cat_id, out[1].prd_key, out[1].prd_cost, out[1].prd_line) == ("AB_CD", "P-1", 0, "Road")
    assert out[1].prd_end_dt == D(2020, 2, 29) and out[2].prd_end_dt is None and out[2].prd_line == "n/a"
    assert (out[3].cat_id, out[3].prd_key) == ("AB", "")


def test_calendar_intervals(spark):
    df = spark.createDataFrame(
        [(D(2023, 1, 31), D(2023, 2, 28)), (D(2023, 1, 31), D(2023, 3, 1)), (D(2000, 2, 29), D(2025, 2, 28)), (D(2025, 7, 2), D(2025, 7, 1))],
        "a date, b date",
    )
    years, months, days = dates.calendar_interval(F.col("a"), F.col("b"))
    got = df.select(
        dates.completed_months(F.col("a"), F.col("b")), dates.completed_years(F.col("a"), F.col("b")), years, months, days
    ).collect()
    assert [tuple(r) for r in got] == [(0, 0, 0, 0, 28), (1, 0, 0, 1, 1), (299, 24, 24, 11, 28), (0, 0, 0, 0, -1)]


def test_half_away_rounding_and_truncation(spark):
    df = spark.createDataFrame([(101, 3), (-101, 3), (1, 201), (5, 2), (-5, 2), (7, 0)], "n long, d long")
    got = df.select(numeric.ratio_rounded(F.col("n"), F.col("d"), 2), numeric.trunc_div(F.col("n"), F.col("d"))).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("33.67"), 33), (Decimal("-33.67"), -33), (Decimal("0.00"), 0),
        (Decimal("2.50"), 2), (Decimal("-2.50"), -2), (None, None),
    ]
    pct = spark.createDataFrame([(7, 8), (1, 8), (None, 8)], "p long, w long").select(numeric.percent_text(F.col("p"), F.col("w")))
    assert [r[0] for r in pct.collect()] == ["87.50%", "12.50%", "%"]


def test_bands_and_segments(spark):
    costs = spark.createDataFrame([(99,), (100,), (500,), (1000,), (1001,), (None,)], "c int")
    labels = [r[0] for r in costs.select(analysis.band(F.col("c"), analysis.COST_BANDS, analysis.COST_BAND_ABOVE)).collect()]
    assert labels == ["Below 100", "100-500", "100-500", "500-1000", "Above 1000", "Above 1000"]
    ages = spark.createDataFrame([(19,), (29,), (45,), (100,), (None,)], "a int")
    legacy = [r[0] for r in ages.select(analysis.band(F.col("a"), analysis.AGE_BANDS, analysis.AGE_BAND_ABOVE)).collect()]
    fixed = [r[0] for r in ages.select(analysis.band(F.col("a"), analysis.AGE_BANDS_BY_LABEL, analysis.AGE_BAND_ABOVE)).collect()]
    assert legacy == ["Under 20", "20-29", "30-39", "Above 40", "Above 40"]
    assert fixed == ["Under 20", "20-29", "Above 40", "Above 40", "Above 40"]
    seg = spark.createDataFrame([(12, 5001), (12, 5000), (11, 9999), (None, 1)], "m int, s long")
    assert [r[0] for r in seg.select(analysis.segment(F.col("m"), F.col("s"))).collect()] == ["VIP", "Regular", "New", "New"]


def small_star(spark, lines):
    """A star with two customers and products whose lines are (product_key, customer_id,
    date, amount); all values are made up for the test."""
    customers = spark.createDataFrame(
        [(1, 1, "CU1", "Sam", None, "DE", "Single", "Male", D(1990, 1, 1), D(2020, 1, 1)),
         (2, 2, "CU2", "Ann", "Lee", "US", "Single", "Female", D(2010, 1, 1), D(2020, 1, 1))],
        "customer_key long, customer_id long, customer_number string, first_name string, last_name string, country string, "
        "marital_status string, gender string, birth_date date, create_date date",
    )
    products = spark.createDataFrame(
        [(1, 10, "P-1", "Bike", "BI_KE", "Bicycles", "Road", "No", 99, "Road", D(2019, 1, 1)),
         (2, 20, "P-2", "Bell", "AC_BE", "Accessories", "Bells", "No", 1001, "Other Sales", D(2019, 1, 1))],
        "product_key long, product_id long, product_number string, product_name string, category_id string, category string, "
        "sub_category string, maintenance string, cost int, product_line string, start_date date",
    )
    sales = spark.createDataFrame(
        [(f"SO{i}", pk, cid, d, d, d, amt, 1, amt) for i, (pk, cid, d, amt) in enumerate(lines)],
        "order_number string, product_key long, customer_id long, order_date date, shipping_date date, due_date date, "
        "sales_amount int, quantity int, price int",
    )
    return Star(customers=customers, products=products, sales=sales)


def test_running_mean_of_yearly_means(spark):
    star = small_star(spark, [(1, 1, D(2020, 1, 1), 10), (1, 1, D(2020, 2, 1), 20), (1, 1, D(2021, 1, 1), 100)])
    got = [tuple(r) for r in analysis.cumulative_sales(star).collect()]
    assert got == [(2020, 30, Decimal("15.00")), (2021, 130, Decimal("57.50"))]


def test_product_performance_against_average_and_prior_year(spark):
    star = small_star(spark, [(1, 1, D(2019, 5, 1), 2), (1, 1, D(2021, 5, 1), 3)])
    got = [tuple(r) for r in analysis.product_performance(star).collect()]
    assert got == [
        (2019, "Bike", 2, 3, -1, "Below avg", None, None, "No change"),
        (2021, "Bike", 3, 3, 0, "Avg", 2, 1, "Increase"),
    ]


def test_category_share_text(spark):
    star = small_star(spark, [(1, 1, D(2020, 1, 1), 7), (2, 2, D(2020, 1, 1), 1)])
    got = [tuple(r) for r in analysis.category_share(star).collect()]
    assert got == [("Bicycles", 8, "87.50%"), ("Accessories", 8, "12.50%")]


def test_customer_report_row(spark):
    lines = [(1, 1, D(2023, 1, 31), 50), (2, 1, D(2023, 2, 28), 51), (1, None, D(2023, 1, 1), 5), (1, 1, None, 999)]
    report = {r.customer_key: r for r in analysis.customer_report(small_star(spark, lines), dt.datetime(2023, 3, 1)).collect()}
    sam = report[1]
    assert sam.customer_name == "Sam " and sam.age_group == "30-39" and sam.customer_segment == "New"
    assert (sam.total_orders, sam.total_sales_amount, sam.total_products, sam.lifespan_months) == (2, 101, 2, 0)
    assert (sam.recency_years, sam.recency_months, sam.recency_days) == (0, 0, 1)
    assert sam.avg_sales_val == 50 and sam.avg_monthly_spend == Decimal("101.00")
    assert report[None].customer_name == " " and report[None].age_group == "Above 40"


def test_star_keeps_unmatched_and_multiplies_duplicates(spark):
    prd = spark.createDataFrame(
        [(1, "AA-01-P-1", "X", 1, "M", D(2020, 1, 1), None), (2, "BB-02-P-1", "Y", 1, "M", D(2020, 1, 1), None)],
        BRONZE_DDL["crm_prd_info"],
    )
    cats = spark.createDataFrame([("AA_01", "C", "S", "No")], BRONZE_DDL["erp_px_cat_g1v2"])
    cust = spark.createDataFrame([(7, "CU7", "A", "B", "M", "M", D(2020, 1, 1))], BRONZE_DDL["crm_cust_info"])
    locs = spark.createDataFrame([("CU-7", "DE"), ("CU7", "FR")], BRONZE_DDL["erp_loc_a101"])
    demo = spark.createDataFrame([], BRONZE_DDL["erp_cust_az12"])
    sales = spark.createDataFrame(
        [("SO1", "P-1", 7, 20240101, 20240102, 20240103, 10, 1, 10), ("SO2", "P-1", 99, 20240101, 20240102, 20240103, 10, 1, 10)],
        BRONZE_DDL["crm_sales_details"],
    )
    products = dim_product(cleansing.clean_products(prd, AS_OF), cleansing.clean_categories(cats, AS_OF))
    customers = dim_customers(
        cleansing.clean_customers(cust, AS_OF), cleansing.clean_demographics(demo, AS_OF), cleansing.clean_locations(locs, AS_OF)
    )
    assert sorted(r.customer_key for r in customers.collect()) == [1, 2]  # two location rows
    fact = fact_sales(cleansing.clean_sales(sales, AS_OF), products, customers).collect()
    assert len([r for r in fact if r.order_number == "SO1"]) == 4  # two products x two customer rows
    unknown = [r for r in fact if r.order_number == "SO2"]
    assert len(unknown) == 2 and all(r.customer_id is None for r in unknown)


def test_cohort_retention_lists_years_without_buyers(spark):
    lines = [(1, 1, D(2020, 1, 1), 5), (1, 1, D(2020, 3, 1), 5), (1, 1, D(2022, 1, 1), 5), (1, 2, D(2020, 1, 1), 5), (1, 3, D(2023, 1, 1), 5)]
    lines += [(1, None, D(2019, 1, 1), 5), (1, 2, None, 5)]
    got = {tuple(r) for r in analysis.cohort_retention(small_star(spark, lines)).collect()}
    assert got == {(2020, 2020, 2, 2, 1.0), (2020, 2021, 2, 0, 0.0), (2020, 2022, 2, 1, 0.5), (2020, 2023, 2, 0, 0.0), (2023, 2023, 1, 1, 1.0)}


def test_price_bands_keep_unknown_products_and_prices(spark):
    day = D(2020, 1, 1)
    lines = [(1, 1, day, 99), (1, 1, day, 100), (1, 1, day, 500), (2, 1, day, 1001), (None, 1, day, None), (9, 1, day, 501), (1, 1, None, 7)]
    got = {tuple(r) for r in analysis.category_price_bands(small_star(spark, lines)).collect()}
    assert got == {
        ("Bicycles", 2020, "Below 100", 1, 99), ("Bicycles", 2020, "100-500", 2, 600), ("Accessories", 2020, "Above 1000", 1, 1001),
        (None, 2020, None, 1, None), (None, 2020, "500-1000", 1, 501),
    }


def test_margins_use_the_cost_of_the_order_date(spark):
    products = spark.createDataFrame(
        [("P", D(2020, 1, 1), 3), ("P", D(2020, 1, 1), 4), ("P", D(2020, 6, 1), 6), ("Q", D(2020, 1, 1), 0), ("P", None, 50)],
        "prd_key string, prd_start_dt date, prd_cost int",
    )
    sales = spark.createDataFrame(
        [("P", D(2020, 5, 31), 10, 1), ("P", D(2020, 6, 1), 20, 2), ("P", D(2020, 6, 1), 7, None), ("P", D(2019, 1, 1), 8, 1),
         ("Q", D(2020, 2, 1), 5, 1), (None, D(2020, 2, 1), None, 1), ("P", None, 9, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int",
    )
    got = {tuple(r) for r in analysis.product_margins(sales, products).collect()}
    assert got == {
        ("P", 2020, 37, 30, 16, 14, 100 * 14 / 30), ("P", 2019, 8, 0, 0, 0, None), ("Q", 2020, 5, 0, 0, 0, None), (None, 2020, 0, 0, 0, 0, None),
    }


def test_customer_numbers_on_which_feeds_disagree(spark):
    crm = spark.createDataFrame([(1, "A", "M"), (1, "A", "m "), (2, "B", "F"), (3, "C", "M"), (None, "C", "M"), (4, None, "M"), (5, "E", None)], "cst_id long, cst_key string, cst_gndr string")
    demographics = spark.createDataFrame([("A", "Male"), ("B", "Male"), ("C", "Male"), ("D", "n/a"), ("D", "Male"), ("E", "Male")], "cid string, gen string")
    locations = spark.createDataFrame([("A",), ("B",), ("C",), ("E",), (None,)], "cid string")
    got = {tuple(r) for r in quality.customer_source_mismatches(crm, demographics, locations).collect()}
    assert got == {("B", 1, 1, 1, True), ("C", 2, 1, 1, False), ("D", 0, 2, 0, False)}
