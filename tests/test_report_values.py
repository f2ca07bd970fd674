"""Every report on one small star with NULLs, ties, repeated lines and repeated customers.

All rows are made up for the test, and the expected results are worked out by hand.
"""

import datetime as dt
from decimal import Decimal

import pytest

from spokewise.operators.profile import column_profile
from spokewise.plans import analysis, cleansing, exploration, quality, star
from spokewise.sources import schemas

D = dt.date
CUSTOMERS = [  # key, id, country, gender, birth date; customer 3 has two ERP rows
    (1, 1, "Germany", "Male", D(1980, 5, 1)), (2, 2, "Germany", "Female", D(1990, 1, 1)),
    (3, 3, "France", "Male", None), (4, 3, "Spain", "Male", D(1970, 1, 1)), (5, None, None, "N/A", None),
]
PRODUCTS = [  # key, name, category, cost; two products share a name, the lock is never sold
    (1, "Bike", "Bicycles", 100), (2, "Bike", "Bicycles", 500), (3, "Bell", "Gear", 99),
    (4, "Lamp", "Gear", 1001), (5, "Helmet", None, 0), (6, "Lock", "Gear", 501),
]
LINES = [  # order, product, customer, date, amount, quantity, price
    ("SO1", 1, 1, D(2020, 1, 31), 3000, 1, 3000), ("SO1", 2, 1, D(2021, 1, 31), 3000, 1, 3000),
    ("SO2", 3, 2, D(2020, 3, 1), 50, 5, 10), ("SO2", 3, 2, D(2020, 3, 1), 50, 5, 10),
    ("SO3", 4, 3, D(2022, 12, 31), 50, 1, 50), ("SO4", None, None, None, 70, None, None),
    (None, 5, 2, D(2021, 3, 1), None, 1, 7),
]
EXPECTED = {  # rows in order; a set where the order of ties is open
    exploration.distinct_countries: {("Germany",), ("France",), ("Spain",), (None,)},
    exploration.distinct_categories: {("Bicycles",), ("Gear",), (None,)},
    exploration.order_date_range: [(D(2020, 1, 31), D(2022, 12, 31), 2)],
    exploration.birth_date_range: [(D(1970, 1, 1), D(1990, 1, 1))],
    exploration.total_sales: [(6220,)],
    exploration.items_sold: [(14,)],
    exploration.average_price: [(pytest.approx(6077 / 6),)],
    exploration.order_line_count: [(6,)],
    exploration.order_count: [(4,)],
    exploration.product_count: [(6,)],
    exploration.customer_count: [(4,)],
    exploration.ordering_customer_count: [(3,)],
    exploration.kpi_summary: {
        ("Total_sales", Decimal("6220.00")), ("Total_qty", Decimal("14.00")), ("Avg_price", Decimal("1012.83")),
        ("Order_count", Decimal("6.00")), ("Distinct_order_count", Decimal("4.00")), ("Product_count", Decimal("6.00")),
        ("Customer_count", Decimal("4.00")), ("Customers_with_orders", Decimal("3.00")),
    },
    exploration.customers_by_country: {("Germany", 2), ("France", 1), ("Spain", 1), (None, 1)},
    exploration.customers_by_gender: {("Male", 3), ("Female", 1), ("N/A", 1)},
    exploration.products_by_category: [("Gear", 3), ("Bicycles", 2), (None, 1)],
    exploration.average_cost_by_category: [("Gear", Decimal("533.67")), ("Bicycles", Decimal("300.00")), (None, Decimal("0.00"))],
    exploration.revenue_by_category: [("Bicycles", 6000), ("Gear", 150), (None, 70)],
    exploration.revenue_by_customer: [(1, 6000), (2, 100), (None, 70), (3, 50)],
    exploration.order_lines_by_country: {("Germany", 4), ("France", 1), ("Spain", 1), (None, 1)},
    exploration.top_products: [("Helmet", None), ("Bike", 6000), ("Bell", 100), (None, 70), ("Lamp", 50)],
    exploration.top_products_ranked: [("Helmet", None, 1), ("Bike", 6000, 2), ("Bell", 100, 3), (None, 70, 4), ("Lamp", 50, 5)],
    exploration.bottom_products: [("Lamp", 50), (None, 70), ("Bell", 100), ("Bike", 6000), ("Helmet", None)],
    analysis.sales_by_year: [(2020, 3100), (2021, 3000), (2022, 50)],
    analysis.cost_segments: {(2, "100-500"), (2, "Below 100"), (1, "500-1000"), (1, "Above 1000")},
    analysis.customer_segments: {(1, "VIP"), (1, "Regular"), (1, "New")},
}


@pytest.fixture(scope="module")
def small(spark):
    customers = [(k, i, f"CU{i}", "A", "B", country, "Single", gender, born, None) for k, i, country, gender, born in CUSTOMERS]
    products = [(k, k, f"P-{k}", name, "AA_BB", category, "S", "No", cost, "Road", None) for k, name, category, cost in PRODUCTS]
    sales = [(order, product, customer, day, day, day, *rest) for order, product, customer, day, *rest in LINES]
    return star.Star(
        spark.createDataFrame(customers, "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
                              "last_name string, country string, marital_status string, gender string, birth_date date, create_date date"),
        spark.createDataFrame(products, "product_key bigint, product_id bigint, product_number string, product_name string, category_id string, "
                              "category string, sub_category string, maintenance string, cost int, product_line string, start_date date"),
        spark.createDataFrame(sales, "order_number string, product_key bigint, customer_id bigint, order_date date, shipping_date date, "
                              "due_date date, sales_amount int, quantity int, price int"),
    )


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(small, report):
    rows, expected = [tuple(row) for row in report(small).collect()], EXPECTED[report]
    if isinstance(expected, set):
        assert len(rows) == len(expected) and set(rows) == expected
        figures = [row[-1] for row in rows if isinstance(row[-1], int)]
        assert figures == sorted(figures, reverse=True)
    else:
        assert rows == expected


def test_top_and_bottom_take_the_number_asked_for(small):
    assert [row[0] for row in exploration.top_products(small, 2).collect()] == ["Helmet", "Bike"]
    assert [row[0] for row in exploration.bottom_products(small, 2).collect()] == ["Lamp", None]


def test_column_profile_counts_exact_values(spark):
    rows = spark.createDataFrame([("a", 1), ("A", None), ("a ", 1), ("a", None), (None, None)], "`odd.name` string, n int")
    assert [tuple(row) for row in column_profile(rows).collect()] == [("odd.name", 1, "string", 1, 3), ("n", 2, "int", 3, 1)]
    assert [tuple(row)[3:] for row in column_profile(rows.where("false")).collect()] == [(0, 0), (0, 0)]


def test_customer_names_and_codes(spark):
    rows = [(1, " CU1 ", "  Ann ", "\tLee ", " m", "F ", None), (2, "CU2", "", None, "x", None, None), (3, None, "Bo", "Y", "S", "male", None)]
    cleaned = cleansing.clean_customers(spark.createDataFrame(rows, schemas.BRONZE_DDL["crm_cust_info"]), dt.datetime(2025, 7, 1))
    assert sorted(tuple(row)[:6] for row in cleaned.collect()) == [
        (1, " CU1 ", "Ann", "\tLee", "Married", "Female"), (2, "CU2", "", None, "N/A", "N/A"), (3, None, "Bo", "Y", "Single", "N/A"),
    ]


def test_categories_are_copied(spark):
    rows = [("AA_BB", "Gear ", "", None), ("AA_BB", "Gear ", "", None), (None, None, None, "Yes")]
    copied = cleansing.clean_categories(spark.createDataFrame(rows, schemas.BRONZE_DDL["erp_px_cat_g1v2"]), dt.datetime(2025, 7, 1))
    assert sorted(map(str, copied.collect())) == sorted(str(row) for row in copied.sparkSession.createDataFrame(
        [(*row, dt.datetime(2025, 7, 1)) for row in rows], copied.schema).collect())


def test_lines_without_a_dimension_row(spark, small):
    sales = spark.createDataFrame([("P-1", 1), ("P-1", 9), ("p-1", None), (None, 9)], "sls_prd_key string, sls_cust_id bigint")
    found = quality.orphan_sales_lines(sales, small.products, small.customers)
    assert {tuple(row) for row in found.collect()} == {("unknown_product", 2), ("unknown_customer", 3)}


def test_customers_without_a_number_stay_unmatched_and_spread_out(spark):
    """A third of all customers have no number, and the ERP tables have rows without one, too."""
    customers = [(i, None if i % 3 == 0 else f"CU{i}", "A", "B", "N/A", "N/A", None) for i in range(300)]
    silver = spark.createDataFrame(customers, schemas.BRONZE_DDL["crm_cust_info"])
    demographics = spark.createDataFrame([(None, D(1990, 1, 1), "Male"), ("CU1", D(1980, 1, 1), "Male")], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([(None, "France"), ("CU1", "Spain"), ("CU1", "Germany")], "cid string, cntry string")
    found = star.dim_customers(silver, demographics, locations)
    rows = sorted(tuple(row) for row in found.select("customer_key", "customer_id", "country", "birth_date").collect())
    assert [row[0] for row in rows] == list(range(1, 302))
    assert [row[1:] for row in rows if row[2] or row[3]] == [(1, "Germany", D(1980, 1, 1)), (1, "Spain", D(1980, 1, 1))]
