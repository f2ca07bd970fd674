"""Jobs on a loaded warehouse: streamed sales, stored reports, clean-up and error reports."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from spokewise.plans import baskets, cleansing, reports, retention
from spokewise.plans.star import fact_sales
from spokewise.sources import schemas

SALES = schemas.CRM_SALES_DETAILS
D = dt.date


def orders(warehouse, layer, table, column):
    return sorted(row[0] for row in warehouse.read(layer, table).select(column).collect())


def test_products_bought_together_equal_a_plain_count(spark):
    lines = [(f"SO{i}", f"P{i * j % 7}") for i in range(60) for j in range(i % 4 + 1)]
    lines += [("SO1", "P1")] * 50 + [(None, "P1"), (None, "P2"), ("SO3", None), ("SO3", "unknown"), ("SO900", "é"), ("SO900", "Z")]
    lines += [("huge", f"P{i % 9}") for i in range(3000)]
    known = [f"P{i}" for i in range(9)] + ["P1", "é", "Z", None]
    held = {}
    for order, product in lines:
        if order and product and product in known:
            held.setdefault(order, set()).add(product)
    single = Counter(product for products in held.values() for product in products)
    pairs = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    expected = {(a, b, n, single[a], single[b], n * len(held) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    found = baskets.products_bought_together(
        spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string"), spark.createDataFrame([(k,) for k in known], "prd_key string"))
    assert {tuple(row) for row in found.collect()} == expected


def test_customer_history(spark):
    rows = [
        (1, "CU1", " Ann", "Lee", "S", "F", D(2020, 1, 1)), (1, "CU1", "Ann ", "Lee", "s", "F", D(2020, 1, 1)),  # equal once cleaned
        (1, "CU1", "Ann", "Lee", "M", "F", D(2020, 1, 1)), (1, "CU1", "Ann", "Fox", "M", "F", D(2021, 6, 1)),
        (2, "CU2", "Bo", "Y", "S", "M", D(2020, 1, 1)), (2, "CU2", "Bo", "Z", "S", "M", None), (2, "CU2", "Bo", "X", "S", "M", None),
        (None, "a", "", "", "", "", D(2020, 1, 1)), (None, "b", "", "", "", "", D(2020, 1, 5)),
    ]
    found = cleansing.customer_history(spark.createDataFrame(rows, schemas.BRONZE_DDL["crm_cust_info"]))
    got = {(row["customer_id"], row["last_name"], row["marital_status"], row["customer_number"]): (row["valid_from"], row["valid_to"], row["is_current"]) for row in found.collect()}
    assert found.count() == 8 and got == {
        (1, "Lee", "Single", "CU1"): (D(2020, 1, 1), D(2021, 5, 31), False), (1, "Lee", "Married", "CU1"): (D(2020, 1, 1), D(2021, 5, 31), False),
        (1, "Fox", "Married", "CU1"): (D(2021, 6, 1), None, True),
        (2, "Y", "Single", "CU2"): (D(2020, 1, 1), None, False), (2, "Z", "Single", "CU2"): (None, None, True), (2, "X", "Single", "CU2"): (None, None, True),
        (None, "", "N/A", "a"): (D(2020, 1, 1), D(2020, 1, 4), False), (None, "", "N/A", "b"): (D(2020, 1, 5), None, True),
    }


FACT = "order_number string, product_key bigint, customer_id bigint, order_date date, sales_amount int"


def test_repeat_purchase_scores_learn_from_the_past_only(spark):
    """Customers with even ids order every half year, the others ordered once."""
    lines = []
    for customer in range(200):
        for half in range(2 * (2024 - 2019) if customer % 2 == 0 else 1):
            lines.append((f"SO{customer}-{half}", 1, customer, D(2019 + half // 2, 1 + 6 * (half % 2), 1 + customer % 28), 10))
    past = spark.createDataFrame([*lines, ("SOx", 1, None, D(2020, 1, 1), 5), ("SOy", 1, 500, None, 5)], FACT)
    later = past.union(spark.createDataFrame([(f"SOz{c}", 1, c, D(2024, 5, 1), 10) for c in range(1, 200, 2)] + [("SOn", 1, 999, D(2024, 1, 1), 1)], FACT))
    scores = {row["customer_id"]: (row["score"], row["bought"]) for row in retention.repeat_purchase_scores(past, D(2024, 1, 1)).collect()}
    known = {row["customer_id"]: (row["score"], row["bought"]) for row in retention.repeat_purchase_scores(later, D(2024, 1, 1)).collect()}
    assert set(scores) == set(known) == set(range(200))
    assert all(abs(scores[c][0] - known[c][0]) < 1e-6 for c in scores)
    assert min(scores[c][0] for c in range(0, 200, 2)) > max(scores[c][0] for c in range(1, 200, 2))
    assert not any(bought for _, bought in scores.values()) and all(known[c][1] == (c % 2 == 1) for c in known)


def test_repeat_purchase_scores_without_a_past_to_learn_from(spark):
    one = spark.createDataFrame([("SO1", 1, 1, D(2023, 5, 1), 10)], FACT)
    assert [tuple(row) for row in retention.repeat_purchase_scores(one, D(2024, 1, 1)).collect()] == [(1, 0.5, False)]
    assert retention.repeat_purchase_scores(one.where("false"), D(2024, 1, 1)).count() == 0
