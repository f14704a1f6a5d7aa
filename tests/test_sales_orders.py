"""Sales and order analytics against their reference SQL, plus their stated laws."""

from __future__ import annotations

from collections import defaultdict

import pytest

from storeline.plans import orders, reports, sales
from storeline.sources.store import read_store
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (sales.sales_by_category_query, sales.SALES_BY_CATEGORY_SQL),
    (sales.monthly_sales_by_department_query, sales.MONTHLY_SALES_BY_DEPARTMENT_SQL),
    (sales.top_products_per_department_query, sales.TOP_PRODUCTS_PER_DEPARTMENT_SQL),
    (sales.lost_sales_deleted_products_query, sales.LOST_SALES_DELETED_PRODUCTS_SQL),
    (sales.price_drift_by_product_query, sales.PRICE_DRIFT_BY_PRODUCT_SQL),
    (sales.inventory_value_by_department_query, sales.INVENTORY_VALUE_BY_DEPARTMENT_SQL),
    (sales.order_total_mismatch_query, sales.ORDER_TOTAL_MISMATCH_SQL),
    (orders.daily_orders_query, orders.DAILY_ORDERS_SQL),
    (orders.dormant_customers_query, orders.DORMANT_CUSTOMERS_SQL),
    (orders.customer_order_span_query, orders.CUSTOMER_ORDER_SPAN_SQL),
    (orders.basket_size_distribution_query, orders.BASKET_SIZE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, scale):
    store_dir = data_dir(scale)
    assert_same_rows(query(spark, store_dir), duck_for(store_dir), sql)


def test_category_sales_regroup_to_department_sales(spark, small_dir):
    store = read_store(spark, small_dir)
    by_dept = {r.department_name.lower(): r.total_sales for r in reports.sales_by_department(store).collect()}
    regrouped = defaultdict(int)
    for r in sales.sales_by_category(store).collect():
        regrouped[r.department_name.lower()] += r.total_sales
    assert {k: v for k, v in regrouped.items()} == by_dept


def test_basket_sizes_cover_every_order(spark, small_dir):
    store = read_store(spark, small_dir)
    total = sum(r.orders for r in orders.basket_size_distribution(store).collect())
    assert total == store.purchase.count()


def test_dormant_customers_are_those_without_live_orders(spark, small_dir):
    store = read_store(spark, small_dir)
    report = reports.customer_orders(store, ordered=False)
    zero = sum(1 for r in report.collect() if r.number_of_orders == 0)
    dormant = orders.dormant_customers(store)
    with_deleted_only = dormant.where("deleted_orders > 0").count()
    assert dormant.count() == zero + with_deleted_only


def test_top_products_plan_limits_before_the_shuffle(spark, small_dir):
    plan = sales.top_products_per_department(read_store(spark, small_dir))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan
