"""Golden tests on the store's original seed and on the state behind its three saved exports,
plus one edge case per tricky rule.  Names and e-mails are the seed's sample accounts; hashes are made up."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeline.plans import integrity, placing, product_changes, registration, reports
from storeline.schema import BATCH_SCHEMAS, STORE_SCHEMAS
from storeline.sources.export import export_csv
from storeline.sources.store import Store

D = Decimal
WHEN = dt.datetime(2024, 12, 12, 1, 30)

# The seed's products: name, description, price, stock, category.
SEED_PRODUCTS = [
    ("iPad Air", "Sample 1", "599.99", 50, 1),
    ("MacBook Air", "Sample 2", "999.99", 30, 2),
    ("Non-Stick Pan", "Sample 3", "29.99", 100, 3),
    ("Dining Table", "Sample 4", "299.99", 10, 4),
    ("Men’s T-Shirt", "Sample 5", "19.99", 200, 5),
    ("Women’s Dress", "Sample 6", "49.99", 80, 6),
    ("Android Tablet", "Sample 7", "299.99", 40, 1),
    ("Chef’s Knife", "Sample 8", "79.99", 60, 3),
    ("Laptop Stand", "Sample 9", "39.99", 25, 2),
]


def _store(spark, products, customers=None, orders=None, items=None, departments=None, deleted=()):
    rows = {
        "department": departments or [(1, "Electronics"), (2, "Home & Kitchen"), (3, "Clothing")],
        "category": [(1, "Tablets", 1), (2, "Laptops", 1), (3, "Cookware", 2), (4, "Furniture", 2),
                     (5, "Men’s Apparel", 3), (6, "Women’s Apparel", 3)],
        "product": [(i, n, d, D(p), s, c, i in deleted) for i, (n, d, p, s, c) in products],
        "shopper": customers or [(1, "John", "Doe", "john.doe@example.com", "hash-1"),
                                 (2, "Jane", "Smith", "jane.smith@example.com", "hash-2")],
        "staff": [(1, "Alice", "Johnson", "alice.johnson@example.com", "hash-3", "Manager"),
                  (2, "Bob", "Williams", "bob.williams@example.com", "hash-4", "Inventory Clerk")],
        "purchase": orders or [(1, 1, WHEN, D("1199.98"), False), (2, 2, WHEN, D("49.99"), False)],
        "order_line": items or [(1, 1, 1, 1, D("599.99")), (2, 1, 2, 1, D("999.99")), (3, 2, 6, 1, D("49.99"))],
    }
    return Store(**{n: spark.createDataFrame(r, STORE_SCHEMAS[n]) for n, r in rows.items()})


@pytest.fixture
def seed(spark):
    return _store(spark, list(enumerate(SEED_PRODUCTS, 1)))


@pytest.fixture
def export_state(spark):
    """Products 1-3 kept, id 4 unused, all nine again as 5-13; a customer without orders."""
    products = list(enumerate(SEED_PRODUCTS[:3], 1)) + list(enumerate(SEED_PRODUCTS, 5))
    customers = [(1, "John", "Doe", "john.doe@example.com", "hash-1"),
                 (2, "Jane", "Smith", "jane.smith@example.com", "hash-2"),
                 (3, "Customer", "Customer", "customer@example.com", "hash-5")]
    return products, customers


def _csv_lines(spark, df, report, folder):
    path = export_csv(df, report, folder, WHEN, single_file=True)
    files = [f for f in glob.glob(f"{path}/part-*") if not f.endswith(".crc")]
    return open(files[0], encoding="utf-8").read().splitlines()


def test_saved_exports_are_reproduced(spark, export_state, scratch):
    products, customers = export_state
    before = _store(spark, products, customers)
    assert _csv_lines(spark, reports.sales_by_department(before), "sales_by_department", scratch) == [
        "department_name,total_sales", "Electronics,1649.97"]
    after = _store(spark, products, customers, deleted={1})
    assert _csv_lines(spark, reports.popular_products(after), "popular_products", scratch) == [
        "product_name,price,total_ordered",
        "MacBook Air,999.99,1", "MacBook Air,999.99,1", "Non-Stick Pan,29.99,0", "iPad Air,599.99,0",
        "Non-Stick Pan,29.99,0", "Dining Table,299.99,0", "Men’s T-Shirt,19.99,0", "Women’s Dress,49.99,0",
        "Android Tablet,299.99,0", "Chef’s Knife,79.99,0", "Laptop Stand,39.99,0"]
    assert _csv_lines(spark, reports.customer_orders(after), "customer_orders", scratch) == [
        "customer_name,number_of_orders,total_spent",
        "John Doe,1,1199.98", "Jane Smith,1,49.99", "Customer Customer,0,"]


def test_deleted_orders_still_count_as_sales_but_drop_customers(spark):
    store = _store(spark, list(enumerate(SEED_PRODUCTS, 1)),
                   orders=[(1, 1, WHEN, D("1199.98"), False), (2, 2, WHEN, D("49.99"), True)])
    assert sorted(tuple(r) for r in reports.sales_by_department(store).collect()) == \
        [("Clothing", D("49.99")), ("Electronics", D("1599.98"))]
    assert [r.customer_name for r in reports.customer_orders(store).collect()] == ["John Doe"]


def test_namesake_departments_merge(spark):
    store = _store(spark, list(enumerate(SEED_PRODUCTS, 1)),
                   departments=[(1, "Electronics"), (2, "Home & Kitchen"), (3, "electronics")])
    rows = reports.sales_by_department(store).collect()
    assert len(rows) == 1 and rows[0].department_name.lower() == "electronics"
    assert rows[0].total_sales == D("1649.97")


def _changes(spark, rows):
    return spark.createDataFrame([(*r, WHEN) for r in rows], BATCH_SCHEMAS["product_change"])


def test_unknown_ids_change_nothing_and_bad_fields_are_rejected(spark, seed):
    changes = _changes(spark, [
        (1, "update", 999, "x", None, "1.00", "1", "1"), (2, "delete", 999, None, None, None, None, None),
        (3, "add", None, "y" * 151, None, "1.00", "1", "1"), (4, "add", None, "ok", None, "123456789", "1", "1"),
        (5, "add", None, "ok", None, "1.00", "1", "99"), (6, "add", None, "cheap", None, "-1.00", "1", "1")])
    result = product_changes.apply_product_changes(seed.product, changes, seed.category)
    reasons = {r.seq: r.reason for r in result.rejected.collect()}
    assert reasons == {3: "name_too_long", 4: "invalid_price", 5: "unknown_category"}
    table = {r.product_id: r for r in result.table.collect()}
    assert sorted(table) == list(range(1, 11)) and table[10].price == D("-1.00")
    original = {r.product_id: tuple(r) for r in seed.product.collect()}
    assert all(tuple(table[i]) == original[i] for i in original)


def test_same_email_blocks_a_customer_but_not_an_employee(spark, seed):
    # The seed customer's address in capitals, sent once as each kind of account.
    signup = spark.createDataFrame(
        [(1, "customer", "J", "D", "JOHN.DOE@example.com", "hash-6", None, WHEN),
         (2, "employee", "J", "D", "JOHN.DOE@example.com", "hash-7", "sales", WHEN)], BATCH_SCHEMAS["signup"])
    customers = registration.register_customers(signup, seed.shopper)
    employees = registration.register_employees(signup, seed.staff)
    assert [r.reason for r in customers.rejected.collect()] == ["email_taken"]
    assert [(r.employee_id, r.seq) for r in employees.accepted.collect()] == [(3, 2)]


def test_restricted_delete_and_cascading_rekey(spark, seed):
    store = seed.replace(product=seed.product.withColumn("is_deleted", F.col("product_id").isin(1, 9)))
    outcomes = {r.product_id: r.outcome for r in integrity.delete_restrict(store.product, store.order_line)
                .outcomes.collect()}
    assert outcomes == {1: "rejected", 9: "removed"}
    mapping = spark.createDataFrame([(6, 60)], "old_id BIGINT, new_id BIGINT")
    moved = integrity.rekey_cascade(seed.product, seed.order_line, mapping)
    assert moved.order_line.where("order_item_id = 3").first().product_id == 60
    assert sorted(tuple(r) for r in reports.sales_by_department(seed.replace(
        product=moved.product, order_line=moved.order_line)).collect()) == \
        sorted(tuple(r) for r in reports.sales_by_department(seed).collect())


def test_an_order_with_one_bad_line_is_rejected_whole(spark, seed):
    requests = spark.createDataFrame(
        [(7, 1, 1, None, None, WHEN, [(1, 1, D("599.99")), (555, 1, D("1.00"))]),
         (8, 2, 2, None, None, WHEN, [])], BATCH_SCHEMAS["order_request"])
    result = placing.place_orders(requests, seed.shopper, seed.product, seed.purchase, seed.order_line)
    assert [(r.seq, r.reason) for r in result.rejected.collect()] == [(1, "invalid_line")]
    placed = result.headers.collect()
    assert [(r.order_id, r.seq, r.line_count, r.total_price, r.order_date) for r in placed] == \
        [(3, 2, 0, D("0.00"), WHEN)]
    assert result.lines.count() == 0
