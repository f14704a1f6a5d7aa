"""Integrity checks against their reference SQL, and planted faults reported once each."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from storeline.plans import quality
from storeline.schema import STORE_SCHEMAS
from storeline.sources.store import Store, read_store
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (quality.check_unique_query, quality.CHECK_UNIQUE_SQL),
    (quality.check_foreign_keys_query, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.check_required_columns_query, quality.CHECK_REQUIRED_COLUMNS_SQL),
    (quality.check_account_fields_query, quality.CHECK_ACCOUNT_FIELDS_SQL),
    (quality.data_quality_audit_job, quality.DATA_QUALITY_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, scale):
    store_dir = data_dir(scale)
    n = assert_same_rows(query(spark, store_dir), duck_for(store_dir), sql)
    assert n > 0


@pytest.fixture
def damaged(spark):
    """A tiny store with one planted fault of each kind (names and hashes made up for the test)."""
    m = decimal.Decimal
    t = dt.datetime(2024, 1, 1)
    rows = {
        "department": [(1, "Garden"), (1, "Garden copy")],
        "category": [(10, "Rugs", 1), (11, "Lamps", 99)],
        "product": [(100, "x" * 151, None, m("1.00"), 1, 10, False), (101, "ok", "d", m("2.00"), 1, 77, True)],
        "shopper": [(1, "Ann", "Lee", "ann@shop.test", "h"), (2, " ", "Roe", "ANN@shop.test", "h")],
        "staff": [(1, "Bo", "Ng", "bo@corp", "h", "Stock Clerk"), (2, "Cy", None, "cy@corp.test", "h", "admin")],
        "purchase": [(5, 1, t, m("3.00"), False), (6, 42, t, m("1.00"), True)],
        "order_line": [(7, 5, 100, 1, m("1.00")), (7, 5, 100, 1, m("1.00")), (8, 999, 555, 2, m("1.00"))],
    }
    return Store(**{n: spark.createDataFrame(r, STORE_SCHEMAS[n]) for n, r in rows.items()})


def test_planted_faults_reported_once(damaged):
    unique = {(r.table_name, r.column_name, r.value, r.occurrences) for r in quality.check_unique(damaged).collect()}
    assert unique == {("department", "department_id", "1", 2), ("order_line", "order_item_id", "7", 2),
                      ("shopper", "email", "ANN@shop.test", 2)}
    fks = sorted(tuple(r) for r in quality.check_foreign_keys(damaged).collect())
    assert fks == [("category", 11, "department_id", 99), ("order_line", 8, "order_id", 999),
                   ("order_line", 8, "product_id", 555), ("product", 101, "category_id", 77),
                   ("purchase", 6, "customer_id", 42)]
    required = sorted(tuple(r) for r in quality.check_required_columns(damaged).collect())
    assert required == [("product", 100, "product_name", "too_long"), ("staff", 2, "last_name", "null")]
    account = sorted(tuple(r) for r in quality.check_account_fields(damaged).collect())
    assert account == [("shopper", 2, "empty_name"), ("staff", 1, "bad_email"), ("staff", 1, "bad_role"),
                       ("staff", 2, "empty_name")]


def test_key_check_uses_more_tasks_for_more_rows(spark, small_dir, monkeypatch):
    from storeline.operators import sizes
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 1000)
    store = read_store(spark, small_dir)
    assert quality.check_unique(store).rdd.getNumPartitions() > store.order_line.count() / 1000
