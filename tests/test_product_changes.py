"""Product change jobs against their reference SQL, typed-field rules and stated laws."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeline.functions.text import parse_decimal, parse_int
from storeline.plans import product_changes as pc
from storeline.sources.store import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (pc.add_products_job, pc.ADD_PRODUCTS_SQL),
    (pc.update_products_job, pc.UPDATE_PRODUCTS_SQL),
    (pc.soft_delete_products_job, pc.SOFT_DELETE_PRODUCTS_SQL),
    (pc.apply_product_changes_job, pc.APPLY_PRODUCT_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, scale):
    store_dir = data_dir(scale)
    assert_same_rows(query(spark, store_dir), duck_for(store_dir), sql)


def test_typed_field_rules(spark):
    texts = [" 19.99 ", "1.005", "abc", "", "123456789", "-5.00", "1,299.00", "1.5", "99999999999", "x", None, "+3"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = df.select(parse_decimal("t").cast("string"), parse_int("t")).collect()
    prices = [r[0] for r in got]
    ints = [r[1] for r in got]
    assert prices == ["19.99", "1.01", None, None, None, "-5.00", None, "1.50", None, None, None, "3.00"]
    assert ints == [None, None, None, None, 123456789, None, None, None, None, None, None, 3]


def _inputs(spark, store_dir):
    return (read_table(spark, store_dir, "product"), read_table(spark, store_dir, "product_change"),
            read_table(spark, store_dir, "category"))


def test_accepted_plus_rejected_is_all(spark, small_dir):
    product, changes, category = _inputs(spark, small_dir)
    parsed = pc.parse_changes(changes, category)
    assert parsed.count() == changes.count()
    rejected = pc.apply_product_changes(product, changes, category).rejected.count()
    assert parsed.where(F.col("reason").isNull()).count() + rejected == changes.count()


def test_soft_delete_is_idempotent(spark, small_dir):
    product, changes, _ = _inputs(spark, small_dir)
    once = pc.soft_delete_products(product, changes).table
    twice = pc.soft_delete_products(once, changes).table
    assert sorted(once.collect()) == sorted(twice.collect())


def test_update_of_product_added_earlier_applies(spark):
    product = spark.createDataFrame([(5, "a", None, Decimal("1.00"), 1, 1, False)],
                                    "product_id BIGINT, product_name STRING, description STRING, "
                                    "price DECIMAL(10,2), stock_quantity INT, category_id BIGINT, is_deleted BOOLEAN")
    category = spark.createDataFrame([(1, "c", 1)], "category_id BIGINT, category_name STRING, department_id BIGINT")
    rows = [(1, "update", 6, "too early", None, "1", "1", "1"),
            (2, " ADD", None, "new", None, "2.00", "3", "1"),
            (3, "update", 6, "renamed", "d", "4.00", "5", "1"),
            (4, "delete", 6, None, None, None, None, None),
            (5, "update", 99, "unknown", None, "1", "1", "1"),
            (6, "add", None, "bad", None, "1,299.00", "3", "1")]
    changes = spark.createDataFrame(
        [(*r, None) for r in rows],
        "seq BIGINT, action STRING, product_id BIGINT, product_name STRING, description STRING, price STRING, "
        "stock_quantity STRING, category_id STRING, changed_at TIMESTAMP_NTZ")
    result = pc.apply_product_changes(product, changes, category)
    table = {r.product_id: r for r in result.table.collect()}
    assert sorted(table) == [5, 6]
    assert (table[6].product_name, str(table[6].price), table[6].stock_quantity, table[6].is_deleted) == \
        ("renamed", "4.00", 5, True)
    assert [(r.seq, r.reason) for r in result.rejected.collect()] == [(6, "invalid_price")]
