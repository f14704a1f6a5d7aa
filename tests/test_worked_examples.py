"""Results worked out by hand on a small made-up store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from storeline.functions.text import is_well_formed_email, parse_int
from storeline.plans import integrity, reports
from storeline.schema import STORE_SCHEMAS
from storeline.sources.store import SchemaMismatch, Store, read_table

MONDAY = dt.datetime(2024, 1, 1)


def _store(spark, **changed):
    rows = {
        "department": [(1, "Kitchen")],
        # Category 3 names a department that is not there.
        "category": [(1, "Pans", 1), (2, "Knives", 1), (3, "Lost", 9)],
        "product": [(1, "Wok", None, D("20.00"), 5, 1, False), (2, "Pot", "", D("30.00"), 4, 1, False),
                    (3, "Lid", None, D("5.00"), 3, 1, False), (4, "Old pan", None, D("9.00"), 0, 1, True),
                    (5, "Knife", None, D("15.00"), 2, 2, False), (6, "Ghost", None, D("1.00"), 1, 3, False)],
        "shopper": [(1, "Ann", "Lee", "a@x.org", "h"), (2, "Bo", "Ray", "b@x.org", "h"), (3, "Cy", "Fox", "c@x.org", "h")],
        "staff": [],
        "purchase": [(1, 1, MONDAY, D("10.00"), False), (2, 1, MONDAY, D("15.50"), False),
                     (3, 2, MONDAY, D("99.00"), True)],
        # Line 12 was delivered twice.
        "order_line": [(11, 1, 1, 2, D("20")), (12, 1, 5, 3, D("15")), (12, 1, 5, 3, D("15")), (13, 3, 1, 4, D("20")),
                       (14, 2, 4, 8, D("9"))],
    } | changed
    return Store(**{n: spark.createDataFrame(r, STORE_SCHEMAS[n]) for n, r in rows.items()})


def test_popular_products(spark):
    got = [(r.product_name, r.total_ordered) for r in reports.popular_products(_store(spark)).collect()]
    assert got == [("Wok", 6), ("Knife", 3), ("Pot", 0), ("Lid", 0), ("Ghost", 0)]


def test_customer_orders_leave_out_deleted_ones(spark):
    got = [tuple(r) for r in reports.customer_orders(_store(spark)).collect()]
    assert got == [("Ann Lee", 2, D("25.50")), ("Cy Fox", 0, None)]


@pytest.mark.parametrize("mapping", [[(1, 2), (2, 3)], [(1, 2), (2, 1)]], ids=["chain", "swap"])
def test_key_changes_to_an_existing_id_are_refused(spark, mapping):
    store = _store(spark)
    done = integrity.rekey_cascade(store.product, store.order_line,
                                   spark.createDataFrame(mapping, "old_id long, new_id long"))
    assert {r.reason for r in done.rejected.collect()} == {"new_id_exists"}
    assert sorted(r.product_id for r in done.product.collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(done.order_line.collect()) == sorted(store.order_line.collect())


def test_every_file_is_checked(spark, scratch):
    lines = _store(spark).order_line
    lines.write.parquet(f"{scratch}/order_line.parquet")
    lines.drop("unit_price").write.mode("append").parquet(f"{scratch}/order_line.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "order_line", verify=True)


def test_a_line_break_at_the_end_is_not_well_formed(spark):
    df = spark.createDataFrame([("a@b.co\n", "5\n"), ("a@b.co", "5")], "e string, n string")
    got = df.select(is_well_formed_email("e"), parse_int("n")).collect()
    assert [tuple(r) for r in got] == [(False, None), (True, 5)]
