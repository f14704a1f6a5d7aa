"""Registration and order placement against their reference SQL and their laws."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from storeline.functions.text import ci
from storeline.plans import placing, registration
from storeline.sources.store import read_snapshot, read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (registration.register_customers_job, registration.REGISTER_CUSTOMERS_SQL),
    (registration.register_employees_job, registration.REGISTER_EMPLOYEES_SQL),
    (placing.place_orders_job, placing.PLACE_ORDERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, scale):
    store_dir = data_dir(scale)
    assert assert_same_rows(query(spark, store_dir), duck_for(store_dir), sql) > 0


def test_accepted_emails_are_distinct_and_new(spark, small_dir):
    signup = read_table(spark, small_dir, "signup")
    shopper = read_table(spark, small_dir, "shopper")
    result = registration.register_customers(signup, shopper)
    keys = [r[0] for r in result.accepted.select(ci("email").cast("string")).collect()]
    lowered = [k.lower() for k in keys]
    assert len(set(lowered)) == len(lowered)
    assert result.accepted.join(shopper, ci(result.accepted.email) == ci(shopper.email), "left_semi").count() == 0
    customers = signup.where("account_type = 'customer'").count()
    assert result.accepted.count() + result.rejected.count() == customers


def test_snapshots_hold_old_and_new_accounts(spark, small_dir, scratch):
    shopper = read_table(spark, small_dir, "shopper")
    first = registration.register_customers(read_table(spark, small_dir, "signup"), shopper)
    one = registration.write_registration(spark, first, "shopper", small_dir, f"{scratch}/one")
    grown = read_snapshot(spark, one, "shopper")
    assert grown.count() == shopper.count() + first.accepted.count() == grown.select("customer_id").distinct().count()
    # A made-up request on top of the first snapshot; the batch sent again adds nothing else.
    late = (read_table(spark, small_dir, "signup").where("account_type = 'customer'").limit(1)
            .withColumns({"seq": F.lit(10**12), "email": F.lit("late@made-up.example"), "first_name": F.lit("L"),
                          "last_name": F.lit("M"), "password_hash": F.lit("x")}))
    second = registration.register_customers(read_table(spark, small_dir, "signup").unionByName(late), grown)
    two = registration.write_registration(spark, second, "shopper", one, f"{scratch}/two")
    assert second.accepted.count() == 1
    assert read_snapshot(spark, two, "shopper").count() == grown.count() + 1


def test_placement_is_all_or_nothing(spark, small_dir, scratch):
    tables = {t: read_table(spark, small_dir, t) for t in ("order_request", "shopper", "product", "purchase",
                                                           "order_line")}
    result = placing.place_orders(*tables.values())
    headers = {r.order_id: r.line_count for r in result.headers.collect()}
    lines = Counter(r.order_id for r in result.lines.collect())
    assert {k: v for k, v in headers.items() if v} == dict(lines)
    ids = sorted(headers)
    top = tables["purchase"].agg(F.max("order_id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    out = placing.write_placement(spark, result, small_dir, f"{scratch}/snap")
    assert read_snapshot(spark, out, "purchase").count() == tables["purchase"].count() + len(ids)
    assert read_snapshot(spark, out, "order_line").count() == tables["order_line"].count() + sum(lines.values())
    assert read_table(spark, out, "purchase").count() == len(ids), "stored orders are not copied"
    considered = tables["order_request"].dropDuplicates(["seq"]).count()
    assert len(ids) + result.rejected.count() == considered


def test_accounts_are_compared_with_sign_ups_once(spark, small_dir):
    """Neither the accepted nor the rejected rows read the accounts again."""
    result = registration.register_customers(read_table(spark, small_dir, "signup"), read_table(spark, small_dir, "shopper"))
    assert not any("shopper" in f for rows in (result.accepted, result.rejected) for f in rows.inputFiles())
