"""Reports against their reference SQL, plus the ordering and export rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeline.plans import reports
from storeline.sources.export import read_export
from storeline.sources.store import read_store
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def store(spark, small_dir):
    return read_store(spark, small_dir)


def test_sales_by_department_matches_sql(store, duck_small):
    n = assert_same_rows(reports.sales_by_department(store), duck_small, reports.SALES_BY_DEPARTMENT_SQL)
    assert n > 0


def test_unknown_report_fails(store):
    with pytest.raises(ValueError):
        reports.run_report(store, "no_such_report")


def test_export_round_trip(spark, small_dir, scratch):
    now = dt.datetime(2024, 12, 12, 1, 32, 59)
    df, path = reports.generate_report(spark, small_dir, "customer_orders", scratch, now)
    assert path.endswith("customer_orders_20241212_013259.csv")
    back = read_export(spark, path, reports.REPORT_SCHEMAS["customer_orders"])
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(df), key=repr)
    header = spark.read.text(path).first()[0]
    assert header == "customer_name,number_of_orders,total_spent"


def test_generated_report_keeps_its_order(spark, store, small_dir, scratch):
    df, _ = reports.generate_report(spark, small_dir, "popular_products", scratch)
    assert spark_rows(df) == spark_rows(reports.popular_products(store))


def test_row_count_and_unregistered_emails(spark, small_dir):
    from storeline.operators.rows import row_count
    from storeline.plans.accounts import unregistered_emails
    from storeline.sources.store import read_table
    signup = read_table(spark, small_dir, "signup").where("account_type = 'customer'")
    shopper = read_table(spark, small_dir, "shopper")
    assert row_count(shopper).first().row_count == shopper.count()
    fresh = unregistered_emails(signup, shopper)
    matched = signup.join(shopper, F.collate(signup.email, "UNICODE_CI_AI") == F.collate(shopper.email, "UNICODE_CI_AI"),
                          "left_semi")
    assert fresh.count() + matched.count() == signup.count()
