"""Loading jobs and referential actions: round trips, laws and reference SQL."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from storeline.plans import integrity, loading
from storeline.schema import STORE_SCHEMAS
from storeline.sources.store import SchemaMismatch, read_snapshot, read_store, read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delete_restrict_matches_sql(spark, scale):
    store_dir = data_dir(scale)
    assert_same_rows(integrity.delete_restrict_job(spark, store_dir), duck_for(store_dir),
                     integrity.DELETE_RESTRICT_SQL)


def test_delete_restrict_law(spark, small_dir):
    product = read_table(spark, small_dir, "product")
    lines = read_table(spark, small_dir, "order_line")
    result = integrity.delete_restrict(product, lines)
    removed = {r.product_id for r in result.outcomes.where("outcome = 'removed'").collect()}
    expected = {r.product_id for r in product.where("is_deleted").join(lines, "product_id", "left_anti").collect()}
    assert removed == expected
    assert result.product.count() == product.count() - len(removed)


def test_rekey_cascade_keeps_amounts_and_rejects_collisions(spark, small_dir, scratch):
    product = read_table(spark, small_dir, "product")
    lines = read_table(spark, small_dir, "order_line")
    mapping = spark.createDataFrame([(7, 10**15 + 7), (8, 9), (10, 10**15 + 1), (11, 10**15 + 1)],
                                    "old_id BIGINT, new_id BIGINT")
    result = integrity.rekey_cascade(product, lines, mapping)
    reasons = {(r.old_id, r.reason) for r in result.rejected.collect()}
    assert reasons == {(8, "new_id_exists"), (10, "new_id_shared"), (11, "new_id_shared")}
    out = integrity.write_rekey(spark, result, f"{scratch}/rekey")
    moved = read_snapshot(spark, out, "order_line")
    assert moved.where(F.col("product_id") == 7).count() == 0
    assert moved.where(F.col("product_id") == 10**15 + 7).count() == lines.where("product_id = 7").count()
    total = F.sum(F.col("quantity") * F.col("unit_price"))
    assert moved.agg(total).first()[0] == lines.agg(total).first()[0]


def test_load_order_lines_is_idempotent(spark, small_dir, scratch):
    first = loading.load_order_lines(spark, small_dir, f"{scratch}/a/order_line.parquet")
    assert first.count() == first.select("order_item_id").distinct().count()
    again = loading.load_order_lines(spark, f"{scratch}/a", f"{scratch}/b/order_line.parquet")
    assert sorted(first.collect()) == sorted(again.collect())
    metrics = json.loads(open([os.path.join(dp, f) for dp, _, fs in os.walk(f"{scratch}/a/order_line.parquet.metrics")
                               for f in fs if f.endswith(".json")][0]).readline())
    assert metrics["copies_dropped"] == metrics["rows_read"] - metrics["rows_written"] > 0


def test_load_order_lines_refuses_wrong_schema(spark, scratch):
    bad = spark.createDataFrame([(1, "x")], "order_item_id BIGINT, order_id STRING")
    bad.write.parquet(f"{scratch}/bad/order_line.parquet")
    with pytest.raises(SchemaMismatch):
        loading.load_order_lines(spark, f"{scratch}/bad", f"{scratch}/out/order_line.parquet")


def test_snapshot_round_trip(spark, small_dir, scratch):
    summary = {r.table_name: (r.rows_read, r.rows_written)
               for r in loading.load_store_snapshot(spark, small_dir, f"{scratch}/snap").collect()}
    assert set(summary) == set(STORE_SCHEMAS)
    for name, (read, written) in summary.items():
        assert read == written or name == "order_line"
    assert read_snapshot(spark, f"{scratch}/snap", "product").count() == summary["product"][0]


def test_create_then_seed_then_seed_again(spark, scratch):
    store_dir, status = loading.create_tables(spark, f"{scratch}/store")
    assert {r.status for r in status.collect()} == {"created"}
    _, again = loading.create_tables(spark, store_dir)
    assert {r.status for r in again.collect()} == {"exists"}
    seeded, store = loading.seed_if_empty(spark, read_store(spark, store_dir))
    assert seeded
    names = sorted((r.product_id, r.product_name, r.category_id) for r in store.product.collect())
    assert names == [(1, "Trowel", 1), (2, "Sunflower seeds", 2), (3, "Pocket notebook", 3)]
    assert store.category.where("category_id = 5").first().department_id == 3
    seeded_twice, _ = loading.seed_if_empty(spark, store)
    assert not seeded_twice


def test_bulk_load_resolves_references_in_input_order(spark, scratch):
    store_dir, _ = loading.create_tables(spark, f"{scratch}/store")
    store = read_store(spark, store_dir)
    batches = loading.bootstrap_batches(spark)
    # Made-up shoppers; the third has no e-mail.
    batches["shopper"] = spark.createDataFrame(
        [(i, "A", "B", mail, "x") for i, mail in ((11, "a@b.example"), (12, "c@d.example"), (13, None))],
        "seq BIGINT, first_name STRING, last_name STRING, email STRING, password_hash STRING")
    batches["purchase"] = spark.createDataFrame(
        [(1, None, 11), (2, 2, None), (3, 99, None), (4, None, 13), (5, None, None)],
        "seq BIGINT, customer_id BIGINT, customer_id_ref BIGINT")
    batches["category"] = batches["category"].unionByName(
        spark.createDataFrame([(7, "Orphan", 99, None)],
                              "seq BIGINT, category_name STRING, department_id_ref BIGINT, department_id BIGINT"))
    result = loading.bulk_load(store, batches, now="2024-01-01 00:00:00")
    assert {tuple(r) for r in result.rejected.collect()} == {
        ("category", 7, "unknown_department_id_ref"), ("shopper", 13, "null_email"),
        ("purchase", 3, "unknown_customer_id"), ("purchase", 4, "unknown_customer_id_ref"),
        ("purchase", 5, "null_customer_id")}
    assert sorted(r.customer_id for r in result.loaded["purchase"].collect()) == [1, 2]
    purchases = sorted((r.order_id, str(r.total_price), r.is_deleted) for r in result.loaded["purchase"].collect())
    assert purchases == [(1, "0.00", False), (2, "0.00", False)]
