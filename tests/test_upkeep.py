"""Loading under constraints, refreshing, purging and renumbering the store, kept figures and the log audit."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from storeline.plans import admission, figures, quality, refresh, renumbering, reports
from storeline.schema import FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, STORE_SCHEMAS
from storeline.sources.store import Store, read_folders, read_store, read_table, store_folders
from tests.compare import spark_rows


def test_admitted_rows_hold_no_violation(spark, small_dir, scratch):
    admission.load_with_constraints(spark, read_store(spark, small_dir), f"{scratch}/a")
    store = read_folders(spark, store_folders(spark, f"{scratch}/a"))
    assert quality.check_foreign_keys(store).isEmpty() and quality.check_unique(store).isEmpty()
    assert quality.check_required_columns(store).isEmpty()
    assert admission.load_with_constraints(spark, store, f"{scratch}/b").isEmpty()


def _random_store(spark, seed):
    """A small made-up store in which about a third of all parents are named by nothing, and some references dangle."""
    pick = random.Random(seed)
    size = dict(zip(LOAD_ORDER, (6, 9, 14, 10, 3, 20, 40)))
    tables = {}
    for name, schema in STORE_SCHEMAS.items():
        parents = {fk.column: size[fk.parent] for fk in FOREIGN_KEYS if fk.child == name}
        rows = [tuple(i if c == PRIMARY_KEYS[name] else pick.randrange(parents[c] + 2) if c in parents else
                      pick.random() < 0.4 if c == "is_deleted" else None for c in schema.names) for i in range(size[name])]
        tables[name] = spark.createDataFrame(rows, schema)
    return Store(**tables)


def _remove_one_by_one(rows, wanted):
    """Try every wanted row again and again, children first, until none can go."""
    left = {name: dict(those) for name, those in rows.items()}
    for name in reversed(LOAD_ORDER):
        for i in sorted(wanted.get(name, ())):
            named = any(r[fk.column] == i for fk in FOREIGN_KEYS if fk.parent == name for r in left[fk.child].values())
            if not named:
                del left[name][i]
    return {(name, i) for name in rows for i in rows[name] if i not in left[name]}


def test_renumbered_stores_keep_their_joins(spark, scratch):
    store = _random_store(spark, 5)
    mappings = renumbering.renumber_store(store, f"{scratch}/1")
    moved = renumbering.carry_keys(store, mappings)
    for fk in FOREIGN_KEYS:
        def matches(s):
            return s.tables()[fk.child].join(s.tables()[fk.parent].select(F.col(fk.parent_key).alias(fk.column)),
                                             fk.column).count()
        assert matches(moved) == matches(store)
    again = renumbering.renumber_store(moved, f"{scratch}/2")
    assert all(df.where("old_id <> new_id").isEmpty() for df in again.values())
    with pytest.raises(OverflowError):
        renumbering.renumber_store(store, f"{scratch}/3", largest=30)


@pytest.mark.parametrize("table", ["department", "category", "product", "shopper", "purchase"])
def test_keys_of_any_parent_carry_into_its_references(spark, table):
    store, key = _random_store(spark, 3), PRIMARY_KEYS[table]
    mapping = spark.createDataFrame([(0, 1000), (1, 1001), (2, 3), (4, 1004), (4, 1005), (5, 1006), (99, 1006)],
                                    "old_id long, new_id long")
    judged = renumbering.judge_key_changes(store.tables()[table], key, mapping)
    assert {(r.old_id, r.reason) for r in judged.collect()} == {
        (0, None), (1, None), (2, "new_id_exists"), (4, "old_id_mapped_twice"), (5, "new_id_shared"), (99, "new_id_shared")}
    moved = renumbering.carry_keys(store, {table: judged.where("reason IS NULL")}).tables()
    for name, column in [(table, key), *[(fk.child, fk.column) for fk in FOREIGN_KEYS if fk.parent == table]]:
        was = sorted(r[0] for r in store.tables()[name].select(column).collect())
        assert sorted(r[0] for r in moved[name].select(column).collect()) == sorted(i + 1000 if i < 2 else i for i in was)


def test_a_stopped_refresh_leaves_the_old_store(spark, small_dir, scratch):
    batches = {name: read_table(spark, small_dir, name) for name in refresh.BATCHES}
    broken = batches["order_request"].withColumn("order_ref", F.raise_error(F.lit("stopped half-way")).cast("bigint"))
    with pytest.raises(Exception, match="stopped half-way"):
        refresh.refresh_store(spark, small_dir, {**batches, "order_request": broken}, f"{scratch}/new")
    assert store_folders(spark, f"{scratch}/new") == {
        name: [f"{scratch}/new/{name}.parquet"] for name in STORE_SCHEMAS}  # no marker: not a snapshot
    assert read_store(spark, small_dir).purchase.count() > 0


def test_kept_figures_equal_the_reports_after_every_batch(spark, tiny_dir, scratch):
    pick = random.Random(11)
    where, sums = tiny_dir, None
    whole = {name: read_table(spark, tiny_dir, name) for name in refresh.BATCHES}
    for step in range(3):
        third = {name: df.where(F.pmod(F.xxhash64("seq", F.lit(pick.random())), F.lit(3)) == 0) for name, df in whole.items()}
        changes, sums = figures.report_changes(spark, where, third, f"{scratch}/{step}", sums)
        before, where = read_folders(spark, store_folders(spark, where)), f"{scratch}/{step}"
        after = read_folders(spark, store_folders(spark, where))
        old, new = [{r[:2]: r[2] for r in spark_rows(figures.report_figures(s, figures.sums_of(s.order_line, s.purchase)))}
                    for s in (before, after)]
        assert {r[:2]: r[2:] for r in spark_rows(changes)} == {
            k: (old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)} != {}
        figure = {kind: sorted(v for k, v in new.items() if k[0] == kind) for kind in reports.REPORTS}
        assert figure["sales_by_department"] == sorted(r.total_sales for r in reports.sales_by_department(after).collect())
        assert figure["popular_products"] == sorted(r.total_ordered for r in reports.popular_products(after).collect())
        assert figure["customer_orders"] == sorted(
            r.total_spent for r in reports.customer_orders(after).where("total_spent IS NOT NULL").collect())
    none = {name: df.where("false") for name, df in whole.items()}
    assert figures.report_changes(spark, where, none, f"{scratch}/none", sums)[0].isEmpty()


def test_figures_follow_edited_and_deleted_orders(spark, tiny_dir):
    store = read_store(spark, tiny_dir)
    edited = store.purchase.where("order_id % 5 = 0")
    now = edited.withColumn("is_deleted", ~F.col("is_deleted")).withColumn("total_price", (F.col("total_price") + 1).cast("decimal(10,2)"))
    gone = store.order_line.where("order_id % 7 = 0")
    lines, orders = store.order_line.where("order_id % 7 <> 0"), store.purchase.where("order_id % 5 <> 0").unionByName(now)
    kept = figures.adjusted(figures.sums_of(store.order_line, store.purchase), figures.sums_of(gone.limit(0), now),
                            figures.sums_of(gone, edited))
    after = store.replace(order_line=lines, purchase=orders)
    assert sorted(spark_rows(figures.report_figures(after, kept))) == sorted(
        spark_rows(figures.report_figures(after, figures.sums_of(lines, orders))))
