"""Order and price timelines, merged accounts, stock allocation, cohorts and early cancellations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storeline.operators.timelines import along_timeline
from storeline.plans import allocation, history, merging, reports
from storeline.schema import ALL_SCHEMAS
from storeline.sources.store import read_table
from storeline.streaming import jobs
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for

QUERIES = {
    "order_status_history": (history.order_status_history_query, history.ORDER_STATUS_HISTORY_SQL),
    "list_price_at_sale": (history.list_price_at_sale_job, history.LIST_PRICE_AT_SALE_SQL),
    "merge_duplicate_accounts": (merging.merge_duplicate_accounts_job, merging.MERGE_DUPLICATE_ACCOUNTS_SQL),
    "allocate_stock": (allocation.allocate_stock_query, allocation.ALLOCATE_STOCK_SQL),
    "customer_retention": (reports.customer_retention_report, reports.CUSTOMER_RETENTION_SQL),
    "early_cancellations": (jobs.early_cancellations_stream_query, jobs.EARLY_CANCELLATIONS_SQL),
}


@pytest.mark.parametrize("name", QUERIES)
def test_results_match_sql(spark, small_dir, name):
    query, sql = QUERIES[name]
    assert assert_same_rows(query(spark, small_dir), duck_for(small_dir), sql, ordered=name == "customer_retention") > 0


def test_timeline_carries_values_over_slices(spark):
    rows = [("a", i // 3, i, i, i if i % 4 == 1 else None) for i in range(12)] + [("b", 7, 1, 5, None)]
    events = spark.createDataFrame(rows, "g string, s int, t int, n int, v int")
    got = along_timeline(events, "g", "s", ["t"], {"total": "n"}, {"seen": "v"}, {"next": "t"}).collect()
    a = sorted((r.t, r.total, r.seen, r.next) for r in got if r.g == "a")
    seen = [None, 1, 1, 1, 1, 5, 5, 5, 5, 9, 9, 9]
    assert a == [(i, sum(range(i + 1)), seen[i], i + 1 if i < 11 else None) for i in range(12)]
    assert [(r.total, r.seen, r.next) for r in got if r.g == "b"] == [(5, None, None)]


def test_price_history_is_gapless(spark):
    day = dt.datetime(2024, 1, 1)
    product = spark.createDataFrame([(1, "Wok", None, D("9.00"), 1, 1, False), (2, "Pot", None, D("5.00"), 1, 1, False)],
                                    ALL_SCHEMAS["product"])
    updates = spark.createDataFrame([(1, day, 1, D("8.00")), (1, day + dt.timedelta(days=3), 2, D("7.00"))],
                                    "product_id long, changed_at timestamp_ntz, seq long, price decimal(10,2)")
    got = sorted(spark_rows(history.price_history(product, updates)), key=lambda r: (r[0], -r[1]))
    assert got == [(1, D("9.00"), None, day), (1, D("8.00"), day, day + dt.timedelta(days=3)),
                   (1, D("7.00"), day + dt.timedelta(days=3), None), (2, D("5.00"), None, None)]


def test_merging_twice_merges_nothing_more(spark, small_dir):
    shopper, purchase = (read_table(spark, small_dir, t) for t in ("shopper", "purchase"))
    merged = merging.duplicate_accounts(shopper)
    kept, moved = merging.merge_accounts(shopper, purchase, merged)
    assert merging.duplicate_accounts(kept).isEmpty() and kept.count() == shopper.count() - merged.count()
    total = F.struct(F.count(F.lit(1)), F.sum("total_price"))
    assert moved.agg(total).first() == purchase.agg(total).first()


def test_late_copies_of_submissions_leave_no_trace(spark, small_dir, scratch):
    """Made-up landing: the second file repeats submissions of the first and adds one retry, the third repeats all."""
    requests = read_table(spark, small_dir, "order_request").dropDuplicates(["seq"]).orderBy("seq").limit(20).cache()
    top = requests.agg(F.max("seq")).first()[0]
    retry = requests.orderBy("seq").limit(1).withColumn("seq", F.lit(top + 1).cast("long"))
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for part in (requests, requests.unionByName(retry), requests.unionByName(retry)):
        part.coalesce(1).write.mode("append").parquet(landing)
        placed = jobs.place_orders_stream(spark, small_dir, landing, out, files_per_batch=1)
    log = jobs.EpochLog(spark, f"{out}/log")
    rejected = [r.seq for r in log.read("quarantine", jobs.REJECTED_ORDERS).collect()]
    assert rejected.count(top + 1) == 1 and len(rejected) == len(set(rejected))
    assert sorted([r.seq for r in placed.collect()] + rejected) == sorted(
        r.seq for r in requests.unionByName(retry).select("seq").collect())


def test_early_cancellations_come_from_either_side_and_count_copies_once(spark, scratch):
    """Made-up orders: the change of order 1 lands before the order, its copy after."""
    noon = dt.datetime(2024, 1, 1, 12)
    day = dt.timedelta(days=1)
    orders, changes, out = f"{scratch}/orders", f"{scratch}/changes", f"{scratch}/out"

    def land(name, rows, folder):
        spark.createDataFrame(rows, ALL_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)

    def gone(seq, order, at, action="delete"):
        return (seq, order, action, None, None, None, at)

    land("order_change", [gone(1, 1, noon + day), gone(2, 2, noon + day + dt.timedelta(seconds=1))], changes)
    land("purchase", [(2, 7, noon, D("1.00"), False)], orders)
    jobs.early_cancellations_stream(spark, orders, changes, out, 1)
    land("purchase", [(1, 8, noon, D("2.00"), False)], orders)
    land("order_change", [gone(1, 1, noon + day), gone(3, 2, noon), gone(4, 2, noon, "restore")], changes)
    got = jobs.early_cancellations_stream(spark, orders, changes, out, 1)
    assert sorted(spark_rows(got)) == [(1, 1, 8, noon, D("2.00"), noon + day), (3, 2, 7, noon, D("1.00"), noon)]
