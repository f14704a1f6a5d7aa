"""Streaming jobs: the final result equals the batch job, also after a stop and restart."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeline.plans import placing, product_changes, registration, reports
from storeline.schema import ALL_SCHEMAS
from storeline.sources.store import read_store, read_table
from storeline.streaming import jobs
from storeline.streaming.epochs import EpochLog
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for


def land_in_parts(spark, store_dir, table, order, parts, folder):
    """Write ``table`` as ``parts`` files, one write per part in ``order``, so file times follow arrival."""
    df = read_table(spark, store_dir, table)
    bounds = df.agg(F.min(order), F.max(order)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return [f"{folder}/part={i:03d}" for i in range(parts)]


def _stream_in_two_runs(run, spark, paths, landing):
    """First run sees half the files, the second (same checkpoint) all of them."""
    half = len(paths) // 2
    for p in paths[:half]:
        spark.read.parquet(p).write.mode("append").parquet(landing)
    run(landing)
    for p in paths[half:]:
        spark.read.parquet(p).write.mode("append").parquet(landing)
    return run(landing)


def test_sales_stream_equals_report_after_restart(spark, small_dir, scratch):
    paths = land_in_parts(spark, small_dir, "order_line", "order_item_id", 6, f"{scratch}/parts")
    # Re-delivered copies sit at the end of the extract, so they arrive in a later batch.
    out = f"{scratch}/out"
    result = _stream_in_two_runs(
        lambda src: jobs.sales_by_department_stream(spark, small_dir, src, out, files_per_batch=1),
        spark, paths, f"{scratch}/landing")
    want = spark_rows(reports.sales_by_department(read_store(spark, small_dir)))
    assert sorted(spark_rows(result)) == sorted(want)


def test_requests_per_hour_matches_sql(spark, small_dir, scratch):
    paths = land_in_parts(spark, small_dir, "order_request", "seq", 4, f"{scratch}/parts")
    out = f"{scratch}/out"
    result = _stream_in_two_runs(
        lambda src: jobs.order_requests_per_hour_stream(spark, src, out, files_per_batch=1), spark, paths, f"{scratch}/landing")
    assert_same_rows(result, duck_for(small_dir), jobs.ORDER_REQUESTS_PER_HOUR_SQL)


def test_place_orders_stream_places_what_the_batch_job_places(spark, small_dir, scratch):
    paths = land_in_parts(spark, small_dir, "order_request", "seq", 4, f"{scratch}/parts")
    out = f"{scratch}/out"
    result = _stream_in_two_runs(
        lambda src: jobs.place_orders_stream(spark, small_dir, src, out, files_per_batch=1), spark, paths, f"{scratch}/landing")
    tables = [read_table(spark, small_dir, t) for t in ("order_request", "shopper", "product", "purchase",
                                                        "order_line")]
    batch = placing.place_orders(*tables).headers
    cols = ["seq", "order_ref", "customer_id", "order_date", "total_price", "line_count"]
    assert sorted(spark_rows(result.select(*cols))) == sorted(spark_rows(batch.select(*cols)))
    ids = [r.order_id for r in result.collect()]
    top = tables[3].agg(F.max("order_id")).first()[0]
    assert len(set(ids)) == len(ids) and min(ids) > top


def test_order_stream_knows_references_of_earlier_batches(spark, small_dir, scratch):
    """Submissions made up for the test: retries and copies in later files, nulls, large ids and exact times."""
    customer = read_table(spark, small_dir, "shopper").first().customer_id
    product = read_table(spark, small_dir, "product").first().product_id
    big, at = 2 ** 60 + 1, datetime(2024, 5, 1, 10, 0, 0, 123457)
    line = (product, 2, Decimal("19.99"))
    first = (1, big, at, customer, None, None, [line, line])
    files = [[first, (2, 7, at, None, None, Decimal("1.10"), [])],
             [first, (3, big, at, customer, at, Decimal("5.00"), [line])],
             [(4, 7, at, customer, at, Decimal("5.00"), None), (5, 8, at, customer, at, Decimal("0.01"), None),
              (6, 9, at, customer, at, None, [None])]]
    schema = ALL_SCHEMAS["order_request"]
    names = ["seq", "order_ref", "submitted_at", "customer_id", "order_date", "total_price", "lines"]
    for number, rows in enumerate(files):
        records = [tuple(dict(zip(names, r))[c] for c in schema.fieldNames()) for r in rows]
        spark.createDataFrame(records, schema).coalesce(1).write.parquet(f"{scratch}/feed/{number}")
        result = jobs.place_orders_stream(spark, small_dir, f"{scratch}/feed/*", f"{scratch}/out", files_per_batch=1)
    got = {r.seq: r for r in result.collect()}
    assert sorted(got) == [1, 5]
    assert (got[1].order_ref, got[1].order_date, got[1].total_price, got[1].line_count) == (big, at, Decimal("0.00"), 2)
    assert got[5].order_id == got[1].order_id + 1
    log = EpochLog(spark, f"{scratch}/out/log")
    refused = {(r.seq, r.reason) for r in log.read("quarantine", jobs.REJECTED_ORDERS).collect()}
    assert refused == {(2, "missing_customer"), (3, "retry"), (4, "retry"), (6, "invalid_line")}


def test_submissions_are_flagged_by_the_references_new_to_their_batch(spark):
    """Submissions made up for the test: reference 7 came in an earlier batch, 8 and the missing one are new."""
    schema = ALL_SCHEMAS["order_request"]
    at = datetime(2024, 5, 1)
    rows = [{"seq": seq, "order_ref": ref, "submitted_at": at} for seq, ref in ((4, 7), (5, 8), (5, 8), (6, 8), (7, None))]
    requests = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows],
                                     "".join(f", {f.name} {f.dataType.simpleString()}" for f in schema)[2:])
    batch = jobs.first_seen(requests).where("NOT (is_ref AND key <=> 7)")
    flagged = jobs.flag_repeated_submissions(batch)
    assert sorted((r.seq, r.repeated) for r in flagged.collect()) == [(4, True), (5, False), (6, False), (7, False)]
    assert flagged.drop("repeated").columns == schema.fieldNames()


def test_register_accounts_stream_matches_batch(spark, small_dir, scratch):
    paths = land_in_parts(spark, small_dir, "signup", "seq", 4, f"{scratch}/parts")
    out = f"{scratch}/out"
    result = _stream_in_two_runs(
        lambda src: jobs.register_accounts_stream(spark, small_dir, src, out, files_per_batch=1), spark, paths, f"{scratch}/landing")
    signup = read_table(spark, small_dir, "signup")
    want = {r.seq for r in registration.register_customers(signup, read_table(spark, small_dir, "shopper"))
            .accepted.collect()}
    want |= {r.seq for r in registration.register_employees(signup, read_table(spark, small_dir, "staff"))
             .accepted.collect()}
    got = [r.seq for r in result.collect()]
    assert sorted(got) == sorted(want)


def test_product_changes_stream_matches_batch(spark, small_dir, scratch):
    paths = land_in_parts(spark, small_dir, "product_change", "seq", 4, f"{scratch}/parts")
    out = f"{scratch}/out"
    result = _stream_in_two_runs(
        lambda src: jobs.product_changes_stream(spark, small_dir, src, out, files_per_batch=1), spark, paths, f"{scratch}/landing")
    batch = product_changes.apply_product_changes(*[read_table(spark, small_dir, t)
                                                    for t in ("product", "product_change", "category")])
    original = result.where("source_seq IS NULL").drop("source_seq")
    orig_ids = read_table(spark, small_dir, "product").select("product_id")
    want_orig = batch.table.join(orig_ids, "product_id", "left_semi")
    assert sorted(spark_rows(original)) == sorted(spark_rows(want_orig))
    added = {r.seq: r for r in batch.accepted.collect()}
    new_rows = result.where("source_seq IS NOT NULL").collect()
    assert sorted(r.source_seq for r in new_rows) == sorted(added)
