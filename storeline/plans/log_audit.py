"""Checking the log of order changes against the orders and lines as they are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.rows import distinct_lines
from storeline.operators.sizes import stored
from storeline.operators.timelines import along_timeline
from storeline.session import new_work_dir
from storeline.sources.store import read_table


def audit_order_log(purchase: DataFrame, order_line: DataFrame, order_change: DataFrame, work_dir: str) -> DataFrame:
    """fault, order_id, order_item_id, seq: one row per disagreement.

    * ``unknown_order``: a change names an order that is not stored;
    * ``status``: an order is soft-deleted but its latest delete or restore says otherwise, or the reverse;
    * ``gap``: a line's old quantity is not what the change before it left;
    * ``quantity``: a line's latest change left another quantity than the stored one.

    Changes go by time and then seq, and copies of a change count once.  A line
    that is taken out or not stored has the quantity NULL.
    """
    log = stored(order_change.dropDuplicates(["seq"]).join(purchase.select("order_id", F.lit(True).alias("known")),
                                                           "order_id", "left"), f"{work_dir}/log")
    unknown = log.where("known IS NULL").select(F.lit("unknown_order").alias("fault"), "order_id", "order_item_id", "seq")

    turns = (log.where("known AND action IN ('delete', 'restore')").groupBy("order_id")
             .agg(F.max(F.struct("changed_at", "seq", "action")).alias("last")))
    logged = F.coalesce(F.col("last.action") == "delete", F.lit(False))
    statuses = (purchase.join(turns, "order_id", "left").where(F.col("is_deleted") != logged)
                .select(F.lit("status").alias("fault"), "order_id", F.lit(None).cast("bigint").alias("order_item_id"),
                        F.col("last.seq").alias("seq")))

    edits = (log.where("known AND action = 'line' AND order_item_id IS NOT NULL")
             .withColumn("day", F.unix_date(F.col("changed_at").cast("date"))))
    walked = along_timeline(edits, "order_item_id", "day", ["changed_at", "seq"], following={
        "next_seq": "seq", "next_order": "order_id", "next_old": "old_quantity"})
    gaps = (walked.where("next_seq IS NOT NULL AND NOT (next_old <=> new_quantity)")
            .select(F.lit("gap").alias("fault"), F.col("next_order").alias("order_id"), "order_item_id",
                    F.col("next_seq").alias("seq")))
    latest = walked.where("next_seq IS NULL").select("order_id", "order_item_id", "seq", "new_quantity")
    held = distinct_lines(order_line, "quantity")
    wrong = (latest.join(held, "order_item_id", "left").where("NOT (new_quantity <=> quantity)")
             .select(F.lit("quantity").alias("fault"), "order_id", "order_item_id", "seq"))
    return unknown.unionByName(statuses).unionByName(gaps).unionByName(wrong)


def audit_order_log_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every fault in the log of order changes of the store at ``store_dir``."""
    return audit_order_log(*[read_table(spark, store_dir, t) for t in ("purchase", "order_line", "order_change")],
                           new_work_dir(spark, "log_audit"))


# Reference SQL (DuckDB).
AUDIT_ORDER_LOG_SQL = """
WITH log AS (SELECT DISTINCT ON (seq) * FROM order_change),
known AS (SELECT * FROM log WHERE order_id IN (SELECT order_id FROM purchase)),
turns AS (SELECT order_id, seq, action FROM known WHERE action IN ('delete', 'restore')
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, seq DESC) = 1),
edits AS (SELECT *, lag(new_quantity) OVER w AS before, row_number() OVER w AS step, lead(seq) OVER w AS later FROM known
          WHERE action = 'line' AND order_item_id IS NOT NULL
          WINDOW w AS (PARTITION BY order_item_id ORDER BY changed_at, seq)),
held AS (SELECT DISTINCT order_item_id, quantity FROM order_line)
SELECT 'unknown_order' AS fault, order_id, order_item_id, seq FROM log WHERE order_id NOT IN (SELECT order_id FROM purchase)
UNION ALL SELECT 'status', p.order_id, NULL, t.seq FROM purchase p LEFT JOIN turns t USING (order_id)
  WHERE p.is_deleted <> coalesce(t.action = 'delete', false)
UNION ALL SELECT 'gap', order_id, order_item_id, seq FROM edits WHERE step > 1 AND before IS DISTINCT FROM old_quantity
UNION ALL SELECT 'quantity', e.order_id, e.order_item_id, e.seq FROM edits e LEFT JOIN held h USING (order_item_id)
  WHERE e.later IS NULL AND e.new_quantity IS DISTINCT FROM h.quantity
"""
