"""Placing submitted orders: each header with all of its lines, or nothing.

A submission (one ``order_request`` row) carries a header and an array of
lines.  Re-delivered copies share a seq and count once; per order_ref only the
lowest seq is considered and later ones are rejected as retries.  A
submission is rejected whole when its customer is missing or unknown, or when
any line has a NULL field or names no product (a soft-deleted product is
still a product).  Placed orders get order_id = max + 1, ... in seq order, and
their lines order_item_id = max + 1, ... in (seq, position) order; a NULL
order_date takes submitted_at and a NULL total 0.00 (never recomputed).

Scale notes: lines are exploded and validated with a join to the product
keys, then folded back per seq with ``bool_and`` (partial aggregation, so a
giant basket is no hot spot); retries are a grouped ``min(seq)`` and a
semi-join on the unique seq; ids come from the range-partitioned numbering
in :mod:`storeline.operators.ids`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.ids import assign_ids, max_id
from storeline.session import new_work_dir
from storeline.sources.store import read_table, write_snapshot, write_table

HEADER_COLUMNS = ["order_id", "order_ref", "seq", "customer_id", "order_date", "total_price", "line_count"]


@dataclass
class Placement:
    """Placed headers (with order_ref, seq, line_count), their lines, and rejected submissions."""

    headers: DataFrame
    lines: DataFrame
    rejected: DataFrame

    def purchase_rows(self) -> DataFrame:
        return self.headers.select("order_id", "customer_id", "order_date", "total_price",
                                   F.lit(False).alias("is_deleted"))

    def order_line_rows(self) -> DataFrame:
        return self.lines.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")


def first_submissions(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(considered, retries): copies dropped, then the lowest seq per order_ref kept."""
    unique = requests.dropDuplicates(["seq"])
    first = unique.groupBy("order_ref").agg(F.min("seq").alias("seq")).select("seq")
    considered = unique.join(first, "seq", "left_semi")
    retries = unique.join(first, "seq", "left_anti")
    return considered, retries


def line_checks(considered: DataFrame, product: DataFrame) -> DataFrame:
    """seq, line_count, lines_ok per submission (submissions without lines: 0 and true)."""
    exploded = (considered.select("seq", F.posexplode("lines").alias("pos", "line"))
                .select("seq", "pos", "line.product_id", "line.quantity", "line.unit_price",
                        F.col("line").isNull().alias("_null_line")))
    known = product.select("product_id").distinct().withColumn("_known", F.lit(True))
    checked = (exploded.join(known, "product_id", "left")
               .withColumn("ok", ~F.col("_null_line") & F.col("product_id").isNotNull()
                           & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                           & F.coalesce("_known", F.lit(False))))
    return (checked.groupBy("seq")
            .agg(F.count(F.lit(1)).cast("int").alias("line_count"), F.bool_and("ok").alias("lines_ok")))


def judge_submissions(considered: DataFrame, shopper: DataFrame, product: DataFrame) -> DataFrame:
    """``considered`` with line_count and ``reason``, NULL for a submission that can be placed."""
    customers = shopper.select("customer_id").distinct().withColumn("_customer", F.lit(True))
    return (considered
            .join(customers, "customer_id", "left")
            .join(line_checks(considered, product), "seq", "left")
            .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("int"))
            .withColumn("reason",
                        F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
                        .when(F.col("_customer").isNull(), F.lit("unknown_customer"))
                        .when(~F.coalesce("lines_ok", F.lit(True)), F.lit("invalid_line"))))


def place_orders(requests: DataFrame, shopper: DataFrame, product: DataFrame,
                 purchase: DataFrame, order_line: DataFrame,
                 order_base: int | None = None, item_base: int | None = None) -> Placement:
    """Place ``requests``; new ids continue from the largest in ``purchase`` and ``order_line``
    unless ``order_base`` / ``item_base`` give the largest id already used."""
    considered, retries = first_submissions(requests)
    judged = judge_submissions(considered, shopper, product)
    placed = (judged.where(F.col("reason").isNull())
              .select("order_ref", "seq", "customer_id",
                      F.coalesce("order_date", "submitted_at").alias("order_date"),
                      F.coalesce("total_price", F.lit(0).cast("decimal(10,2)")).alias("total_price"),
                      "line_count", "lines"))
    order_base = max_id(purchase, "order_id") if order_base is None else order_base
    item_base = max_id(order_line, "order_item_id") if item_base is None else item_base
    headers = assign_ids(placed, ["seq"], order_base, "order_id")
    lines = (headers.select("order_id", "seq", F.posexplode("lines").alias("pos", "line"))
             .select("order_id", "seq", "pos", "line.product_id", "line.quantity", "line.unit_price"))
    lines = assign_ids(lines, ["seq", "pos"], item_base, "order_item_id")
    rejected = (judged.where(F.col("reason").isNotNull()).select("seq", "order_ref", "reason")
                .unionByName(retries.select("seq", "order_ref", F.lit("retry").alias("reason"))))
    return Placement(headers.select(*HEADER_COLUMNS), lines, rejected)


def write_placement(spark: SparkSession, result: Placement, store_dir: str, out_dir: str) -> str:
    """purchase and order_line with the new orders as one committed snapshot, plus the quarantine.

    Only the new rows are written: the snapshot names those stored in
    ``store_dir`` and never copies them.  Both tables are written before the
    commit marker, so readers see the new orders with all their lines or not at all.
    """
    write_table(result.headers, f"{out_dir}/placed.parquet")
    write_table(result.rejected, f"{out_dir}/quarantine.parquet")
    write_snapshot(spark, {"purchase": result.purchase_rows(), "order_line": result.order_line_rows()},
                   out_dir, store_dir)
    return out_dir


def place_orders_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Place the submission batch; returns the placed headers read back from the new snapshot."""
    purchase = read_table(spark, store_dir, "purchase")
    order_line = read_table(spark, store_dir, "order_line")
    result = place_orders(read_table(spark, store_dir, "order_request"), read_table(spark, store_dir, "shopper"),
                          read_table(spark, store_dir, "product"), purchase, order_line)
    out = write_placement(spark, result, store_dir, new_work_dir(spark, "place_orders"))
    return spark.read.parquet(f"{out}/placed.parquet")


# Reference SQL (DuckDB).
PLACE_ORDERS_SQL = """
WITH req AS (SELECT DISTINCT ON (seq) * FROM order_request ORDER BY seq),
first AS (SELECT * FROM req r WHERE r.seq = (SELECT min(seq) FROM req q WHERE q.order_ref = r.order_ref)),
lines AS (SELECT seq, unnest(lines) AS l FROM first),
bad AS (SELECT DISTINCT seq FROM lines
        WHERE l IS NULL OR l.product_id IS NULL OR l.quantity IS NULL OR l.unit_price IS NULL
           OR l.product_id NOT IN (SELECT product_id FROM product)),
ok AS (SELECT * FROM first
       WHERE customer_id IN (SELECT customer_id FROM shopper) AND seq NOT IN (SELECT seq FROM bad))
SELECT (SELECT coalesce(max(order_id), 0) FROM purchase) + row_number() OVER (ORDER BY seq) AS order_id,
       order_ref, seq, customer_id, coalesce(order_date, submitted_at) AS order_date,
       coalesce(total_price, 0.00::DECIMAL(10,2)) AS total_price,
       CAST(coalesce(len(lines), 0) AS INTEGER) AS line_count
FROM ok
"""
