"""What changed when: the timeline of every order, and list prices at the time of a sale.

Both walk events in time order with :func:`storeline.operators.timelines.along_timeline`,
which splits an often changed order or an often sold product by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.dims import join_dimension
from storeline.operators.rows import distinct_lines
from storeline.operators.sizes import stored
from storeline.operators.timelines import along_timeline
from storeline.plans.product_changes import parse_changes
from storeline.session import new_work_dir
from storeline.sources.store import read_table

# The slice of placements, before every day.
_PLACED_DAY = -(2 ** 31)


def order_status_history(purchase: DataFrame, order_change: DataFrame) -> DataFrame:
    """One row per event of an order: its placement as step 1, then its changes by time and seq.

    ``status`` is 'deleted' after a delete and 'live' after a restore, whatever
    other changes lie between; ``next_at`` is the time of the order's next event.
    """
    changes = (order_change.dropDuplicates(["seq"])
               .join(purchase.select("order_id"), "order_id", "left_semi")
               .select("order_id", F.unix_date(F.col("changed_at").cast("date")).alias("day"),
                       F.col("changed_at").alias("event_at"), "seq", F.col("action").alias("event"),
                       "order_item_id", "old_quantity", "new_quantity"))
    placed = purchase.select("order_id", F.lit(_PLACED_DAY).alias("day"), F.col("order_date").alias("event_at"),
                             F.lit(0).cast("bigint").alias("seq"), F.lit("placed").alias("event"))
    turn = F.when(F.col("event") == "delete", "deleted").when(F.col("event") == "restore", "live")
    events = (placed.unionByName(changes, allowMissingColumns=True)
              .withColumn("turn", turn).withColumn("one", F.lit(1)))
    walked = along_timeline(events, "order_id", "day", ["event_at", "seq"], sums={"step": "one"},
                            latest={"status": "turn"}, following={"next_at": "event_at"})
    return walked.select("order_id", F.col("step").cast("int").alias("step"), "event", "event_at", "order_item_id",
                         "old_quantity", "new_quantity", F.coalesce("status", F.lit("live")).alias("status"), "next_at")


def price_updates(product_change: DataFrame, category: DataFrame) -> DataFrame:
    """product_id, changed_at, seq, price of the accepted updates; the highest seq of equal times."""
    accepted = (parse_changes(product_change, category, keep=["changed_at"])
                .where((F.col("action") == "update") & F.col("reason").isNull() & F.col("product_id").isNotNull()))
    return (accepted.groupBy("product_id", "changed_at")
            .agg(F.max(F.struct("seq", "price")).alias("u")).select("product_id", "changed_at", "u.seq", "u.price"))


def price_history(product: DataFrame, updates: DataFrame) -> DataFrame:
    """product_id, list_price, valid_since (NULL: from the start), valid_until (NULL: still valid)."""
    known = updates.join(product.select("product_id"), "product_id", "left_semi")
    steps = (known.select("product_id", F.unix_date(F.col("changed_at").cast("date")).alias("day"),
                          F.col("price").alias("list_price"), F.col("changed_at").alias("valid_since"))
             .unionByName(product.select("product_id", F.lit(_PLACED_DAY).alias("day"),
                                         F.col("price").alias("list_price"),
                                         F.lit(None).cast("timestamp_ntz").alias("valid_since"))))
    return (along_timeline(steps, "product_id", "day", ["valid_since"], following={"valid_until": "valid_since"})
            .select("product_id", "list_price", "valid_since", "valid_until"))


def list_price_at_sale(order_line: DataFrame, purchase: DataFrame, product: DataFrame, updates: DataFrame,
                       work_dir: str) -> DataFrame:
    """The list price that was valid when each order line was sold, beside the price paid.

    ``updates`` come from :func:`price_updates`.  Sales and updates are merged
    into one timeline per product, so a product with many sales and many updates
    never pairs them all.  The merged events are stored under ``work_dir``.
    """
    prices = product.select("product_id", F.col("price").alias("first_price"))
    sales = (distinct_lines(order_line, "order_id", "product_id", "unit_price")
             .join(purchase.select("order_id", "order_date"), "order_id")
             .select("product_id", F.col("order_date").alias("at"), F.lit(1).alias("is_sale"),
                     F.col("order_item_id").alias("id"), "unit_price"))
    edits = updates.select("product_id", F.col("changed_at").alias("at"), F.lit(0).alias("is_sale"),
                           F.col("seq").alias("id"),
                           F.struct(F.col("price").alias("list_price"), F.col("changed_at").alias("valid_since"))
                           .alias("edit"))
    events = stored(sales.unionByName(edits, allowMissingColumns=True)
                    .withColumn("day", F.unix_date(F.col("at").cast("date"))), f"{work_dir}/price_events.parquet")
    walked = along_timeline(events, "product_id", "day", ["at", "is_sale", "id"], latest={"valid": "edit"})
    return join_dimension(walked.where("is_sale = 1"), prices, "product_id").select(
        F.col("id").alias("order_item_id"), "product_id", F.col("at").alias("order_date"), "unit_price",
        F.coalesce("valid.list_price", "first_price").alias("list_price"), F.col("valid.valid_since").alias("valid_since"))


def order_status_history_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return order_status_history(read_table(spark, store_dir, "purchase"), read_table(spark, store_dir, "order_change"))


def list_price_at_sale_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """List prices at the time of each sale; also writes every product's price history."""
    out = new_work_dir(spark, "list_price_at_sale")
    product = read_table(spark, store_dir, "product")
    updates = stored(price_updates(read_table(spark, store_dir, "product_change"),
                                   read_table(spark, store_dir, "category")), f"{out}/updates.parquet")
    price_history(product, updates).write.parquet(f"{out}/price_history.parquet")
    return list_price_at_sale(read_table(spark, store_dir, "order_line"), read_table(spark, store_dir, "purchase"),
                              product, updates, out)


# Reference SQL (DuckDB).
ORDER_STATUS_HISTORY_SQL = """
WITH e AS (
  SELECT order_id, -1 AS seq, 'placed' AS event, order_date AS event_at, NULL AS order_item_id,
         NULL AS old_quantity, NULL AS new_quantity, 0 AS later FROM purchase
  UNION ALL
  SELECT DISTINCT order_id, seq, action, changed_at, order_item_id, old_quantity, new_quantity, 1
  FROM order_change WHERE order_id IN (SELECT order_id FROM purchase))
SELECT order_id, row_number() OVER w AS step, event, event_at, order_item_id, old_quantity, new_quantity,
       CASE WHEN last_value(CASE WHEN event IN ('delete', 'restore') THEN event END IGNORE NULLS) OVER w = 'delete'
            THEN 'deleted' ELSE 'live' END AS status,
       lead(event_at) OVER w AS next_at
FROM e WINDOW w AS (PARTITION BY order_id ORDER BY later, event_at, seq)
"""

LIST_PRICE_AT_SALE_SQL = r"""
WITH u AS (
  SELECT product_id, changed_at, seq, CAST(trim(price) AS DECIMAL(10,2)) AS price FROM product_change
  WHERE lower(trim(action)) = 'update' AND product_name IS NOT NULL AND length(product_name) <= 150
    AND regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND TRY_CAST(trim(price) AS DECIMAL(10,2)) IS NOT NULL
    AND regexp_full_match(trim(stock_quantity), '[+-]?[0-9]+') AND TRY_CAST(trim(stock_quantity) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(category_id), '[+-]?[0-9]+')
    AND TRY_CAST(trim(category_id) AS BIGINT) IN (SELECT category_id FROM category)),
s AS (SELECT l.order_item_id, l.product_id, o.order_date, l.unit_price, p.price AS first_price
      FROM (SELECT DISTINCT * FROM order_line) l JOIN purchase o USING (order_id) JOIN product p USING (product_id))
SELECT s.order_item_id, s.product_id, s.order_date, s.unit_price,
       CASE WHEN u.seq IS NULL THEN s.first_price ELSE u.price END AS list_price, u.changed_at AS valid_since
FROM s LEFT JOIN u ON u.product_id = s.product_id AND u.changed_at <= s.order_date
QUALIFY row_number() OVER (PARTITION BY s.order_item_id ORDER BY u.changed_at DESC NULLS LAST, u.seq DESC) = 1
"""
