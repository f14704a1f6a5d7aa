"""Order and customer analytics over the order headers.

Every query reduces the order headers to one row per customer, day or order
with map-side partial aggregation before joining anything, so a very large
customer (a corporate account placing a big share of all orders) costs one
partial row per task rather than a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.rows import distinct_lines
from storeline.sources.store import Store, read_store


def _live():
    return ~F.col("is_deleted")


def daily_orders(store: Store) -> DataFrame:
    """order_day, orders, deleted_orders, revenue (live stored totals) per calendar day."""
    return (store.purchase.groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count(F.when(_live(), 1)).alias("orders"),
                 F.count(F.when(~_live(), 1)).alias("deleted_orders"),
                 F.coalesce(F.sum(F.when(_live(), F.col("total_price"))), F.lit(0))
                 .cast("decimal(20,2)").alias("revenue")))


def orders_per_customer(purchase: DataFrame) -> DataFrame:
    """customer_id, live_orders, deleted_orders, first/last live order date, live spend."""
    return (purchase.groupBy("customer_id")
            .agg(F.count(F.when(_live(), 1)).alias("live_orders"),
                 F.count(F.when(~_live(), 1)).alias("deleted_orders"),
                 F.min(F.when(_live(), F.col("order_date"))).alias("first_order"),
                 F.max(F.when(_live(), F.col("order_date"))).alias("last_order"),
                 F.sum(F.when(_live(), F.col("total_price"))).alias("spent")))


def dormant_customers(store: Store) -> DataFrame:
    """Shoppers without any live order, with their number of soft-deleted orders."""
    per_customer = orders_per_customer(store.purchase).select("customer_id", "live_orders", "deleted_orders")
    return (store.shopper.select("customer_id", "first_name", "last_name", "email")
            .join(per_customer, "customer_id", "left")
            .where(F.coalesce("live_orders", F.lit(0)) == 0)
            .select("customer_id", "first_name", "last_name", "email",
                    F.coalesce("deleted_orders", F.lit(0)).cast("bigint").alias("deleted_orders")))


def customer_order_span(store: Store) -> DataFrame:
    """customer_id, first_order, last_order, orders, spent over live orders of existing shoppers."""
    per_customer = orders_per_customer(store.purchase).where(F.col("live_orders") > 0)
    return (per_customer.join(store.shopper.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "first_order", "last_order",
                    F.col("live_orders").cast("bigint").alias("orders"),
                    F.col("spent").cast("decimal(20,2)").alias("spent")))


def basket_size_distribution(store: Store) -> DataFrame:
    """lines_per_order, orders: how many orders (soft-deleted included) have each line count."""
    per_order = (distinct_lines(store.order_line, "order_id")
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("lines")))
    return (store.purchase.select("order_id")
            .join(per_order, "order_id", "left")
            .groupBy(F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines_per_order"))
            .agg(F.count(F.lit(1)).alias("orders")))


# Query entry points over a store folder.

def daily_orders_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return daily_orders(read_store(spark, store_dir))


def dormant_customers_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return dormant_customers(read_store(spark, store_dir))


def customer_order_span_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return customer_order_span(read_store(spark, store_dir))


def basket_size_distribution_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return basket_size_distribution(read_store(spark, store_dir))


# Reference SQL (DuckDB).
DAILY_ORDERS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day,
       count(*) FILTER (WHERE NOT is_deleted) AS orders,
       count(*) FILTER (WHERE is_deleted) AS deleted_orders,
       CAST(coalesce(sum(total_price) FILTER (WHERE NOT is_deleted), 0) AS DECIMAL(20,2)) AS revenue
FROM purchase GROUP BY 1
"""

DORMANT_CUSTOMERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.email,
       (SELECT count(*) FROM purchase o WHERE o.customer_id = c.customer_id AND o.is_deleted) AS deleted_orders
FROM shopper c
WHERE NOT EXISTS (SELECT 1 FROM purchase o WHERE o.customer_id = c.customer_id AND NOT o.is_deleted)
"""

CUSTOMER_ORDER_SPAN_SQL = """
SELECT o.customer_id, min(o.order_date) AS first_order, max(o.order_date) AS last_order,
       count(*) AS orders, CAST(sum(o.total_price) AS DECIMAL(20,2)) AS spent
FROM purchase o JOIN shopper c ON o.customer_id = c.customer_id
WHERE NOT o.is_deleted
GROUP BY o.customer_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH n AS (
  SELECT o.order_id, count(DISTINCT l.order_item_id) AS lines
  FROM purchase o LEFT JOIN order_line l ON l.order_id = o.order_id
  GROUP BY o.order_id)
SELECT CAST(lines AS BIGINT) AS lines_per_order, count(*) AS orders FROM n GROUP BY 1
"""
