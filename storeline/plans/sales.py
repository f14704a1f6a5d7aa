"""Sales analytics beyond the three reports: by category, by month, top sellers, drift.

The counted lines are the department report's: each order_item_id once, the
product live, its category and department existing, order status ignored.
Every query follows the same plan shape:

1. join the lines to the narrow product mapping first (a broadcast when the
   mapping's checked row count allows, otherwise a shuffle join with skew
   splitting), which drops lines of deleted or orphan products before any shuffle;
2. drop re-delivered copies with one shuffle keyed on order_item_id, which is
   uniformly spread whatever the skew of products or orders;
3. aggregate with map-side partial aggregation, so a hot product, order or
   department collapses to one row per task before the next shuffle;
4. join names and other dimensions only onto the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.functions.money import line_amount
from storeline.functions.text import ci
from storeline.operators.dims import (active_product_departments, department_groups, join_dimension,
                                      regroup_by_department_name)
from storeline.operators.rows import active_rows, deleted_rows, distinct_lines
from storeline.sources.store import Store, read_store


def counted_lines(store: Store) -> DataFrame:
    """Distinct counted lines: order_item_id, order_id, product_id, category_id,
    department_id, quantity, amount."""
    mapping = active_product_departments(store.product, store.category, store.department)
    lines = store.order_line.select("order_item_id", "order_id", "product_id", "quantity",
                                    line_amount().alias("amount"))
    return join_dimension(lines, mapping, "product_id").dropDuplicates(["order_item_id"])


def sales_by_category(store: Store) -> DataFrame:
    """category_id, category_name, department_name, units, total_sales per category with sales."""
    per_category = (counted_lines(store).groupBy("category_id", "department_id")
                    .agg(F.sum("quantity").cast("bigint").alias("units"),
                         F.sum("amount").cast("decimal(31,2)").alias("total_sales")))
    return (per_category
            .join(store.category.select("category_id", "category_name"), "category_id")
            .join(store.department.select("department_id", "department_name"), "department_id")
            .select("category_id", "category_name", "department_name", "units", "total_sales"))


def monthly_sales_by_department(store: Store) -> DataFrame:
    """department_name, sales_month, total_sales for lines whose order exists.

    Lines are first summed per (order, department) so that a very large order
    shrinks to a few rows before it meets the order headers.
    """
    per_order = (counted_lines(store).groupBy("order_id", "department_id")
                 .agg(F.sum("amount").alias("amount")))
    months = store.purchase.select("order_id", F.trunc("order_date", "month").cast("date").alias("sales_month"))
    per_department = (per_order.join(months, "order_id")
                      .groupBy("department_id", "sales_month")
                      .agg(F.sum("amount").alias("total_sales")))
    return regroup_by_department_name(per_department, store.department,
                                      {"total_sales": "decimal(31,2)"}, ["sales_month"])


def product_units(store: Store) -> DataFrame:
    """product_id, units over distinct lines, for products with at least one line."""
    return (distinct_lines(store.order_line, "product_id", "quantity")
            .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units")))


def top_products_per_department(store: Store, k: int = 10) -> DataFrame:
    """The k most ordered live products of each department name group.

    Units are summed per product first; candidates are live products whose
    category and department exist, unsold ones with 0.  The rank filter lets
    Spark insert a partial per-partition limit before the shuffle, so no task
    ever sorts a whole department.
    """
    mapping = active_product_departments(store.product, store.category, store.department)
    candidates = (mapping.join(product_units(store), "product_id", "left")
                  .join(department_groups(store.department), "department_id")
                  .join(active_rows(store.product).select("product_id", "product_name"), "product_id")
                  .withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint")))
    by_units = Window.partitionBy("department_key").orderBy(F.desc("units"), F.asc("product_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(by_units)).where(F.col("rank") <= k)
    names = (department_groups(store.department).groupBy("department_key")
             .agg(F.min("department_name").alias("department_name")))
    return (ranked.drop("department_name").join(names, "department_key")
            .select("department_name", F.col("rank").cast("int").alias("rank"), "product_id",
                    "product_name", "units"))


def lost_sales_deleted_products(store: Store) -> DataFrame:
    """product_id, product_name, units, sales of soft-deleted products that have lines."""
    deleted = deleted_rows(store.product).select("product_id", "product_name")
    lines = store.order_line.select("order_item_id", "product_id", "quantity", line_amount().alias("amount"))
    per_product = (join_dimension(lines, deleted.select("product_id"), "product_id", "left_semi")
                   .dropDuplicates(["order_item_id"])
                   .groupBy("product_id")
                   .agg(F.sum("quantity").cast("bigint").alias("units"),
                        F.sum("amount").cast("decimal(31,2)").alias("sales")))
    return per_product.join(deleted, "product_id").select("product_id", "product_name", "units", "sales")


def price_drift_by_product(store: Store) -> DataFrame:
    """Current list price against the unit prices the product's lines paid.

    avg_paid is the unweighted mean, computed as an exact decimal sum divided
    once in floating point.
    """
    prices = store.product.select("product_id", "price")
    lines = join_dimension(store.order_line.select("order_item_id", "product_id", "unit_price"),
                           prices, "product_id").dropDuplicates(["order_item_id"])
    return (lines.groupBy("product_id")
            .agg(F.first("price").alias("price"),
                 F.min("unit_price").alias("min_paid"),
                 F.max("unit_price").alias("max_paid"),
                 (F.sum("unit_price").cast("double") / F.count(F.lit(1))).alias("avg_paid"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("unit_price") < F.col("price"), 1)).alias("below_list")))


def inventory_value_by_department(store: Store) -> DataFrame:
    """products, stock_units and stock_value at list price per department name group."""
    counted = (active_rows(store.product)
               .select("product_id", "category_id", "stock_quantity",
                       line_amount("stock_quantity", "price").alias("value"))
               .join(store.category.select("category_id", "department_id"), "category_id")
               .join(store.department.select("department_id"), "department_id"))
    per_department = (counted.groupBy("department_id")
                      .agg(F.count(F.lit(1)).alias("products"),
                           F.sum("stock_quantity").alias("stock_units"),
                           F.sum("value").alias("stock_value")))
    return regroup_by_department_name(
        per_department, store.department,
        {"products": "bigint", "stock_units": "bigint", "stock_value": "decimal(31,2)"})


def order_line_totals(order_line: DataFrame) -> DataFrame:
    """order_id, line_total, lines over distinct lines, one row per order that has lines."""
    return (distinct_lines(order_line, "order_id", "quantity", "unit_price")
            .groupBy("order_id")
            .agg(F.sum(line_amount()).alias("line_total"), F.count(F.lit(1)).alias("lines")))


def order_total_mismatch(store: Store) -> DataFrame:
    """Orders (soft-deleted included) whose stored total differs from the sum of their lines."""
    totals = order_line_totals(store.order_line)
    return (store.purchase.select("order_id", "customer_id", "total_price")
            .join(totals, "order_id", "left")
            .withColumn("line_total", F.coalesce("line_total", F.lit(0)).cast("decimal(31,2)"))
            .where(F.col("total_price") != F.col("line_total"))
            .select("order_id", "customer_id", "total_price", "line_total",
                    (F.col("total_price") - F.col("line_total")).cast("decimal(32,2)").alias("difference")))


# Query entry points over a store folder.

def sales_by_category_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return sales_by_category(read_store(spark, store_dir))


def monthly_sales_by_department_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return monthly_sales_by_department(read_store(spark, store_dir))


def top_products_per_department_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return top_products_per_department(read_store(spark, store_dir))


def lost_sales_deleted_products_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return lost_sales_deleted_products(read_store(spark, store_dir))


def price_drift_by_product_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return price_drift_by_product(read_store(spark, store_dir))


def inventory_value_by_department_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return inventory_value_by_department(read_store(spark, store_dir))


def order_total_mismatch_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return order_total_mismatch(read_store(spark, store_dir))


# Reference SQL (DuckDB); ci(x) is lower(strip_accents(replace(x, '’', ''''))).
_COUNTED_LINES = """
counted AS (
  SELECT l.*, p.category_id, c.department_id, d.department_name
  FROM (SELECT DISTINCT * FROM order_line) l
  JOIN product p ON l.product_id = p.product_id
  JOIN category c ON p.category_id = c.category_id
  JOIN department d ON c.department_id = d.department_id
  WHERE NOT p.is_deleted)
"""

SALES_BY_CATEGORY_SQL = "WITH " + _COUNTED_LINES + """
SELECT l.category_id, c.category_name, d.department_name,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(CAST(l.quantity AS DECIMAL(38,0)) * l.unit_price) AS DECIMAL(31,2)) AS total_sales
FROM counted l JOIN category c ON l.category_id = c.category_id
JOIN department d ON c.department_id = d.department_id
GROUP BY l.category_id, c.category_name, d.department_name
"""

MONTHLY_SALES_BY_DEPARTMENT_SQL = "WITH " + _COUNTED_LINES + """
SELECT min(l.department_name) AS department_name,
       CAST(date_trunc('month', o.order_date) AS DATE) AS sales_month,
       CAST(sum(CAST(l.quantity AS DECIMAL(38,0)) * l.unit_price) AS DECIMAL(31,2)) AS total_sales
FROM counted l JOIN purchase o ON l.order_id = o.order_id
GROUP BY lower(strip_accents(replace(l.department_name, '’', ''''))), 2
"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = """
WITH units AS (
  SELECT product_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM order_line) GROUP BY product_id),
cand AS (
  SELECT lower(strip_accents(replace(d.department_name, '’', ''''))) AS k, d.department_name,
         p.product_id, p.product_name, CAST(coalesce(u.units, 0) AS BIGINT) AS units
  FROM product p JOIN category c ON p.category_id = c.category_id
  JOIN department d ON c.department_id = d.department_id
  LEFT JOIN units u ON u.product_id = p.product_id
  WHERE NOT p.is_deleted),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY units DESC, product_id) AS rank,
         min(department_name) OVER (PARTITION BY k) AS group_name
  FROM cand)
SELECT group_name AS department_name, CAST(rank AS INTEGER) AS rank, product_id, product_name, units
FROM ranked WHERE rank <= 10
"""

LOST_SALES_DELETED_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(CAST(l.quantity AS DECIMAL(38,0)) * l.unit_price) AS DECIMAL(31,2)) AS sales
FROM (SELECT DISTINCT * FROM order_line) l JOIN product p ON l.product_id = p.product_id
WHERE p.is_deleted
GROUP BY p.product_id, p.product_name
"""

PRICE_DRIFT_BY_PRODUCT_SQL = """
SELECT p.product_id, p.price, min(l.unit_price) AS min_paid, max(l.unit_price) AS max_paid,
       CAST(sum(l.unit_price) AS DOUBLE) / count(*) AS avg_paid, count(*) AS lines,
       count(*) FILTER (WHERE l.unit_price < p.price) AS below_list
FROM (SELECT DISTINCT * FROM order_line) l JOIN product p ON l.product_id = p.product_id
GROUP BY p.product_id, p.price
"""

INVENTORY_VALUE_BY_DEPARTMENT_SQL = """
SELECT min(d.department_name) AS department_name, count(*) AS products,
       CAST(sum(p.stock_quantity) AS BIGINT) AS stock_units,
       CAST(sum(CAST(p.stock_quantity AS DECIMAL(38,0)) * p.price) AS DECIMAL(31,2)) AS stock_value
FROM product p JOIN category c ON p.category_id = c.category_id
JOIN department d ON c.department_id = d.department_id
WHERE NOT p.is_deleted
GROUP BY lower(strip_accents(replace(d.department_name, '’', '''')))
"""

ORDER_TOTAL_MISMATCH_SQL = """
WITH t AS (
  SELECT order_id, sum(CAST(quantity AS DECIMAL(38,0)) * unit_price) AS line_total
  FROM (SELECT DISTINCT * FROM order_line) GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.total_price,
       CAST(coalesce(t.line_total, 0) AS DECIMAL(31,2)) AS line_total,
       CAST(o.total_price - coalesce(t.line_total, 0) AS DECIMAL(32,2)) AS difference
FROM purchase o LEFT JOIN t ON o.order_id = t.order_id
WHERE o.total_price <> coalesce(t.line_total, 0)
"""
