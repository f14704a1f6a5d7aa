"""Approximate dashboards: distinct buyers, order-total quantiles, heavy-hitter products.

* Distinct customers per department use HyperLogLog sketches built per
  department_id and merged per department-name group, so namesake
  departments combine without re-reading any line; a sketch is a few KB
  whatever the number of customers.
* Quantiles use Spark's Greenwald-Khanna based ``percentile_approx`` with a
  rank error of 1/accuracy.
* Heavy hitters are counted exactly per product (one partially aggregated
  grouped count, at most one row per product) and filtered at 1% of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.dims import active_product_departments, department_groups, join_dimension
from storeline.operators.rows import active_rows
from storeline.operators.sizes import stored
from storeline.session import new_work_dir
from storeline.sources.store import Store, read_store, read_table

# 2^14 registers: relative standard error about 0.8%.
HLL_LG_K = 14
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_customers_by_department(store: Store) -> DataFrame:
    """department_name, customers: approximate distinct buyers per department-name group.

    Copies of a line do not change a distinct count, so lines are not
    de-duplicated; (order, department) pairs are reduced before meeting the
    order headers.
    """
    mapping = active_product_departments(store.product, store.category, store.department)
    per_order = (join_dimension(store.order_line.select("order_id", "product_id"),
                                mapping.select("product_id", "department_id"), "product_id")
                 .select("order_id", "department_id").distinct())
    buyers = per_order.join(store.purchase.select("order_id", "customer_id"), "order_id")
    sketches = (buyers.groupBy("department_id")
                .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sketch")))
    merged = (sketches.join(department_groups(store.department), "department_id")
              .groupBy("department_key")
              .agg(F.min("department_name").alias("department_name"),
                   F.hll_union_agg("sketch").alias("sketch")))
    return merged.select("department_name", F.hll_sketch_estimate("sketch").alias("customers"))


def approx_order_total_quantiles(purchase: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """probability, total_price for the median, 90th and 99th percentile of live order totals."""
    q = active_rows(purchase).agg(
        F.percentile_approx("total_price", QUANTILES, accuracy).alias("values"))
    return (q.select(F.posexplode("values").alias("i", "total_price"))
            .select(F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("i") + 1).alias("probability"),
                    F.col("total_price").cast("decimal(10,2)").alias("total_price")))


def approx_top_products(order_line: DataFrame, share: float = 0.01) -> DataFrame:
    """product_id, lines for every product on at least ``share`` of all distinct lines."""
    lines = order_line.select("order_item_id", "product_id").dropDuplicates(["order_item_id"])
    counts = stored(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")),
                    new_work_dir(order_line.sparkSession, "product-lines"))
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return counts.where(F.col("lines") >= F.lit(share * total)).select("product_id", "lines")


def approx_distinct_customers_by_department_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return approx_distinct_customers_by_department(read_store(spark, store_dir))


def approx_order_total_quantiles_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return approx_order_total_quantiles(read_table(spark, store_dir, "purchase"))


def approx_top_products_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return approx_top_products(read_table(spark, store_dir, "order_line"))


# Reference SQL (DuckDB): the exact answer the heavy-hitter query reproduces.
APPROX_TOP_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, product_id FROM order_line),
c AS (SELECT product_id, count(*) AS lines FROM l GROUP BY product_id)
SELECT product_id, lines FROM c WHERE lines >= 0.01 * (SELECT count(*) FROM l)
"""
