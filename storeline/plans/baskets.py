"""Market-basket analytics: co-purchased pairs, product clusters and association rules.

An order's basket is the set of distinct product_ids on its lines, whether or
not the order or the products exist; quantities and repeated lines do not
matter.

* Pairs come from :func:`storeline.operators.pairs.group_pairs`, which cuts
  large baskets into bounded blocks, and are counted in as many tasks as their
  number needs.  Products found in a single basket cannot be part of a pair seen twice and
  are dropped before any pair is formed.
* Clusters are connected components of the bought-together graph.  The graph
  is built as a star per basket (every product linked to the basket's
  smallest product), which connects the same products as all pairs would
  with one edge per line instead of k² per basket.
* Rules use the Apriori bound: a pair with support s needs both products
  with support at least s, so only frequent products are paired; their number
  is at most (average basket size) / s whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.components import connected_components
from storeline.operators.pairs import group_pairs, pair_counts
from storeline.operators.sizes import in_parts, stored
from storeline.session import new_work_dir
from storeline.sources.store import read_table


def basket_items(order_line: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id)."""
    return order_line.select("order_id", "product_id").where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).distinct()


def _baskets_per_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))


def product_pair_co_purchase(order_line: DataFrame, min_orders: int = 2) -> DataFrame:
    """product_a < product_b with the number of baskets holding both, when at least ``min_orders``."""
    keys = ["order_id", "product_id"]
    lines = order_line.select(*keys).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    rows = order_line.count()
    items = in_parts(lines, rows, *keys).distinct()
    if min_orders > 1:
        # One row per product of a single order, so this join has no frequent key.
        single = (lines.groupBy("product_id").agg(F.min("order_id").alias("order_id"), F.max("order_id").alias("_last"))
                  .where(F.col("order_id") == F.col("_last")).select(*keys))
        items = items.join(in_parts(single, rows, *keys), keys, "left_anti")
    items = stored(items, new_work_dir(order_line.sparkSession, "product_pair_co_purchase"))
    return (pair_counts(items, "order_id", "product_id").where(F.col("groups") >= min_orders)
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    F.col("groups").alias("orders")))


def product_co_purchase_components(order_line: DataFrame) -> DataFrame:
    """product_id, component_id (smallest product_id of its bought-together cluster)."""
    items = basket_items(order_line)
    hub = items.groupBy("order_id").agg(F.min("product_id").alias("dst"))
    edges = items.join(hub, "order_id").select(F.col("product_id").alias("src"), "dst")
    nodes = items.select(F.col("product_id").alias("node")).distinct()
    return (connected_components(nodes, edges)
            .select(F.col("node").alias("product_id"), F.col("component").alias("component_id")))


def product_association_rules(order_line: DataFrame, min_support: float = 0.0005,
                              min_confidence: float = 0.05) -> DataFrame:
    """antecedent -> consequent with support, confidence and lift over single products."""
    items = basket_items(order_line)
    n_baskets = F.lit(items.select("order_id").distinct().count()).cast("double")
    singles = _baskets_per_product(items)
    frequent = singles.where(F.col("baskets") / n_baskets >= min_support)
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    pairs = (group_pairs(kept, "order_id", "product_id")
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("both"))
             .where(F.col("both") / n_baskets >= min_support))
    directed = (pairs.select(F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"), "both")
                .unionByName(pairs.select(F.col("item_b").alias("antecedent"),
                                          F.col("item_a").alias("consequent"), "both")))
    a = frequent.select(F.col("product_id").alias("antecedent"), F.col("baskets").alias("_a"))
    b = frequent.select(F.col("product_id").alias("consequent"), F.col("baskets").alias("_b"))
    rules = (directed.join(a, "antecedent").join(b, "consequent")
             .select("antecedent", "consequent",
                     (F.col("both") / n_baskets).alias("support"),
                     (F.col("both") / F.col("_a")).alias("confidence"),
                     (F.col("both") / F.col("_a") / (F.col("_b") / n_baskets)).alias("lift")))
    return rules.where(F.col("confidence") >= min_confidence)


def product_pair_co_purchase_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return product_pair_co_purchase(read_table(spark, store_dir, "order_line"))


def product_co_purchase_components_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return product_co_purchase_components(read_table(spark, store_dir, "order_line"))


def product_association_rules_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return product_association_rules(read_table(spark, store_dir, "order_line"))


# Reference SQL (DuckDB).
PRODUCT_PAIR_CO_PURCHASE_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_line)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

PRODUCT_CO_PURCHASE_COMPONENTS_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT order_id, product_id FROM order_line),
e AS (SELECT DISTINCT x.product_id AS src, y.product_id AS dst FROM b x JOIN b y ON x.order_id = y.order_id),
reach(node, other) AS (
  SELECT src, dst FROM e
  UNION
  SELECT r.node, e.dst FROM reach r JOIN e ON e.src = r.other)
SELECT node AS product_id, min(other) AS component_id FROM reach GROUP BY node
"""

PRODUCT_ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_line),
n AS (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS n FROM b),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS a, y.product_id AS c, count(*) AS both
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT p.a AS antecedent, p.c AS consequent, p.both / n.n AS support, p.both / sa.c AS confidence,
       (p.both / sa.c) / (sc.c / n.n) AS lift
FROM p, n, s sa, s sc
WHERE sa.product_id = p.a AND sc.product_id = p.c AND p.both / n.n >= 0.0005 AND p.both / sa.c >= 0.05
"""
