"""Sharing out the stock on hand among submitted orders, first come first served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.dims import join_dimension
from storeline.operators.sizes import stored
from storeline.operators.timelines import along_timeline
from storeline.plans.placing import first_submissions, judge_submissions
from storeline.session import new_work_dir
from storeline.sources.store import read_table

# Sequence numbers whose lines for one product are walked in one task.
_SEQ_PER_SLICE = 10_000


def allocate_stock(requests: DataFrame, shopper: DataFrame, product: DataFrame, work_dir: str) -> DataFrame:
    """seq, line_no, product_id, quantity, allocated for the lines of acceptable submissions.

    A line gets what its product's stock still holds after all lines before it,
    by seq and place in the order.  Lines that ask for nothing have no row.  The
    lines are stored once under ``work_dir``.
    """
    accepted = judge_submissions(first_submissions(requests)[0], shopper, product).where("reason IS NULL")
    lines = (accepted.select("seq", F.posexplode("lines").alias("pos", "line"))
             .select("seq", (F.col("pos") + 1).alias("line_no"), "line.product_id", "line.quantity")
             .where("quantity > 0").withColumn("slice", F.floor(F.col("seq") / _SEQ_PER_SLICE)))
    asked = along_timeline(stored(lines, f"{work_dir}/asked.parquet"), "product_id", "slice", ["seq", "line_no"],
                           sums={"asked": "quantity"})
    stock = product.select("product_id", F.greatest("stock_quantity", F.lit(0)).alias("stock"))
    left = F.greatest(F.col("stock") - (F.col("asked") - F.col("quantity")), F.lit(0))
    return join_dimension(asked, stock, "product_id").select(
        "seq", "line_no", "product_id", "quantity", F.least("quantity", left).cast("int").alias("allocated"))


def allocate_stock_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return allocate_stock(*(read_table(spark, store_dir, t) for t in ("order_request", "shopper", "product")),
                          new_work_dir(spark, "allocate_stock"))


# Reference SQL (DuckDB).
ALLOCATE_STOCK_SQL = """
WITH req AS (SELECT DISTINCT ON (seq) * FROM order_request ORDER BY seq),
first AS (SELECT * FROM req QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY seq) = 1),
line AS (SELECT seq, unnest(lines) AS l, unnest(range(1, len(lines) + 1)) AS line_no FROM first
         WHERE customer_id IN (SELECT customer_id FROM shopper)),
bad AS (SELECT seq FROM line WHERE l IS NULL OR l.product_id IS NULL OR l.quantity IS NULL OR l.unit_price IS NULL
           OR l.product_id NOT IN (SELECT product_id FROM product)),
asked AS (SELECT seq, line_no, l.product_id AS product_id, l.quantity AS quantity,
                 sum(l.quantity) OVER (PARTITION BY l.product_id ORDER BY seq, line_no) AS upto
          FROM line WHERE l.quantity > 0 AND seq NOT IN (SELECT seq FROM bad))
SELECT seq, line_no, product_id, quantity,
       least(quantity, greatest(greatest(stock_quantity, 0) - (upto - quantity), 0)) AS allocated
FROM asked JOIN product USING (product_id)
"""
