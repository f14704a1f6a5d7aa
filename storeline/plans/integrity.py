"""Referential actions of the store: restricted hard deletes and cascading key changes.

Every reference is ON DELETE RESTRICT ON UPDATE CASCADE.  Both jobs compute
new tables and write them to a new folder; the inputs are never touched.

Scale notes: "is this product still named by an order line" is answered by
the distinct product_ids of order_line (a partial aggregate, at most one row
per product per task), never by joining every line to the candidates; the
cascade is a left join of the lines to the mapping, planned by size with
skew splitting for hot products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.rows import distinct_lines
from storeline.session import new_work_dir
from storeline.sources.store import read_snapshot, read_table, write_snapshot, write_table


@dataclass
class RestrictResult:
    product: DataFrame
    outcomes: DataFrame


def delete_restrict(product: DataFrame, order_line: DataFrame) -> RestrictResult:
    """Hard-delete soft-deleted products that no order line names; refuse the others.

    outcomes: product_id, outcome ('removed' or 'rejected') per candidate.
    """
    named = order_line.select("product_id").distinct().withColumn("_named", F.lit(True))
    candidates = product.where(F.col("is_deleted")).select("product_id")
    outcomes = (candidates.join(named, "product_id", "left")
                .select("product_id", F.when(F.col("_named"), F.lit("rejected"))
                        .otherwise(F.lit("removed")).alias("outcome")))
    removed = outcomes.where(F.col("outcome") == "removed").select("product_id")
    return RestrictResult(product.join(removed, "product_id", "left_anti"), outcomes)


def delete_restrict_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Outcome per candidate; the product table without removed rows is written to a new folder."""
    result = delete_restrict(read_table(spark, store_dir, "product"), read_table(spark, store_dir, "order_line"))
    out = new_work_dir(spark, "delete_restrict")
    write_table(result.outcomes, f"{out}/outcomes.parquet")
    write_snapshot(spark, {"product": result.product}, out)
    return spark.read.parquet(f"{out}/outcomes.parquet")


@dataclass
class RekeyResult:
    product: DataFrame
    order_line: DataFrame
    rejected: DataFrame


def rekey_cascade(product: DataFrame, order_line: DataFrame, mapping: DataFrame) -> RekeyResult:
    """Change product keys by ``mapping`` (old_id, new_id) and carry them into order lines.

    A mapping is rejected when its new id already belongs to a product, even one
    that would get another id itself, when two mappings share a new id, or when
    one old id has two mappings.  Accepted mappings change product.product_id and every
    order_line.product_id equal to the old id, whether or not that line's
    product exists.
    """
    m = mapping.select("old_id", "new_id")
    old_dupes = m.groupBy("old_id").agg(F.count(F.lit(1)).alias("_n_old"))
    new_dupes = m.groupBy("new_id").agg(F.count(F.lit(1)).alias("_n_new"))
    taken = product.select(F.col("product_id").alias("new_id")).distinct().withColumn("_collides", F.lit(True))
    judged = (m.join(old_dupes, "old_id").join(new_dupes, "new_id").join(taken, "new_id", "left")
              .withColumn("reason",
                          F.when(F.col("_n_old") > 1, F.lit("old_id_mapped_twice"))
                          .when(F.col("_n_new") > 1, F.lit("new_id_shared"))
                          .when(F.col("_collides"), F.lit("new_id_exists"))))
    accepted = judged.where(F.col("reason").isNull()).select("old_id", "new_id")

    def carry(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(accepted.withColumnRenamed("old_id", column), column, "left")
        return joined.withColumn(column, F.coalesce("new_id", column)).drop("new_id").select(*df.columns)

    return RekeyResult(carry(product, "product_id"), carry(order_line, "product_id"),
                       judged.where(F.col("reason").isNotNull()).select("old_id", "new_id", "reason"))


def write_rekey(spark: SparkSession, result: RekeyResult, out_dir: str) -> str:
    """Both changed tables as one committed snapshot, plus the rejected mappings."""
    write_snapshot(spark, {"product": result.product, "order_line": result.order_line}, out_dir)
    write_table(result.rejected, f"{out_dir}/rejected_mappings.parquet")
    return out_dir


def rekeyed_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """order_item_id, order_id, product_id of a rekeyed snapshot, each line once."""
    return distinct_lines(read_snapshot(spark, snapshot_dir, "order_line"), "order_id", "product_id")


# Reference SQL (DuckDB).
DELETE_RESTRICT_SQL = """
SELECT product_id,
       CASE WHEN product_id IN (SELECT product_id FROM order_line) THEN 'rejected' ELSE 'removed' END AS outcome
FROM product WHERE is_deleted
"""
