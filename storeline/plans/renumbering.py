"""Changing the keys of any table and carrying the change into every reference to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.ids import assign_ids
from storeline.operators.sizes import broadcast_if_small, stored
from storeline.schema import FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS
from storeline.session import new_work_dir
from storeline.sources.store import Store, read_store, write_snapshot

# The largest value of a 32-bit key.
LARGEST_KEY = 2 ** 31 - 1


def judge_key_changes(rows: DataFrame, key: str, mapping: DataFrame) -> DataFrame:
    """``mapping`` (old_id, new_id) with a ``reason``, NULL for a change that can be made.

    A change is refused when its old id has two of them, when two share a new
    id, or when a row already holds the new id, even one that changes its own.
    """
    twice = mapping.groupBy("old_id").agg(F.count(F.lit(1)).alias("_old"))
    shared = mapping.groupBy("new_id").agg(F.count(F.lit(1)).alias("_new"))
    taken = rows.select(F.col(key).alias("new_id")).distinct().withColumn("_taken", F.lit(True))
    return (mapping.select("old_id", "new_id").join(twice, "old_id").join(shared, "new_id").join(taken, "new_id", "left")
            .select("old_id", "new_id", F.when(F.col("_old") > 1, "old_id_mapped_twice")
                    .when(F.col("_new") > 1, "new_id_shared").when(F.col("_taken"), "new_id_exists").alias("reason")))


def carry_keys(store: Store, mappings: dict[str, DataFrame]) -> Store:
    """The store with the keys of each table in ``mappings`` (old_id, new_id) changed, there and in all references.

    An id without a mapping stays; so does a NULL reference.
    """
    tables = store.tables()
    for name in tables:
        columns = {PRIMARY_KEYS[name]: name} | {fk.column: fk.parent for fk in FOREIGN_KEYS if fk.child == name}
        for column, parent in columns.items():
            if parent in mappings:
                changes = mappings[parent].select(F.col("old_id").alias(column), "new_id")
                tables[name] = (tables[name].join(broadcast_if_small(changes), column, "left")
                                .withColumn(column, F.coalesce(F.col("new_id").cast("bigint"), column))
                                .select(*store.tables()[name].columns))
    return Store(**tables)


def changed_tables(mappings: dict[str, DataFrame]) -> set[str]:
    """The tables that hold a key of ``mappings``, as their own or as a reference."""
    return set(mappings) | {fk.child for fk in FOREIGN_KEYS if fk.parent in mappings}


def gapless_ids(store: Store, name: str) -> DataFrame:
    """old_id, new_id and is_row: the table's ids from 1 in their old order, then those that only references name."""
    tables, key = store.tables(), PRIMARY_KEYS[name]
    held = tables[name].select(F.col(key).alias("old_id"), F.lit(True).alias("is_row"))
    named = [tables[fk.child].select(F.col(fk.column).alias("old_id")).distinct().withColumn("is_row", F.lit(False))
             for fk in FOREIGN_KEYS if fk.parent == name]
    ids = (reduce(DataFrame.unionByName, named, held).where("old_id IS NOT NULL")
           .groupBy("old_id").agg(F.max("is_row").alias("is_row")).withColumn("lacking", ~F.col("is_row")))
    return assign_ids(ids, ["lacking", "old_id"], 0, "new_id").select("old_id", "new_id", "is_row")


def renumber_store(store: Store, work_dir: str, largest: int = LARGEST_KEY) -> dict[str, DataFrame]:
    """The new ids of every table, stored in ``work_dir``; raises OverflowError if one would exceed ``largest``."""
    mappings = {name: stored(gapless_ids(store, name), f"{work_dir}/ids/{name}") for name in LOAD_ORDER}
    for name, ids in mappings.items():
        if (n := ids.count()) > largest:
            raise OverflowError(f"{name} needs {n} ids, but its keys end at {largest}")
    return mappings


def renumber_store_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Write all seven tables with gapless ids as one snapshot; every old id with its new one."""
    store, out = read_store(spark, store_dir), new_work_dir(spark, "renumbered")
    mappings = renumber_store(store, out)
    write_snapshot(spark, carry_keys(store, mappings).tables(), out)
    return reduce(DataFrame.unionByName, [
        ids.select(F.lit(name).alias("table_name"), "old_id", F.col("new_id").cast("int").alias("new_id"), "is_row")
        for name, ids in mappings.items()])


# Reference SQL (DuckDB).
RENUMBER_STORE_SQL = """
WITH ids AS (
  SELECT 'department' AS table_name, department_id AS old_id, true AS is_row FROM department
  UNION ALL SELECT 'department', department_id, false FROM category
  UNION ALL SELECT 'category', category_id, true FROM category
  UNION ALL SELECT 'category', category_id, false FROM product
  UNION ALL SELECT 'product', product_id, true FROM product
  UNION ALL SELECT 'product', product_id, false FROM order_line
  UNION ALL SELECT 'shopper', customer_id, true FROM shopper
  UNION ALL SELECT 'shopper', customer_id, false FROM purchase
  UNION ALL SELECT 'staff', employee_id, true FROM staff
  UNION ALL SELECT 'purchase', order_id, true FROM purchase
  UNION ALL SELECT 'purchase', order_id, false FROM order_line
  UNION ALL SELECT 'order_line', order_item_id, true FROM order_line),
known AS (SELECT table_name, old_id, bool_or(is_row) AS is_row FROM ids WHERE old_id IS NOT NULL GROUP BY table_name, old_id)
SELECT table_name, old_id,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY NOT is_row, old_id) AS INTEGER) AS new_id, is_row
FROM known
"""
