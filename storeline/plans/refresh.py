"""Bringing the whole store up to date in one run.

The waiting product changes, sign-ups and order submissions are applied in that
order, each judged against the store that the one before left, so an order may
name a product or a customer added in the same run.  The new snapshot replaces
the catalog, adds folders with new accounts, orders and lines to the old ones,
and names the rest as it is: what is read and written grows with the batches and
the catalog, not with the order history.  Its marker comes last, so a run that
stops half-way leaves the old store as the current one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.sizes import stored
from storeline.plans.placing import PLACE_ORDERS_SQL, place_orders
from storeline.plans.product_changes import ADD_PRODUCTS_SQL, APPLY_PRODUCT_CHANGES_SQL, apply_product_changes
from storeline.plans.registration import (REGISTER_CUSTOMERS_SQL, REGISTER_EMPLOYEES_SQL, register_customers,
                                          register_employees)
from storeline.schema import PRIMARY_KEYS, STORE_SCHEMAS
from storeline.session import new_work_dir
from storeline.sources.store import Store, commit_snapshot, read_folders, read_table, store_folders, table_path, write_table

BATCHES = ["product_change", "signup", "order_request"]


@dataclass
class Refresh:
    """The store before and after, and the new rows of each table (id and the seq that created it)."""

    before: Store
    after: Store
    created: dict[str, DataFrame]
    new_rows: dict[str, DataFrame]


def refresh_store(spark: SparkSession, store_dir: str, batches: dict[str, DataFrame], out_dir: str) -> Refresh:
    """Apply ``batches`` (see BATCHES) to the store or snapshot at ``store_dir`` and commit a snapshot in ``out_dir``.

    Rejected rows of each batch are stored under ``quarantine`` with their seq
    and a reason.  Empty batches leave every table as it was.
    """
    folders = store_folders(spark, store_dir)
    store = read_folders(spark, folders)
    created, new_rows = {}, {}

    def create(name: str, rows: DataFrame) -> None:
        """Write new rows of a table that keeps its old ones, and which seq each comes from."""
        key = PRIMARY_KEYS[name]
        write_table(rows.select(*STORE_SCHEMAS[name].names), table_path(out_dir, name))
        new_rows[name] = spark.read.schema(STORE_SCHEMAS[name]).parquet(table_path(out_dir, name))
        created[name] = stored(rows.select(F.col(key).alias("row_id"), "seq"), f"{out_dir}/created/{name}")
        folders[name] = [*folders[name], table_path(out_dir, name)]

    changes = apply_product_changes(store.product, batches["product_change"], store.category)
    product = stored(changes.table, table_path(out_dir, "product"))
    folders["product"] = [table_path(out_dir, "product")]
    created["product"] = stored(changes.accepted.select(F.col("product_id").alias("row_id"), "seq"),
                                f"{out_dir}/created/product")
    customers = register_customers(batches["signup"], store.shopper)
    employees = register_employees(batches["signup"], store.staff)
    create("shopper", customers.accepted)
    create("staff", employees.accepted)
    orders = place_orders(batches["order_request"], store.shopper.unionByName(new_rows["shopper"]), product,
                          store.purchase, store.order_line)
    create("purchase", orders.headers.withColumn("is_deleted", F.lit(False)))
    create("order_line", orders.lines)
    for name, rejected in (("product_change", changes.rejected), ("order_request", orders.rejected),
                           ("signup", customers.rejected.unionByName(employees.rejected))):
        write_table(rejected, f"{out_dir}/quarantine/{name}")
    commit_snapshot(spark, folders, out_dir)
    return Refresh(store, read_folders(spark, folders), created, new_rows)


def row_origins(run: Refresh) -> DataFrame:
    """table_name, row_id, source_seq (NULL for older rows) and changed (an older product with other values) of every row."""
    def old(name: str) -> DataFrame:
        ids = run.before.tables()[name].select(F.col(PRIMARY_KEYS[name]).alias("row_id"))
        return (ids.distinct() if name == "order_line" else ids).withColumn("source_seq", F.lit(None).cast("bigint"))

    values = F.struct(*STORE_SCHEMAS["product"].names)
    was = run.before.product.select(F.col("product_id").alias("row_id"), values.alias("was"))
    product = (run.after.product.select(F.col("product_id").alias("row_id"), values.alias("now")).join(was, "row_id", "left")
               .join(run.created["product"], "row_id", "left")
               .select(F.lit("product").alias("table_name"), "row_id", F.col("seq").alias("source_seq"),
                       (F.col("was").isNotNull() & ~F.col("was").eqNullSafe(F.col("now"))).alias("changed")))
    others = [name for name in STORE_SCHEMAS if name != "product"]
    parts = [old(name).unionByName(run.created[name].select("row_id", F.col("seq").alias("source_seq")))
             if name in run.created else old(name) for name in others]
    return reduce(DataFrame.unionByName, [
        product, *[rows.select(F.lit(name).alias("table_name"), "row_id", "source_seq", F.lit(False).alias("changed"))
                   for name, rows in zip(others, parts)]])


def refresh_store_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Apply the batches waiting at ``store_dir`` and commit the new store; where each of its rows comes from."""
    batches = {name: read_table(spark, store_dir, name) for name in BATCHES}
    return row_origins(refresh_store(spark, store_dir, batches, new_work_dir(spark, "refresh")))


# Reference SQL (DuckDB), put together from that of the single batches.
REFRESH_STORE_SQL = f"""
WITH new_product AS ({APPLY_PRODUCT_CHANGES_SQL}), added AS ({ADD_PRODUCTS_SQL}),
customers AS ({REGISTER_CUSTOMERS_SQL}), employees AS ({REGISTER_EMPLOYEES_SQL}),
all_customers AS (SELECT customer_id FROM shopper UNION ALL SELECT customer_id FROM customers),
placed AS ({PLACE_ORDERS_SQL.replace("FROM shopper", "FROM all_customers").replace("FROM product)", "FROM new_product)")}),
placed_lines AS (
  SELECT seq, unnest(lines) AS line, unnest(range(len(lines))) AS place
  FROM (SELECT DISTINCT ON (seq) seq, lines FROM order_request) WHERE seq IN (SELECT seq FROM placed))
SELECT 'product' AS table_name, n.product_id AS row_id, a.seq AS source_seq,
       o.product_id IS NOT NULL AND (n.product_name, n.description, n.price, n.stock_quantity, n.category_id, n.is_deleted)
       IS DISTINCT FROM (o.product_name, o.description, o.price, o.stock_quantity, o.category_id, o.is_deleted) AS changed
FROM new_product n LEFT JOIN product o USING (product_id) LEFT JOIN added a USING (product_id)
UNION ALL SELECT 'department', department_id, NULL, false FROM department
UNION ALL SELECT 'category', category_id, NULL, false FROM category
UNION ALL SELECT 'shopper', customer_id, NULL, false FROM shopper
UNION ALL SELECT 'shopper', customer_id, seq, false FROM customers
UNION ALL SELECT 'staff', employee_id, NULL, false FROM staff
UNION ALL SELECT 'staff', employee_id, seq, false FROM employees
UNION ALL SELECT 'purchase', order_id, NULL, false FROM purchase
UNION ALL SELECT 'purchase', order_id, seq, false FROM placed
UNION ALL SELECT DISTINCT 'order_line', order_item_id, CAST(NULL AS BIGINT), false FROM order_line
UNION ALL SELECT 'order_line', (SELECT coalesce(max(order_item_id), 0) FROM order_line)
                 + row_number() OVER (ORDER BY seq, place), seq, false FROM placed_lines
"""
