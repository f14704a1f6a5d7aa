"""Loading an extract as far as the store's declared constraints allow.

Tables are admitted parents first.  A refused row takes everything below it
along: the categories of a refused department, their products and those
products' order lines.  What is left holds no violation, so admitting it again
refuses nothing.

Each table is judged on its keys, references and the lengths of its texts, and
only the refused ids are stored.  The admitted rows are then written once, and
their keys, read back from what was written, judge the tables below.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.text import char_length, ci
from storeline.operators.sizes import broadcast_if_small, stored
from storeline.schema import FOREIGN_KEYS, LOAD_ORDER, MAX_LENGTHS, PRIMARY_KEYS, required_columns
from storeline.session import new_work_dir
from storeline.sources.store import Store, commit_snapshot, read_store, read_table, table_path, write_table

UNIQUE_EMAIL_TABLES = ["shopper", "staff"]


def refused_rows(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """row_id and reason of the rows of ``table`` that break a rule, each with the first of these reasons.

    * ``null``: a required column is NULL;
    * ``too_long``: a text exceeds its declared length;
    * ``duplicate``: an admitted account with a smaller id has the same e-mail;
    * ``parent``: a reference names no row of ``parents``, the admitted tables.
    """
    references = [fk for fk in FOREIGN_KEYS if fk.child == table]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required_columns(table)])
    limits = [char_length(c) > limit for c, limit in MAX_LENGTHS.get(table, {}).items()]
    too_long = reduce(lambda a, b: a | b, limits, F.lit(False))
    judged = rows.select(F.col(PRIMARY_KEYS[table]).alias("row_id"), *[fk.column for fk in references],
                         *(["email"] if table in UNIQUE_EMAIL_TABLES else []),
                         F.when(missing, "null").when(too_long, "too_long").alias("reason"))
    if table in UNIQUE_EMAIL_TABLES:
        # A later account is a duplicate of the first valid one, which is always admitted.
        first = (judged.where("reason IS NULL").groupBy(ci("email").alias("_email"))
                 .agg(F.min("row_id").alias("row_id")).select("row_id", F.lit(True).alias("_first")))
        judged = judged.join(first, "row_id", "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_first").isNull(), "duplicate")))
    for fk in references:
        known = parents[fk.parent].select(F.col(fk.parent_key).alias(fk.column), F.lit(True).alias("_known"))
        judged = (judged.join(broadcast_if_small(known), fk.column, "left")
                  .withColumn("reason", F.coalesce("reason", F.when(F.col("_known").isNull(), "parent"))).drop("_known"))
    return judged.where("reason IS NOT NULL").select("row_id", "reason").distinct()


def load_with_constraints(spark: SparkSession, store: Store, out_dir: str) -> DataFrame:
    """Write the admitted rows of all seven tables as one snapshot; table_name, row_id and reason of the refused ones.

    Ids are unique but for re-delivered order lines, which are admitted once.
    The refused rows are also stored as ``refused`` in ``out_dir``.
    """
    admitted: dict[str, DataFrame] = {}
    refused = []
    for name in LOAD_ORDER:
        rows, key = store.tables()[name], PRIMARY_KEYS[name]
        out = stored(refused_rows(name, rows, admitted), f"{out_dir}/refused/table_name={name}")
        refused.append(out.select(F.lit(name).alias("table_name"), "row_id", "reason"))
        kept = rows.where(F.col(key).isNotNull()).join(
            broadcast_if_small(out.select(F.col("row_id").alias(key))), key, "left_anti").select(*rows.columns)
        write_table(kept.dropDuplicates([key]) if name == "order_line" else kept, table_path(out_dir, name))
        admitted[name] = read_table(spark, out_dir, name)
    commit_snapshot(spark, {name: [table_path(out_dir, name)] for name in LOAD_ORDER}, out_dir)
    return reduce(DataFrame.unionByName, refused)


def load_with_constraints_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Admit the extract at ``store_dir`` into a new snapshot; every refused row with its reason."""
    return load_with_constraints(spark, read_store(spark, store_dir), new_work_dir(spark, "admitted"))


# Reference SQL (DuckDB); e-mails compare by lower(strip_accents(replace(x, '’', ''''))).
LOAD_WITH_CONSTRAINTS_SQL = """
WITH d AS (SELECT department_id AS id, CASE WHEN department_id IS NULL OR department_name IS NULL THEN 'null'
                  WHEN length(department_name) > 100 THEN 'too_long' END AS r FROM department),
c AS (SELECT category_id AS id, CASE
        WHEN category_id IS NULL OR category_name IS NULL OR department_id IS NULL THEN 'null'
        WHEN length(category_name) > 100 THEN 'too_long'
        WHEN department_id NOT IN (SELECT id FROM d WHERE r IS NULL) THEN 'parent' END AS r FROM category),
p AS (SELECT product_id AS id, CASE
        WHEN product_id IS NULL OR product_name IS NULL OR price IS NULL OR stock_quantity IS NULL
          OR category_id IS NULL OR is_deleted IS NULL THEN 'null'
        WHEN length(product_name) > 150 THEN 'too_long'
        WHEN category_id NOT IN (SELECT id FROM c WHERE r IS NULL) THEN 'parent' END AS r FROM product),
s0 AS (SELECT customer_id AS id, lower(strip_accents(replace(email, '’', ''''))) AS e, CASE
        WHEN customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
          OR password_hash IS NULL THEN 'null'
        WHEN greatest(length(first_name), length(last_name)) > 100
          OR greatest(length(email), length(password_hash)) > 255 THEN 'too_long' END AS r FROM shopper),
s AS (SELECT id, coalesce(r, CASE WHEN id > min(id) FILTER (r IS NULL) OVER (PARTITION BY e) THEN 'duplicate' END) AS r
      FROM s0),
t0 AS (SELECT employee_id AS id, lower(strip_accents(replace(email, '’', ''''))) AS e, CASE
        WHEN employee_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
          OR password_hash IS NULL OR role IS NULL THEN 'null'
        WHEN greatest(length(first_name), length(last_name)) > 100 OR length(role) > 50
          OR greatest(length(email), length(password_hash)) > 255 THEN 'too_long' END AS r FROM staff),
t AS (SELECT id, coalesce(r, CASE WHEN id > min(id) FILTER (r IS NULL) OVER (PARTITION BY e) THEN 'duplicate' END) AS r
      FROM t0),
o AS (SELECT order_id AS id, CASE
        WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR total_price IS NULL
          OR is_deleted IS NULL THEN 'null'
        WHEN customer_id NOT IN (SELECT id FROM s WHERE r IS NULL) THEN 'parent' END AS r FROM purchase),
l AS (SELECT DISTINCT order_item_id AS id, CASE
        WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
          OR unit_price IS NULL THEN 'null'
        WHEN order_id NOT IN (SELECT id FROM o WHERE r IS NULL)
          OR product_id NOT IN (SELECT id FROM p WHERE r IS NULL) THEN 'parent' END AS r FROM order_line)
SELECT 'department' AS table_name, id AS row_id, r AS reason FROM d WHERE r IS NOT NULL
UNION ALL SELECT 'category', id, r FROM c WHERE r IS NOT NULL
UNION ALL SELECT 'product', id, r FROM p WHERE r IS NOT NULL
UNION ALL SELECT 'shopper', id, r FROM s WHERE r IS NOT NULL
UNION ALL SELECT 'staff', id, r FROM t WHERE r IS NOT NULL
UNION ALL SELECT 'purchase', id, r FROM o WHERE r IS NOT NULL
UNION ALL SELECT 'order_line', id, r FROM l WHERE r IS NOT NULL
"""
