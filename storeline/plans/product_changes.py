"""Catalog maintenance from the back office's raw product edit batch.

A batch row is an ``add``, ``update`` or ``delete`` (any case, stray spaces)
with its fields as typed.  Adds and updates are validated field by field and
converted to the declared types; a rejected change is quarantined with its
seq and a reason and alters nothing.  Nothing is changed in place: every job
returns the new table, and the write helpers put it in a new folder.

Scale notes: validation is one projection; the category check is a join to
the category dimension; "latest update per product" is a grouped ``max_by``
that aggregates partially on the map side, so a product edited millions of
times does not make a hot partition; applying changes is a key-to-key left
join of the catalog with at most one change row per product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.text import char_length, normalized_action, parse_bigint, parse_decimal, parse_int
from storeline.operators.ids import assign_ids, max_id
from storeline.session import new_work_dir
from storeline.sources.store import read_table, write_table

PRODUCT_COLUMNS = ["product_id", "product_name", "description", "price", "stock_quantity",
                   "category_id", "is_deleted"]
EDITED_FIELDS = ["product_name", "description", "price", "stock_quantity", "category_id"]
QUARANTINE_COLUMNS = ["seq", "action", "product_id", "reason"]


@dataclass
class ChangeResult:
    """The table after the changes, the accepted rows of interest and the quarantine."""

    table: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    out = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def parse_changes(changes: DataFrame, category: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Normalise the action and convert the typed-in fields; add ``reason`` for invalid ones.

    Output columns: seq, action, product_id, the five converted fields, those in ``keep``, reason.
    ``reason`` is NULL for a valid change; deletes need no fields.
    """
    categories = category.select(F.col("category_id").alias("_known_category")).distinct()
    parsed = (changes.select(
        "seq", normalized_action("action").alias("action"), "product_id",
        "product_name", "description",
        parse_decimal("price").alias("price"),
        parse_int("stock_quantity").alias("stock_quantity"),
        parse_bigint("category_id").alias("category_id"), *(keep or []))
        .join(categories, F.col("category_id") == F.col("_known_category"), "left"))
    needs_fields = F.col("action").isin("add", "update")
    reason = _first_failure([
        (~F.col("action").isin("add", "update", "delete") | F.col("action").isNull(), "unknown_action"),
        (needs_fields & F.col("product_name").isNull(), "missing_name"),
        (needs_fields & (char_length("product_name") > 150), "name_too_long"),
        (needs_fields & F.col("price").isNull(), "invalid_price"),
        (needs_fields & F.col("stock_quantity").isNull(), "invalid_stock_quantity"),
        (needs_fields & F.col("category_id").isNull(), "invalid_category_id"),
        (needs_fields & F.col("_known_category").isNull(), "unknown_category"),
    ])
    return parsed.withColumn("reason", reason).drop("_known_category")


def _quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _accepted(parsed: DataFrame, action: str) -> DataFrame:
    return parsed.where((F.col("action") == action) & F.col("reason").isNull())


def new_products(parsed: DataFrame, product: DataFrame, base_id: int | None = None) -> DataFrame:
    """Accepted adds with product_id = max existing id (or ``base_id``) + 1, + 2, ... in seq order."""
    adds = _accepted(parsed, "add").select("seq", *EDITED_FIELDS)
    base = max_id(product, "product_id") if base_id is None else base_id
    numbered = assign_ids(adds, ["seq"], base, "product_id")
    return numbered.select("product_id", "seq", *EDITED_FIELDS, F.lit(False).alias("is_deleted"))


def add_products(product: DataFrame, changes: DataFrame, category: DataFrame) -> ChangeResult:
    """Append the accepted adds of the batch to the catalog."""
    parsed = parse_changes(changes, category).where(F.col("action") == "add")
    added = new_products(parsed, product)
    table = product.select(*PRODUCT_COLUMNS).unionByName(added.select(*PRODUCT_COLUMNS))
    return ChangeResult(table, added, _quarantine(parsed))


def latest_updates(parsed: DataFrame) -> DataFrame:
    """product_id -> the five fields of its accepted update with the highest seq."""
    updates = _accepted(parsed, "update").where(F.col("product_id").isNotNull())
    return (updates.groupBy("product_id")
            .agg(F.max_by(F.struct("seq", *EDITED_FIELDS), "seq").alias("u"))
            .select("product_id", "u.seq", *[f"u.{c}" for c in EDITED_FIELDS]))


def _apply(table: DataFrame, updates: DataFrame | None = None,
           deleted_ids: DataFrame | None = None) -> DataFrame:
    """Overwrite the five fields from ``updates`` and set is_deleted for ``deleted_ids``.

    Both inputs hold at most one row per product_id, so these are key-to-key
    left joins that never multiply catalog rows.
    """
    out = table
    if updates is not None:
        u = updates.select("product_id", *[F.col(c).alias(f"_new_{c}") for c in EDITED_FIELDS],
                           F.lit(True).alias("_updated"))
        out = out.join(u, "product_id", "left").select(
            "product_id",
            *[F.when(F.col("_updated"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in EDITED_FIELDS],
            "is_deleted")
    if deleted_ids is not None:
        d = deleted_ids.select("product_id", F.lit(True).alias("_deleted"))
        out = out.join(d, "product_id", "left").withColumn(
            "is_deleted", F.col("is_deleted") | F.coalesce("_deleted", F.lit(False)))
    return out.select(*PRODUCT_COLUMNS)


def update_products(product: DataFrame, changes: DataFrame, category: DataFrame) -> ChangeResult:
    """Overwrite the five edited fields of existing products from the batch's updates.

    The latest accepted update per product wins, a NULL description included;
    soft-deleted products are updated and stay deleted; unknown ids change nothing.
    """
    parsed = parse_changes(changes, category).where(F.col("action") == "update")
    latest = latest_updates(parsed)
    table = _apply(product.select(*PRODUCT_COLUMNS), updates=latest)
    return ChangeResult(table, latest, _quarantine(parsed))


def soft_delete_products(product: DataFrame, changes: DataFrame) -> ChangeResult:
    """Set is_deleted for every product named by a delete; idempotent, rows kept."""
    deletes = (changes.where(normalized_action("action") == "delete")
               .where(F.col("product_id").isNotNull())
               .select("product_id").distinct())
    table = _apply(product.select(*PRODUCT_COLUMNS), deleted_ids=deletes)
    # Deletes carry no fields to validate, so nothing is quarantined.
    none = changes.where(F.lit(False)).select(
        "seq", normalized_action("action").alias("action"), "product_id",
        F.lit(None).cast("string").alias("reason"))
    return ChangeResult(table, deletes, none)


def apply_product_changes(product: DataFrame, changes: DataFrame, category: DataFrame,
                          base_id: int | None = None) -> ChangeResult:
    """Apply adds, updates and soft deletes as if one at a time in seq order.

    An update or delete takes effect only if its product exists at that point:
    products already in the catalog always do, a product added by the batch
    from its add's seq on.  Because the edited fields of a product are simply
    overwritten and deletion is sticky, the sequential result equals: latest
    effective update per product, deleted if any effective delete names it.

    ``product`` may hold just the products the batch names, with ``base_id``
    the largest id of the whole catalog; the result then holds those products
    and the added ones.
    """
    parsed = parse_changes(changes, category)
    added = new_products(parsed, product, base_id)
    since = added.select("product_id", F.col("seq").alias("_since"))

    def in_effect(latest: DataFrame) -> DataFrame:
        """Without changes to products that a later add creates; unknown ids match nothing in the catalog."""
        return (latest.join(since, "product_id", "left")
                .where(F.col("_since").isNull() | (F.col("seq") > F.col("_since"))).drop("_since"))

    # Reduced to one row per product before any join, so an often edited product is no hot key.
    updates = in_effect(latest_updates(parsed))
    deletes = in_effect(_accepted(parsed, "delete").where(F.col("product_id").isNotNull())
                        .groupBy("product_id").agg(F.max("seq").alias("seq")))
    catalog = (product.select(*PRODUCT_COLUMNS)
               .unionByName(added.select(*PRODUCT_COLUMNS)))
    return ChangeResult(_apply(catalog, updates, deletes), added, _quarantine(parsed))


def write_change_result(result: ChangeResult, out_dir: str) -> str:
    """Write the new table and the quarantine under a new folder ``out_dir``."""
    write_table(result.table, f"{out_dir}/product.parquet")
    write_table(result.rejected, f"{out_dir}/quarantine.parquet")
    return out_dir


# Query entry points over a store folder: read, change, write to a new folder, return.

def _inputs(spark: SparkSession, store_dir: str):
    return (read_table(spark, store_dir, "product"), read_table(spark, store_dir, "product_change"),
            read_table(spark, store_dir, "category"))


def add_products_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Accepted adds with their new ids; catalog and quarantine written to a new folder."""
    result = add_products(*_inputs(spark, store_dir))
    out = write_change_result(result, new_work_dir(spark, "add_products"))
    write_table(result.accepted, f"{out}/added.parquet")
    return spark.read.parquet(f"{out}/added.parquet")


def update_products_job(spark: SparkSession, store_dir: str) -> DataFrame:
    result = update_products(*_inputs(spark, store_dir))
    out = write_change_result(result, new_work_dir(spark, "update_products"))
    return spark.read.parquet(f"{out}/product.parquet")


def soft_delete_products_job(spark: SparkSession, store_dir: str) -> DataFrame:
    product, changes, _ = _inputs(spark, store_dir)
    out = write_change_result(soft_delete_products(product, changes), new_work_dir(spark, "soft_delete_products"))
    return spark.read.parquet(f"{out}/product.parquet")


def apply_product_changes_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The whole catalog after the batch, written to a new folder (never over the input)."""
    out = write_change_result(apply_product_changes(*_inputs(spark, store_dir)),
                              new_work_dir(spark, "apply_product_changes"))
    return spark.read.parquet(f"{out}/product.parquet")


# Reference SQL (DuckDB) for the product change jobs.
_PARSED_CHANGES = r"""
parsed AS (
  SELECT seq, lower(trim(action)) AS action, product_id, product_name, description,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(price) AS DECIMAL(10,2)) END AS price,
         CASE WHEN regexp_full_match(trim(stock_quantity), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(stock_quantity) AS INTEGER) END AS stock_quantity,
         CASE WHEN regexp_full_match(trim(category_id), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(category_id) AS BIGINT) END AS category_id
  FROM product_change),
valid AS (
  SELECT p.* FROM parsed p
  WHERE p.action IN ('add', 'update') AND p.product_name IS NOT NULL AND length(p.product_name) <= 150
    AND p.price IS NOT NULL AND p.stock_quantity IS NOT NULL
    AND p.category_id IN (SELECT category_id FROM category)),
adds AS (
  SELECT (SELECT coalesce(max(product_id), 0) FROM product) + row_number() OVER (ORDER BY seq) AS product_id,
         seq, product_name, description, price, stock_quantity, category_id, false AS is_deleted
  FROM valid WHERE action = 'add')
"""

ADD_PRODUCTS_SQL = "WITH " + _PARSED_CHANGES + "SELECT * FROM adds"

UPDATE_PRODUCTS_SQL = "WITH " + _PARSED_CHANGES + """,
latest AS (SELECT * FROM valid WHERE action = 'update'
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1)
SELECT p.product_id,
       CASE WHEN u.seq IS NULL THEN p.product_name ELSE u.product_name END AS product_name,
       CASE WHEN u.seq IS NULL THEN p.description ELSE u.description END AS description,
       CASE WHEN u.seq IS NULL THEN p.price ELSE u.price END AS price,
       CASE WHEN u.seq IS NULL THEN p.stock_quantity ELSE u.stock_quantity END AS stock_quantity,
       CASE WHEN u.seq IS NULL THEN p.category_id ELSE u.category_id END AS category_id,
       p.is_deleted
FROM product p LEFT JOIN latest u ON u.product_id = p.product_id
"""

SOFT_DELETE_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.description, p.price, p.stock_quantity, p.category_id,
       p.is_deleted OR p.product_id IN (SELECT product_id FROM product_change
                                        WHERE lower(trim(action)) = 'delete' AND product_id IS NOT NULL)
         AS is_deleted
FROM product p
"""

APPLY_PRODUCT_CHANGES_SQL = "WITH " + _PARSED_CHANGES + """,
existing AS (SELECT product_id, CAST(NULL AS BIGINT) AS since FROM product
             UNION ALL SELECT product_id, seq FROM adds),
catalog AS (SELECT product_id, product_name, description, price, stock_quantity, category_id, is_deleted
            FROM product UNION ALL
            SELECT product_id, product_name, description, price, stock_quantity, category_id, is_deleted FROM adds),
effective AS (
  SELECT c.* FROM (SELECT seq, action, product_id, product_name, description, price, stock_quantity, category_id
                   FROM valid WHERE action = 'update'
                   UNION ALL SELECT seq, action, product_id, NULL, NULL, NULL, NULL, NULL
                   FROM parsed WHERE action = 'delete') c
  JOIN existing e ON e.product_id = c.product_id
  WHERE e.since IS NULL OR c.seq > e.since),
latest AS (SELECT * FROM effective WHERE action = 'update'
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1)
SELECT p.product_id,
       CASE WHEN u.seq IS NULL THEN p.product_name ELSE u.product_name END AS product_name,
       CASE WHEN u.seq IS NULL THEN p.description ELSE u.description END AS description,
       CASE WHEN u.seq IS NULL THEN p.price ELSE u.price END AS price,
       CASE WHEN u.seq IS NULL THEN p.stock_quantity ELSE u.stock_quantity END AS stock_quantity,
       CASE WHEN u.seq IS NULL THEN p.category_id ELSE u.category_id END AS category_id,
       p.is_deleted OR p.product_id IN (SELECT product_id FROM effective WHERE action = 'delete') AS is_deleted
FROM catalog p LEFT JOIN latest u ON u.product_id = p.product_id
"""
