"""Creating, seeding and loading the store.

* :func:`create_tables` makes any missing table as an empty Parquet dataset
  with its declared schema; a reset builds a fresh empty store in a new
  folder rather than deleting the old one.
* :func:`seed_if_empty` loads the bootstrap departments, categories and
  products only when the department table is empty.
* :func:`bulk_load` appends a multi-table batch, parents before children,
  giving new rows ids in input (``seq``) order; children may point at a
  parent of the same batch through a ``<column>_ref`` holding that parent's seq.
* :func:`load_order_lines` and :func:`load_store_snapshot` ingest extracts:
  they check the declared schema first, drop re-delivered order-line copies
  and write a new, committed snapshot.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.ids import assign_ids, max_id
from storeline.operators.sizes import broadcast_if_small
from storeline.schema import (FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, STORE_SCHEMAS, ForeignKey,
                              required_columns)
from storeline.session import new_work_dir
from storeline.sources.store import (Store, check_schema, read_store, read_table, table_path,
                                     write_snapshot, write_table)

# Bootstrap rows loaded into an empty store: departments, then categories
# (department by load position), then products (category by load position):
# name, description, price, stock, category.
BOOTSTRAP_DEPARTMENTS = ["Garden", "Stationery", "Toys"]
BOOTSTRAP_CATEGORIES = [
    ("Hand tools", 1), ("Seeds", 1), ("Notebooks", 2), ("Pens", 2), ("Board games", 3), ("Kites", 3),
]
BOOTSTRAP_PRODUCTS = [
    ("Trowel", "Ash handle, steel blade", "12.50", 40, 1),
    ("Sunflower seeds", "Thirty seeds of a tall kind", "2.95", 200, 2),
    ("Pocket notebook", "Ninety-six dotted pages", "4.20", 150, 3),
]


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_tables(spark: SparkSession, store_dir: str, reset: bool = False) -> tuple[str, DataFrame]:
    """Make the seven tables where missing; returns (store folder, status per table).

    With ``reset`` the tables are created empty in a new folder next to the
    old store, which is left as it was; the new folder is returned.
    """
    target = f"{store_dir.rstrip('/')}-reset-{uuid.uuid4().hex}" if reset else store_dir
    statuses = []
    for name, schema in STORE_SCHEMAS.items():
        path = table_path(target, name)
        if _exists(spark, path):
            check_schema(spark.read.parquet(path).schema, schema, name)
            statuses.append((name, "exists"))
        else:
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
            statuses.append((name, "created"))
    status = spark.createDataFrame(statuses, "table_name STRING, status STRING")
    counts = reduce(lambda a, b: a.unionByName(b), [
        read_table(spark, target, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count") for name in STORE_SCHEMAS])
    return target, status.join(counts, "table_name")


def create_tables_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ensure the store at ``store_dir`` has its seven tables; status and row count of each."""
    return create_tables(spark, store_dir)[1]


@dataclass
class BulkLoad:
    store: Store
    loaded: dict[str, DataFrame]
    rejected: DataFrame


def apply_defaults(batch: DataFrame, table: str, now=None) -> DataFrame:
    """Fill the defaulted columns a batch omits (stock 0, not deleted, total 0.00, order date now);
    an explicit NULL stays NULL."""
    fills = {
        "product": {"stock_quantity": F.lit(0), "is_deleted": F.lit(False)},
        "purchase": {"total_price": F.lit(Decimal("0.00")).cast("decimal(10,2)"), "is_deleted": F.lit(False),
                     "order_date": F.lit(now).cast("timestamp_ntz") if now else F.localtimestamp()},
    }.get(table, {})
    missing = {c: v for c, v in fills.items() if c not in batch.columns}
    return batch.withColumns(missing) if missing else batch


def _resolve_parent(rows: DataFrame, fk: ForeignKey, parent: DataFrame, batch_ids: DataFrame | None) -> DataFrame:
    """``rows`` with the id of an existing parent in the reference ``fk``, or with a reason in ``_reason``.

    One join looks up both kinds of names: ids of stored parents, and seqs of
    parents in the same batch (``batch_ids``: seq, id).
    """
    ref = f"{fk.column}_ref"
    key = F.col(fk.parent_key)
    known = parent.select(F.lit(False).alias("_by_ref"), key.alias("_name"), key.alias("_parent_id"))
    if batch_ids is not None:
        known = known.unionByName(batch_ids.select(F.lit(True).alias("_by_ref"), F.col("seq").alias("_name"),
                                                   F.col("id").alias("_parent_id")))
    if ref not in rows.columns:
        rows = rows.withColumn(ref, F.lit(None).cast("bigint"))
    named = rows.withColumns({"_by_ref": F.col(ref).isNotNull(), "_name": F.coalesce(ref, fk.column)})
    missing = (F.when(F.col("_name").isNull(), f"null_{fk.column}")
               .when(F.col("_parent_id").isNull(), F.when(F.col("_by_ref"), f"unknown_{ref}")
                     .otherwise(f"unknown_{fk.column}")))
    return (named.join(broadcast_if_small(known), ["_by_ref", "_name"], "left")
            .withColumns({"_reason": F.coalesce("_reason", missing), fk.column: F.col("_parent_id")})
            .drop("_by_ref", "_name", "_parent_id", ref))


def bulk_load(store: Store, batches: dict[str, DataFrame], now=None) -> BulkLoad:
    """Append ``batches`` (table -> rows with ``seq``) to ``store``, parents first.

    A child column ``<fk>_ref`` names the seq of a parent row of the same
    batch; it is resolved to that parent's new id.  Rows without a value in a
    required column are rejected, and so are rows whose parent, named either
    way, does not exist.  Not idempotent: loading twice appends twice.
    """
    tables = store.tables()
    new_ids: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    rejected = []
    for name in LOAD_ORDER:
        if name not in batches:
            continue
        key = PRIMARY_KEYS[name]
        rows = apply_defaults(batches[name], name, now)
        parents = [fk for fk in FOREIGN_KEYS if fk.child == name]
        plain = set(required_columns(name)) - {key} - {fk.column for fk in parents}
        reasons = [F.when(F.col(c).isNull(), f"null_{c}") for c in rows.columns if c in plain]
        rows = rows.withColumn("_reason", F.coalesce(*reasons, F.lit(None).cast("string")))
        for fk in parents:
            rows = _resolve_parent(rows, fk, tables[fk.parent], new_ids.get(fk.parent))
        rejected.append(rows.where("_reason IS NOT NULL")
                        .select(F.lit(name).alias("table_name"), "seq", F.col("_reason").alias("reason")))
        rows = rows.where("_reason IS NULL").drop("_reason")
        numbered = assign_ids(rows, ["seq"], max_id(tables[name], key), key)
        new_ids[name] = numbered.select("seq", F.col(key).alias("id"))
        loaded[name] = numbered.select(*tables[name].columns)
        tables[name] = tables[name].unionByName(loaded[name])
    empty = store.department.sparkSession.createDataFrame([], "table_name STRING, seq BIGINT, reason STRING")
    return BulkLoad(Store(**tables), loaded, reduce(lambda a, b: a.unionByName(b), rejected, empty))


def bootstrap_batches(spark: SparkSession) -> dict[str, DataFrame]:
    """The bootstrap rows as a bulk-load batch; references by load position."""
    return {
        "department": spark.createDataFrame([(i, n) for i, n in enumerate(BOOTSTRAP_DEPARTMENTS, 1)],
                                            "seq BIGINT, department_name STRING"),
        "category": spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(BOOTSTRAP_CATEGORIES, 1)],
                                          "seq BIGINT, category_name STRING, department_id_ref BIGINT")
        .withColumn("department_id", F.lit(None).cast("bigint")),
        "product": spark.createDataFrame(
            [(i, n, d, Decimal(p), s, c) for i, (n, d, p, s, c) in enumerate(BOOTSTRAP_PRODUCTS, 1)],
            "seq BIGINT, product_name STRING, description STRING, price DECIMAL(10,2), stock_quantity INT, "
            "category_id_ref BIGINT").withColumn("category_id", F.lit(None).cast("bigint")),
    }


def seed_if_empty(spark: SparkSession, store: Store) -> tuple[bool, Store]:
    """(seeded, store): the bootstrap rows are loaded only when department is empty."""
    if not store.department.isEmpty():
        return False, store
    return True, bulk_load(store, bootstrap_batches(spark)).store


def seed_if_empty_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Seed the store at ``store_dir`` if its department table is empty.

    When seeding happens the three seeded tables are written as a new snapshot;
    the department table after the step is returned either way.
    """
    seeded, store = seed_if_empty(spark, read_store(spark, store_dir))
    if not seeded:
        return store.department
    out = write_snapshot(spark, {n: getattr(store, n) for n in ("department", "category", "product")},
                         new_work_dir(spark, "seed"))
    return read_table(spark, out, "department")


def load_order_lines(spark: SparkSession, source_dir: str, out_path: str) -> DataFrame:
    """Check the extract's schema, drop re-delivered copies, write the clean table.

    Also writes ``<out_path>.metrics`` (rows_read, rows_written,
    copies_dropped).  Returns the clean table as written.
    """
    lines = read_table(spark, source_dir, "order_line", verify=True)
    clean = lines.dropDuplicates(["order_item_id"])
    write_table(clean, out_path)
    written = spark.read.schema(STORE_SCHEMAS["order_line"]).parquet(out_path)
    rows_read, rows_written = lines.count(), written.count()
    metrics = spark.createDataFrame([(rows_read, rows_written, rows_read - rows_written)],
                                    "rows_read BIGINT, rows_written BIGINT, copies_dropped BIGINT")
    metrics.coalesce(1).write.mode("errorifexists").json(f"{out_path}.metrics")
    return written


def load_order_lines_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return load_order_lines(spark, store_dir, f"{new_work_dir(spark, 'order_line')}/order_line.parquet")


def load_store_snapshot(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Ingest all seven tables at once: check every schema, then write one committed snapshot.

    Order-line copies are dropped; other tables are written as extracted.
    Returns table_name, rows_read, rows_written.
    """
    store = read_store(spark, source_dir, verify=True)
    cleaned = {**store.tables(), "order_line": store.order_line.dropDuplicates(["order_item_id"])}
    write_snapshot(spark, cleaned, out_dir)
    counts = [(name, read_table(spark, source_dir, name).count(), read_table(spark, out_dir, name).count())
              for name in cleaned]
    return spark.createDataFrame(counts, "table_name STRING, rows_read BIGINT, rows_written BIGINT")


def load_store_snapshot_job(spark: SparkSession, store_dir: str) -> DataFrame:
    return load_store_snapshot(spark, store_dir, new_work_dir(spark, "snapshot"))


LOAD_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_line"
