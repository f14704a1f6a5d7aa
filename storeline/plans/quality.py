"""Data-quality jobs: the store's declared integrity rules, checked over extracts.

The store declares unique keys and e-mails, five foreign keys, required
columns and length limits, and its registration forms ask for non-empty names,
well-formed e-mails and an offered staff role.  Extracts are taken table by
table and these rules are not guaranteed, so each rule becomes a job that
reports its violations as rows instead of rejecting the load.

Uniqueness is a grouped count and foreign keys are anti-joins of the distinct
values, both in as many tasks as the rows need; only rows that name a missing
parent are then looked up.  Column checks are a single projection
per table that emits an array of findings, exploded only where non-empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.text import char_length, ci, is_blank, is_well_formed_email
from storeline.operators.sizes import broadcast_if_small, in_parts, stored
from storeline.schema import (FOREIGN_KEYS, MAX_LENGTHS, OFFERED_ROLES, PRIMARY_KEYS,
                              required_columns)
from storeline.session import new_work_dir
from storeline.sources.store import Store, read_store, read_table, write_table

CHECKED_EMAILS = ["shopper", "staff"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(store: Store) -> DataFrame:
    """table_name, column_name, value, occurrences for keys and e-mails held by several rows."""
    tables = store.tables()
    found = []
    for table, key in PRIMARY_KEYS.items():
        keys = tables[table].select(key).where(F.col(key).isNotNull())
        found.append(in_parts(keys, tables[table].count(), key)
                     .groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                             F.col(key).cast("string").alias("value"), "occurrences"))
    for table in CHECKED_EMAILS:
        found.append(tables[table].where(F.col("email").isNotNull())
                     .groupBy(ci("email").alias("_email"))
                     .agg(F.min("email").alias("value"), F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit("email").alias("column_name"),
                             "value", "occurrences"))
    return _union(found)


def check_foreign_keys(store: Store) -> DataFrame:
    """table_name, row_id, column_name, missing_id for references to absent parents.

    A soft-deleted parent still counts as a parent.  A re-delivered order line
    is reported once.
    """
    tables = store.tables()
    found = []
    for fk in FOREIGN_KEYS:
        child_key = PRIMARY_KEYS[fk.child]
        child, parent = tables[fk.child], tables[fk.parent]
        rows = max(child.count(), parent.count())
        named = in_parts(child.select(fk.column).where(F.col(fk.column).isNotNull()), rows, fk.column).distinct()
        parents = in_parts(parent.select(F.col(fk.parent_key).alias(fk.column)), rows, fk.column)
        missing = stored(named.join(parents, fk.column, "left_anti"),
                         new_work_dir(child.sparkSession, "missing_parents"))
        orphans = (child.select(F.col(child_key).alias("row_id"), fk.column)
                   .join(broadcast_if_small(missing), fk.column))
        if fk.child == "order_line":
            orphans = orphans.dropDuplicates(["row_id"])
        found.append(orphans.select(F.lit(fk.child).alias("table_name"), "row_id",
                                    F.lit(fk.column).alias("column_name"),
                                    F.col(fk.column).alias("missing_id")))
    return _union(found)


def _findings(df: DataFrame, checks: list[tuple[str, Column, str]]) -> DataFrame:
    """Explode (column_name, reason) findings of one pass over ``df``; row_id kept."""
    items = [F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(reason).alias("reason")))
             for col, cond, reason in checks]
    return (df.select("row_id", F.explode(F.array_compact(F.array(*items))).alias("f"))
            .select("row_id", "f.column_name", "f.reason"))


def check_required_columns(store: Store) -> DataFrame:
    """table_name, row_id, column_name, reason ('null' or 'too_long') per offending value."""
    tables = store.tables()
    found = []
    for table, key in PRIMARY_KEYS.items():
        df = tables[table].withColumn("row_id", F.col(key))
        checks = [(c, F.col(c).isNull(), "null") for c in required_columns(table)]
        checks += [(c, char_length(c) > limit, "too_long") for c, limit in MAX_LENGTHS.get(table, {}).items()]
        rows = _findings(df, checks)
        if table == "order_line":
            rows = rows.dropDuplicates(["row_id", "column_name", "reason"])
        found.append(rows.select(F.lit(table).alias("table_name"), "row_id", "column_name", "reason"))
    return _union(found)


def check_account_fields(store: Store) -> DataFrame:
    """table_name, row_id, reason: empty_name, bad_email and (staff) bad_role flags."""
    found = []
    for table, df in (("shopper", store.shopper), ("staff", store.staff)):
        key = PRIMARY_KEYS[table]
        reasons = [F.when(is_blank("first_name") | is_blank("last_name"), F.lit("empty_name")),
                   F.when(~is_well_formed_email("email"), F.lit("bad_email"))]
        if table == "staff":
            offered = F.coalesce(F.col("role").isin(*OFFERED_ROLES), F.lit(False))
            reasons.append(F.when(~offered, F.lit("bad_role")))
        found.append(df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                               F.explode(F.array_compact(F.array(*reasons))).alias("reason")))
    return _union(found)


def data_quality_audit(store: Store) -> DataFrame:
    """All four checks in one table: check_name, table_name, column_name, row_id, detail, count."""
    unique = check_unique(store).select(
        F.lit("unique").alias("check_name"), "table_name", "column_name",
        F.lit(None).cast("bigint").alias("row_id"), F.col("value").alias("detail"),
        F.col("occurrences").alias("count"))
    fks = check_foreign_keys(store).select(
        F.lit("foreign_key").alias("check_name"), "table_name", "column_name", "row_id",
        F.col("missing_id").cast("string").alias("detail"), F.lit(1).cast("bigint").alias("count"))
    required = check_required_columns(store).select(
        F.lit("required").alias("check_name"), "table_name", "column_name", "row_id",
        F.col("reason").alias("detail"), F.lit(1).cast("bigint").alias("count"))
    account = check_account_fields(store).select(
        F.lit("account").alias("check_name"), "table_name", F.lit(None).cast("string").alias("column_name"),
        "row_id", F.col("reason").alias("detail"), F.lit(1).cast("bigint").alias("count"))
    return _union([unique, fks, required, account])


# Query entry points over a store folder.

def check_unique_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return check_unique(read_store(spark, store_dir))


def check_foreign_keys_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return check_foreign_keys(read_store(spark, store_dir))


def check_required_columns_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return check_required_columns(read_store(spark, store_dir))


def check_account_fields_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return check_account_fields(read_store(spark, store_dir))


def data_quality_audit_job(spark: SparkSession, store_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the audit, write the findings as a Parquet table and return that table."""
    path = out_path or new_work_dir(spark, "data_quality_audit")
    write_table(data_quality_audit(read_store(spark, store_dir)), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB); ci(x) is lower(strip_accents(replace(x, '’', ''''))).
def _unique_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS column_name, CAST({key} AS VARCHAR) AS value, "
            f"count(*) AS occurrences FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")


def _email_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'email' AS column_name, min(email) AS value, "
            f"count(*) AS occurrences FROM {table} WHERE email IS NOT NULL "
            f"GROUP BY lower(strip_accents(replace(email, '’', ''''))) HAVING count(*) > 1")


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    [_unique_sql(t, k) for t, k in PRIMARY_KEYS.items()] + [_email_sql(t) for t in CHECKED_EMAILS])

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{fk.child}' AS table_name, c.{PRIMARY_KEYS[fk.child]} AS row_id, "
    f"'{fk.column}' AS column_name, c.{fk.column} AS missing_id FROM {fk.child} c "
    f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = c.{fk.column})"
    for fk in FOREIGN_KEYS)


def _required_sql(table: str, key: str) -> str:
    parts = [f"SELECT DISTINCT '{table}' AS table_name, {key} AS row_id, '{c}' AS column_name, "
             f"'null' AS reason FROM {table} WHERE {c} IS NULL" for c in required_columns(table)]
    parts += [f"SELECT DISTINCT '{table}' AS table_name, {key} AS row_id, '{c}' AS column_name, "
              f"'too_long' AS reason FROM {table} WHERE length({c}) > {limit}"
              for c, limit in MAX_LENGTHS.get(table, {}).items()]
    return "\nUNION ALL\n".join(parts)


CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(_required_sql(t, k) for t, k in PRIMARY_KEYS.items())

_EMAIL_RE = r"^[^@\s\p{Z}]+@[^@\s\p{Z}.][^@\s\p{Z}]*\.[^@\s\p{Z}]*[^@\s\p{Z}.]$"


def _account_sql(table: str, key: str) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, {key} AS row_id, 'empty_name' AS reason FROM {table} "
        f"WHERE first_name IS NULL OR trim(first_name) = '' OR last_name IS NULL OR trim(last_name) = ''",
        f"SELECT '{table}' AS table_name, {key} AS row_id, 'bad_email' AS reason FROM {table} "
        f"WHERE email IS NULL OR NOT regexp_full_match(email, '{_EMAIL_RE}')",
    ]
    if table == "staff":
        parts.append(f"SELECT 'staff' AS table_name, {key} AS row_id, 'bad_role' AS reason FROM staff "
                     f"WHERE role IS NULL OR role NOT IN ('sales', 'manager', 'admin')")
    return "\nUNION ALL\n".join(parts)


CHECK_ACCOUNT_FIELDS_SQL = "\nUNION ALL\n".join(
    _account_sql(t, PRIMARY_KEYS[t]) for t in ("shopper", "staff"))

DATA_QUALITY_AUDIT_SQL = f"""
SELECT 'unique' AS check_name, table_name, column_name, CAST(NULL AS BIGINT) AS row_id,
       value AS detail, occurrences AS count FROM ({CHECK_UNIQUE_SQL})
UNION ALL
SELECT 'foreign_key', table_name, column_name, row_id, CAST(missing_id AS VARCHAR), 1
FROM ({CHECK_FOREIGN_KEYS_SQL})
UNION ALL
SELECT 'required', table_name, column_name, row_id, reason, 1 FROM ({CHECK_REQUIRED_COLUMNS_SQL})
UNION ALL
SELECT 'account', table_name, CAST(NULL AS VARCHAR), row_id, reason, 1 FROM ({CHECK_ACCOUNT_FIELDS_SQL})
"""
