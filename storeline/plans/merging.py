"""Merging customer accounts that were opened under the same e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.text import ci
from storeline.operators.sizes import broadcast_if_small, stored
from storeline.session import new_work_dir
from storeline.sources.store import read_table, write_snapshot

_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+\z"


def duplicate_accounts(shopper: DataFrame) -> DataFrame:
    """customer_id -> kept_id, the oldest account with the same e-mail, for accounts to merge away.

    E-mails compare without outer white space, case and accents; blank ones match nothing.
    """
    trimmed = F.regexp_replace("email", _OUTER_SPACE, "")
    emails = shopper.select("customer_id", trimmed.alias("email")).where("email <> ''")
    emails = emails.select("customer_id", ci("email").alias("_email"))
    oldest = (emails.groupBy("_email").agg(F.min("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    return emails.join(oldest, "_email").where("customer_id <> kept_id").select("customer_id", "kept_id")


def merge_accounts(shopper: DataFrame, purchase: DataFrame, merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shopper, purchase) without the accounts in ``merged``, whose orders go to the kept ones."""
    moved = purchase.join(broadcast_if_small(merged), "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_id", "customer_id"))
    return shopper.join(merged, "customer_id", "left_anti").select(*shopper.columns), moved.select(*purchase.columns)


def merge_duplicate_accounts_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Write both tables with duplicates merged; one row per account merged away, with its orders moved."""
    out = new_work_dir(spark, "merge_duplicate_accounts")
    shopper, purchase = (read_table(spark, store_dir, t) for t in ("shopper", "purchase"))
    merged = stored(duplicate_accounts(shopper), f"{out}/merged.parquet")
    new_shopper, new_purchase = merge_accounts(shopper, purchase, merged)
    write_snapshot(spark, {"shopper": new_shopper, "purchase": new_purchase}, out)
    orders = purchase.groupBy("customer_id").agg(F.count(F.lit(1)).alias("moved_orders"))
    return (merged.join(orders, "customer_id", "left")
            .select("customer_id", "kept_id", F.coalesce("moved_orders", F.lit(0)).alias("moved_orders")))


# Reference SQL (DuckDB).
MERGE_DUPLICATE_ACCOUNTS_SQL = r"""
WITH k AS (SELECT customer_id, lower(strip_accents(replace(regexp_replace(email, '^\s+|\s+$', '', 'g'), '’', ''''))) AS e
           FROM shopper),
m AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY e) AS kept_id FROM k WHERE e <> '')
SELECT customer_id, kept_id, (SELECT count(*) FROM purchase p WHERE p.customer_id = m.customer_id) AS moved_orders
FROM m WHERE customer_id <> kept_id
"""
