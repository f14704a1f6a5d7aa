"""Row-level building blocks shared by the reports: live rows and counted lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_rows(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.where(~F.col("is_deleted"))


def deleted_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_deleted"))


def distinct_lines(order_line: DataFrame, *columns: str) -> DataFrame:
    """Order lines with re-delivered copies dropped: one row per order_item_id.

    Copies of a line are identical, so any one is kept.  This is one hash
    aggregate on order_item_id; pass only the columns a query needs so that the
    shuffle carries narrow rows.
    """
    cols = list(dict.fromkeys(["order_item_id", *columns])) if columns else order_line.columns
    return order_line.select(*cols).dropDuplicates(["order_item_id"])


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column ``row_count``: the global COUNT(*), computed as partial counts per task."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
