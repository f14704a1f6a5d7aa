"""Reading corpus tables and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.sizes import broadcast_if_small, stored


def read_corpus(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows chosen by a hash of ``key``, or all rows when there are fewer.

    The choice depends on the key alone, so it is the same whenever it is recomputed.
    """
    n = rows.count()
    if n <= bound:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 40)) < int((1 << 40) * bound / n))


# Numbers the rows of a stored table, so that a decision about one holds for no other of the same id.
ROW = "_row"


def numbered(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` stored at ``path`` with a number for each row in column ROW."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), path)


def row_number_of(docs: DataFrame) -> Column:
    """The stored number of a row, or a new one, which holds only once it is stored."""
    return (F.col(ROW) if ROW in docs.columns else F.monotonically_increasing_id()).alias(ROW)


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered table ``docs`` without the rows in the stored table ``dropped``, and without their numbers."""
    return docs.join(broadcast_if_small(dropped.select(ROW)), ROW, "left_anti").drop(ROW)
