"""Exact duplicates: counting quotient filters find repeated fingerprints, then the bytes decide.

A 64-bit fingerprint of the normalised text is split into a quotient (its high
bits, which name a slot) and a remainder.  Every input partition builds its own
filter: the sorted remainders of each slot with their counts.  Filters merge
without loss by merging the sorted remainders slot by slot and adding counts.
Fingerprints counted more than once send their documents to the comparison of
whole normalised texts; all others are unique and their texts never move.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.tables import ROW, numbered, read_corpus, row_number_of, without_rows
from storeline.operators.sizes import broadcast_if_small, stored
from storeline.session import new_work_dir

# Fingerprints that one slot holds on average; the number of slots follows from the rows.
SLOT_ITEMS = 1 << 17


def normalised(text: Column) -> Column:
    """The text without ASCII white space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def repeated_fingerprints(rows: DataFrame, quotient_bits: int) -> DataFrame:
    """fingerprint, copies: the values of BIGINT column ``fingerprint`` that occur more than once."""
    remainder_bits = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            values = np.concatenate((seen, batch["fingerprint"].to_numpy().view(np.uint64)))
            seen, at = np.unique(values, return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, np.ones(len(batch), np.int64)))).astype(np.int64)
        if not len(seen):
            return
        slots, starts = np.unique(seen >> remainder_bits, return_index=True)
        remainders = seen & np.uint64((1 << int(remainder_bits)) - 1)
        yield pd.DataFrame({"slot": slots.astype(np.int64),
                            "remainders": [r.tobytes() for r in np.split(remainders, starts[1:])],
                            "counts": [c.tobytes() for c in np.split(counts, starts[1:])]})

    def merge(slot: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(slot["remainders"]), np.uint64)
        counts = np.frombuffer(b"".join(slot["counts"]), np.int64)
        merged, at = np.unique(values, return_inverse=True)
        total = np.bincount(at, counts).astype(np.int64)
        whole = merged | (np.uint64(slot["slot"].iloc[0]) << remainder_bits)
        return pd.DataFrame({"fingerprint": whole.view(np.int64), "copies": total})[total > 1]

    filters = rows.select("fingerprint").mapInPandas(build, "slot long, remainders binary, counts binary")
    return filters.groupBy("slot").applyInPandas(merge, "fingerprint long, copies long")


def _judged(docs: DataFrame, slot_items: int) -> DataFrame:
    """The columns of :func:`exact_duplicates` and the number of each row."""
    work = new_work_dir(docs.sparkSession, "exact")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(row_number_of(docs), "doc_id", normalised(F.col("text")).alias("norm"),
                              F.char_length(text).alias("points"))
                  .select(ROW, "doc_id", "points", F.xxhash64("norm").alias("fingerprint"),
                          F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256")), f"{work}/rows")
    quotient_bits = max(6, math.ceil(math.log2(max(1, rows.count()) / slot_items)))
    repeated = stored(repeated_fingerprints(rows, quotient_bits), f"{work}/repeated")
    suspects = (docs.select("doc_id", normalised(F.col("text")).alias("norm"), F.char_length(text).alias("points"))
                .withColumn("fingerprint", F.xxhash64("norm"))
                .join(broadcast_if_small(repeated.select("fingerprint")), "fingerprint", "left_semi"))
    best = F.max(F.struct("points", (-F.col("doc_id")).alias("minus_id")))
    classes = stored(suspects.groupBy("norm").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
                     .where("group_size > 1")
                     .select(F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"), "best.points",
                             (-F.col("best.minus_id")).alias("keep_id"), "group_size"), f"{work}/classes")
    # The row that stays may have been delivered twice; its first copy stays then.
    stays = stored(rows.join(broadcast_if_small(classes.select("text_sha256", "points", "keep_id")),
                             ["text_sha256", "points"]).where("doc_id <=> keep_id")
                   .groupBy("text_sha256").agg(F.min(ROW).alias("_stays")), f"{work}/stays")
    joined = (rows.drop("points").join(broadcast_if_small(classes.drop("points")), "text_sha256", "left")
              .join(broadcast_if_small(stays), "text_sha256", "left"))
    alone = F.col("group_size").isNull()
    return joined.select(
        ROW, "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (alone | (F.col(ROW) == F.col("_stays"))).alias("kept"),
        "text_sha256")


def exact_duplicates(docs: DataFrame, slot_items: int = SLOT_ITEMS) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs`` (doc_id, text).

    Texts are equal when identical without ASCII white space; null counts as
    empty.  Of equal texts the row with the most code points in the original
    text stays, then the one with the smallest doc_id, rows without an id last.
    Exactly one row of a group is kept, also when it was delivered twice.
    """
    return _judged(docs, slot_items).drop(ROW)


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts.  Rows that share an id but not a text are judged apart."""
    work = new_work_dir(docs.sparkSession, "exact-stage")
    rows = numbered(docs, f"{work}/docs")
    return without_rows(rows, stored(_judged(rows, SLOT_ITEMS).where("NOT kept").select(ROW), f"{work}/dropped"))


def exact_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and the digest of its text."""
    return exact_duplicates(read_corpus(spark, sf_dir, "documents"))
