"""Near-duplicate documents by SimHash: pigeonhole blocks, then the Hamming distance.

A document's fingerprint is the majority vote of the hashes of its word
shingles.  The 64 bits are split into ``blocks`` blocks.  Two fingerprints that
differ in at most ``max_distance`` bits agree in at least ``blocks -
max_distance`` whole blocks, so each choice of that many blocks is a bucket key
and every close pair meets in a bucket.  More blocks make longer keys and fewer
chance meetings at the cost of more keys: 6 blocks give 15 keys of about 21
bits; from 2**27 fingerprints on, 8 blocks give 70 keys of 32 bits.

Copies share a fingerprint and are folded together before the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.buckets import bucket_tasks, distinct_buckets, group_labels
from storeline.llm.tables import ROW, numbered, read_corpus, row_number_of, without_rows
from storeline.operators.components import connected_components
from storeline.operators.sizes import broadcast_if_small, stored
from storeline.session import new_work_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCKS, MORE_BLOCKS, MANY_FINGERPRINTS = 6, 8, 1 << 27

# Distinct fingerprints of one bucket that a task compares at once.
BLOCK_ITEMS = 4096
_VOTES = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The 64-bit fingerprint of a whole text; 0 when it has no word.

    Words are split at ASCII white space with A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = list(zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()))
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), _VOTES):
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans[at:at + _VOTES]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(spans), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> Column:
    """:func:`text_fingerprint` of a column, as a signed BIGINT of the same bits."""
    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = [text_fingerprint(t.as_py(), shingle_words, seed) for t in texts]
            yield pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
    return of(text)


def _block_masks(blocks: int, max_distance: int) -> list[int]:
    """For each choice of blocks that a close pair may agree in, the mask of its bits, as a signed number."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(parts, blocks - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS,
                      block_items: int = BLOCK_ITEMS) -> DataFrame:
    """src, dst: links that connect the same fingerprints as all pairs within ``max_distance`` bits.

    ``prints`` is a stored table of distinct, non-null ``fingerprint`` values.
    """
    if blocks <= max_distance:
        raise ValueError("blocks must exceed max_distance")
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
            for i, m in enumerate(_block_masks(blocks, max_distance))]
    members = prints.select(F.explode(F.array(*keys)).alias("bucket"), F.col("fingerprint").alias("item"))
    buckets = stored(distinct_buckets(members), new_work_dir(prints.sparkSession, "simhash-buckets"))
    pairs = (buckets.where("n = 2").where(F.bit_count(F.col("lo").bitwiseXOR(F.col("hi"))) <= max_distance)
             .select(F.col("lo").alias("src"), F.col("hi").alias("dst")))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        items = group["item"].to_numpy()
        bits = items.view(np.uint64)
        label = group_labels(len(bits), lambda i: np.bitwise_count(bits ^ bits[i]) <= max_distance)
        return pd.DataFrame({"src": items, "dst": items[label]})[items != items[label]]

    crowds = bucket_tasks(members, broadcast_if_small(buckets.where("n > 2")), block_items)
    return pairs.unionByName(crowds.groupBy("bucket", "left", "right").applyInPandas(links, "src long, dst long"))


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int, blocks: int | None) -> DataFrame:
    """The columns of :func:`near_duplicates`, the number of each row, and ``component``: null without a near fingerprint,
    else one of its fingerprints."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "simhash")
    rows = stored(docs.select(row_number_of(docs), "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                  f"{work}/rows")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{work}/prints")
    if blocks is None:
        blocks = BLOCKS if prints.count() < MANY_FINGERPRINTS else MORE_BLOCKS
    links = stored(fingerprint_links(prints, max_distance, blocks), f"{work}/links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = stored(connected_components(linked, links).withColumnRenamed("node", "fingerprint"), f"{work}/groups")
    # Only fingerprints with links are grouped, with partial minima; all others are components of their own.
    smallest = stored(prints.join(broadcast_if_small(groups), "fingerprint").groupBy("component")
                      .agg(F.min("first_id").alias("smallest")), f"{work}/smallest")
    named = groups.join(broadcast_if_small(smallest), "component")
    classes = stored(prints.join(broadcast_if_small(named, groups.count()), "fingerprint", "left")
                     .select("fingerprint", "component", F.when(F.col("component").isNull(), F.col("first_id"))
                             .otherwise(F.col("smallest")).alias("component_id")), f"{work}/classes")
    return rows.join(broadcast_if_small(classes), "fingerprint").select(
        ROW, "doc_id", "fingerprint", "component_id", "component")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    blocks: int | None = None) -> DataFrame:
    """doc_id, fingerprint (BIGINT bits) and component_id for every row of ``docs`` (doc_id, text).

    Fingerprints link at ``max_distance`` differing bits or fewer; component_id
    is the smallest doc_id that links reach, the row's own included.  Null and
    empty texts have fingerprint 0 and link like any other.  A null doc_id is
    kept and never names a component unless all its members lack an id; repeated
    rows come back as often as they came.  ``blocks`` changes the work but not
    the result and follows from the number of fingerprints by default.
    """
    return _grouped(docs, shingle_words, max_distance, blocks).drop(ROW, "component")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                           blocks: int | None = None) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Rows that share an id but are not near each other are judged apart, and of a
    row delivered twice one stays.
    """
    work = new_work_dir(docs.sparkSession, "simhash-stage")
    rows = numbered(docs, f"{work}/docs")
    found = stored(_grouped(rows, shingle_words, max_distance, blocks)
                   .select(ROW, "doc_id", F.coalesce("component", "fingerprint").alias("group")), f"{work}/found")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW))
    crowds = stored(found.groupBy("group").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select("group", F.col(f"first.{ROW}").alias("stays")), f"{work}/crowds")
    dropped = found.join(broadcast_if_small(crowds), "group").where(F.col(ROW) != F.col("stays")).select(ROW)
    return without_rows(rows, stored(dropped, f"{work}/dropped"))


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hex digits."""
    found = near_duplicates(read_corpus(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
