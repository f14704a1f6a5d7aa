"""Co-occurring item pairs within groups, with large groups split across tasks.

Counting how often two products share an order needs, per order, its product
pairs.  One giant order (say a third of all lines) would stall the job if a
single task built all its k² pairs.  Instead every group is cut into chunks of
at most about ``chunk_size`` items and the pairs are produced block by block:
block (i, j) pairs chunk i with chunk j, so a group of k items becomes about
(k / chunk_size)² / 2 independent blocks of bounded size spread over the
cluster.  Small groups are a single chunk and are not replicated at all.

The number of tasks follows the number of rows and pairs, so the memory of one
task does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.operators.sizes import in_parts


def _pairs(items: DataFrame, group: str, item: str, chunk_size: int) -> tuple[DataFrame, int]:
    """The pairs of :func:`group_pairs` and their number."""
    items = items.where(F.col(group).isNotNull() & F.col(item).isNotNull())
    sizes = (in_parts(items.select(group), items.count(), group)
             .groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
             .withColumn("_chunks", F.ceil(F.col("_size") / F.lit(chunk_size)).cast("int")))
    total = sizes.agg(F.sum(F.col("_size") * F.col("_chunks")).alias("members"), F.max("_chunks").alias("chunks"),
                      F.sum(F.col("_size").cast("double") * (F.col("_size") - 1) / 2).alias("pairs")).first()
    chunked = items.withColumn("_chunks", F.lit(1))
    if (total.chunks or 0) > 1:
        # At most one row for every chunk_size items.
        large = sizes.where(F.col("_chunks") > 1).select(group, "_chunks")
        chunked = (items.join(F.broadcast(large), group, "left")
                   .withColumn("_chunks", F.coalesce("_chunks", F.lit(1))))
    # An item of chunk c belongs to the blocks (c, d) and (d, c) of every chunk d.
    members = (chunked.withColumn("_chunk", F.pmod(F.xxhash64(item), F.col("_chunks")).cast("int"))
               .select(group, item, "_chunk", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_other"))
               .select(group, item, "_chunk", F.least("_chunk", "_other").alias("_lo"),
                       F.greatest("_chunk", "_other").alias("_hi")))
    blocks = (in_parts(members, total.members or 0, group, "_lo", "_hi").groupBy(group, "_lo", "_hi")
              .agg(F.collect_list(F.when(F.col("_chunk") == F.col("_lo"), F.col(item))).alias("_low"),
                   F.collect_list(F.when(F.col("_chunk") == F.col("_hi"), F.col(item))).alias("_high")))
    pairs = (blocks.select(group, "_lo", "_hi", "_high", F.explode("_low").alias("_a"))
             .select(group, "_lo", "_hi", "_a", F.explode("_high").alias("_b"))
             .where((F.col("_lo") < F.col("_hi")) | (F.col("_a") < F.col("_b"))))
    return (pairs.select(group, F.least("_a", "_b").alias("item_a"), F.greatest("_a", "_b").alias("item_b")),
            int(total.pairs or 0))


def group_pairs(items: DataFrame, group: str, item: str, chunk_size: int = 2000) -> DataFrame:
    """(group, item_a, item_b) for every unordered pair item_a < item_b of distinct items in a group.

    ``items`` must hold distinct (group, item) rows; it is read several times,
    so it should be a stored table.
    """
    return _pairs(items, group, item, chunk_size)[0]


def pair_counts(items: DataFrame, group: str, item: str, chunk_size: int = 2000) -> DataFrame:
    """item_a, item_b, groups: in how many groups each pair of :func:`group_pairs` occurs."""
    pairs, n = _pairs(items, group, item, chunk_size)
    return (in_parts(pairs.select("item_a", "item_b"), n, "item_a", "item_b")
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups")))
