"""Links inside candidate buckets, without writing out all pairs of a bucket.

Candidate search puts items that may be alike into shared buckets.  A bucket
may be huge (thousands of near copies), so its links are found like this:

* buckets with exactly the same members are searched once;
* a bucket of more than ``block`` members is dealt into parts, and each pair of
  parts becomes a task of its own, so that no task holds an unbounded bucket;
* a task compares one item with all others at a time, and stops as soon as the
  items not yet compared belong to one group.  It returns one link per item
  instead of one per pair, which joins the same items.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_buckets(members: DataFrame) -> DataFrame:
    """Buckets of two items or more, one for each set of members: bucket, n, lo, hi (smallest and largest item).

    ``members`` holds distinct (bucket, item) rows, both BIGINT.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("item").alias("lo"),
                                          F.max("item").alias("hi"), F.bit_xor(F.xxhash64("item")).alias("mark"))
    return (sizes.where("n > 1").groupBy("n", "lo", "hi", "mark").agg(F.min("bucket").alias("bucket"))
            .select("bucket", "n", "lo", "hi"))


def bucket_tasks(members: DataFrame, buckets: DataFrame, block: int) -> DataFrame:
    """The members of ``buckets`` dealt to tasks: bucket, left, right (the parts that meet), item.

    Their work grows with the square of their few bytes, so they are spread over
    a fixed number of partitions that Spark does not merge.
    """
    parts = F.ceil(F.col("n") / block).cast("int")
    dealt = (members.join(buckets.select("bucket", parts.alias("parts")), "bucket")
             .withColumn("part", F.pmod(F.xxhash64("item", F.lit("part")), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .where("parts = 1 OR part <> other"))
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.select("bucket", F.least("part", "other").alias("left"),
                         F.greatest("part", "other").alias("right"), "item")
            .repartition(partitions, "bucket", "left", "right"))


def group_labels(n: int, near: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each of n items the position of one item of its group; ``near(i)`` marks the items linked to item i.

    Items outside the largest group are compared first: links between items of
    one group add nothing, so the search ends when only such items are left.
    """
    label = np.arange(n)
    waiting = np.ones(n, dtype=bool)
    while True:
        rest = np.flatnonzero(waiting)
        sizes = np.bincount(label[rest], minlength=n)
        if np.count_nonzero(sizes) < 2:
            return label
        i = rest[np.argmin(sizes[label[rest]])]
        waiting[i] = False
        hit = near(i)
        hit[i] = True
        joined = np.zeros(n, dtype=bool)
        joined[label[hit]] = True
        label[joined[label]] = label[i]
