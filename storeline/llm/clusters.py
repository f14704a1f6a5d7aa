"""Exact k-means that looks again only at vectors whose bounds have expired.

A vector stays with its centroid while it is nearer to it than to any other.
The gap between those two distances is a vector's slack: when centroids move,
it shrinks by at most the way of its own centroid plus the longest way of any
other.  That loss is the same for a whole cluster, so a cluster adds it to one
running drift and leaves its vectors alone.  Each vector is filed under its gap
plus the drift at that time, and its bound expires when the drift reaches that
key.

A cluster's heap is a stored table in order of the keys: taking the smallest
ones off it is a filter on the key, which skips all row groups above it, and
vectors that were measured again go to a table of their own.  So a round reads
and writes only the expired vectors, adjusts the centroids' sums by those that
moved, and each stored table is complete before the next round starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.tables import read_corpus
from storeline.operators.sizes import stored
from storeline.session import new_work_dir

DIMENSIONS, CLUSTERS, ROUNDS, SCALE, SEED = 64, 16, 3, 64, 1

# Gaps are rounded numbers; a vector within this distance of expiring is measured again.
_ROUNDING = 1e-6
_FILED = "vec_id long, vector array<long>, cluster int, was int, key double"


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and vector: the usable rows of ``embeddings`` (vec_id, embedding) in whole numbers, floor(scale * x).

    Rows of another length or with null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where((F.size("embedding") == dimensions) & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def measured(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """``rows`` (vec_id, vector, was) with their nearest centroid and the key to file them under."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            squares = (vectors ** 2).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids ** 2).sum(1)
            nearest = squares.argmin(1)
            far = np.sqrt(squares.astype(float))
            own = far[np.arange(len(far)), nearest].copy()
            far[np.arange(len(far)), nearest] = np.inf
            yield pa.record_batch({"vec_id": batch.column(0), "vector": batch.column(1),
                                   "cluster": pa.array(nearest.astype(np.int32)), "was": batch.column(2),
                                   "key": pa.array(far.min(1) - own + drift[nearest])})
    return (rows.select(F.col("vec_id").cast("long"), "vector", F.col("was").cast("int")).mapInArrow(measure, _FILED)
            .sortWithinPartitions("cluster", "key"))


def _key_in(low: np.ndarray | None, high: np.ndarray | None) -> str:
    """The condition that a row's key lies above its cluster's entry of ``low`` and not above that of ``high``."""
    def of(cluster: int) -> str:
        above = "" if low is None else f" AND key > {float(low[cluster])!r}D"
        return f"cluster = {cluster}{above}" + ("" if high is None else f" AND key <= {float(high[cluster])!r}D")
    return " OR ".join(map(of, range(len(high if low is None else low))))


def _moves(filed: DataFrame, clusters: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """What the vectors of ``filed`` that changed their cluster add to the clusters' sizes and sums."""
    entered = F.struct(F.col("cluster").alias("cluster"), F.lit(1).cast("long").alias("sign"))
    left = F.struct(F.col("was").alias("cluster"), F.lit(-1).cast("long").alias("sign"))
    changes = (filed.where("NOT (cluster <=> was)").select("vector", F.explode(F.array(entered, left)).alias("move"))
               .where("move.cluster IS NOT NULL").select("move.*", F.posexplode("vector").alias("at", "x"))
               .groupBy("cluster", "at").agg(F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("x")).alias("total")))
    sizes, sums = np.zeros(clusters, dtype=np.int64), np.zeros((clusters, dimensions), dtype=np.int64)
    for row in changes.collect():
        sizes[row.cluster], sums[row.cluster, row.at] = row.n, row.total
    return sizes, sums


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, vector and cluster of every row of ``vectors``; the centroids) after ``rounds`` of k-means.

    ``vectors`` (vec_id, vector of whole numbers, all of one length, up to 2**27
    in size) start from the rows with the smallest SHA-256 of "seed:vec_id"; a
    missing id counts as empty text there, and fewer rows than ``clusters`` make
    fewer clusters.  A vector joins the nearest centroid, of equally near ones
    the first.  A centroid moves to the floored mean of its vectors and stays
    where it is without any.  Repeated rows count as often as they come; no rows
    give an empty table and no centroids.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "clusters")
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = vectors.select(mark.alias("mark"), "vector").orderBy("mark", "vector").limit(clusters).collect()
    if not first:
        return vectors.withColumn("cluster", F.lit(0)), np.zeros((0, 0), dtype=np.int64)
    centroids = np.array([r.vector for r in first], dtype=np.int64)
    drift = np.zeros(len(centroids))
    heaps = [stored(measured(vectors.withColumn("was", F.lit(None)), centroids, drift), f"{work}/0")]
    sizes, sums = _moves(heaps[0], *centroids.shape)
    filed_at: list[np.ndarray | None] = [None]  # keys up to here have left the heap; None: all are there
    for number in range(1, rounds + 1):
        moved = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids)
        way = np.sqrt(((moved - centroids) ** 2).sum(1).astype(float))
        others = np.array([np.delete(way, c).max(initial=0.0) for c in range(len(way))])
        centroids, drift = moved, drift + way + others
        expired = drift + _ROUNDING
        popped = reduce(DataFrame.unionByName, [heap.where(_key_in(low, expired)) for heap, low in zip(heaps, filed_at)])
        heaps.append(stored(measured(popped.select("vec_id", "vector", F.col("cluster").alias("was")), centroids, drift),
                            f"{work}/{number}"))
        filed_at = [expired] * number + [None]
        size_change, sum_change = _moves(heaps[-1], *centroids.shape)
        sizes, sums = sizes + size_change, sums + sum_change
    left = [heap if low is None else heap.where(_key_in(low, None)) for heap, low in zip(heaps, filed_at)]
    return reduce(DataFrame.unionByName, left).select("vec_id", "vector", "cluster"), centroids


def cluster_distances(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance (squared) of clustered vectors, with the distances summed per cluster and over all."""
    spark = found.sparkSession
    digests = [(c, row.tolist(), hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest())
               for c, row in enumerate(centroids)]
    table = F.broadcast(spark.createDataFrame(digests, "cluster int, centroid array<long>, centroid_sha256 string"))
    apart = F.aggregate(F.zip_with("vector", "centroid", lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"),
                        lambda total, x: total + x)
    rows = stored(found.join(table, "cluster").select("vec_id", "cluster", apart.alias("distance"), "centroid_sha256"),
                  new_work_dir(spark, "distances"))
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(r.cluster_inertia for r in sums)
    inertia = spark.createDataFrame([(*r, total) for r in sums], "cluster int, cluster_inertia long, inertia long")
    return rows.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                             "centroid_sha256")


def clusters_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance and the digest of its centroid."""
    return cluster_distances(*cluster_vectors(whole_vectors(read_corpus(spark, sf_dir, "embeddings"))))
