"""Ranked search of all documents for a set of queries that share terms.

Queries of one benchmark or one topic repeat each other's words.  Terms that
several queries hold side by side, in one order common to all, are joined to
shared sets, and shared sets to larger ones, until none occurs twice: a graph
whose nodes are sums of two earlier nodes.  A batch of documents then gets one
accumulator per node, computed once, and a query adds up the few nodes that it
is made of.  All sums are integers, so sharing changes no score.

Documents are read once per block of queries, to count their terms, and never
shuffled: each task returns its best documents for every query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.tables import read_corpus
from storeline.operators.sizes import stored
from storeline.session import new_work_dir

TOP = 10
# Characters of the queries that are searched for together, and cells of a batch's table of accumulators.
BLOCK_CHARS, CELLS = 1 << 22, 1 << 22

# Everything but ASCII letters, digits and bytes beyond ASCII separates terms; A-Z become a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class SharedSums:
    """Queries as sums over a graph: nodes 0, 1, ... are single terms, later ones the sum of two earlier nodes."""

    vocabulary: dict[bytes, int]
    levels: list[np.ndarray]  # pairs of nodes; a level adds up nodes of earlier levels only
    queries: list[list[int]]  # the nodes that each query adds up

    @property
    def size(self) -> int:
        return len(self.vocabulary) + sum(map(len, self.levels))


def share_terms(queries: list[list[bytes]]) -> SharedSums:
    """Find the term sets that queries share.  A term that a query repeats is added as often as it occurs."""
    held = Counter(t for query in queries for t in set(query))
    order = sorted(held, key=lambda t: (-held[t], t))
    vocabulary = {t: i for i, t in enumerate(order)}
    lists = [sorted(vocabulary[t] for t in query) for query in queries]
    levels, size = [], len(vocabulary)
    while True:
        seen = Counter(pair for nodes in lists for pair in set(zip(nodes, nodes[1:])))
        shared = {pair for pair, n in seen.items() if n > 1}
        used, made = {}, []
        for q, nodes in enumerate(lists):
            joined, i = [], 0
            while i < len(nodes):
                pair = tuple(nodes[i:i + 2])
                better = i + 2 < len(nodes) and seen[nodes[i + 1], nodes[i + 2]] > seen[pair]
                if pair in shared and not better:
                    if pair not in used:
                        used[pair] = size + len(made)
                        made.append(pair)
                    joined.append(used[pair])
                    i += 2
                else:
                    joined.append(nodes[i])
                    i += 1
            lists[q] = joined
        if not made:
            return SharedSums(vocabulary, levels, lists)
        levels.append(np.array(made))
        size += len(made)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms with repeats), terms and times (how often each term of ``vocabulary`` occurs) of every row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found, times, ends = [], [], [], [0]
            for text in batch.column(1):
                words = terms(text.as_py())
                counts = Counter(words)
                hits = [t for t in counts if t in vocabulary]
                n.append(len(words))
                found += map(vocabulary.__getitem__, hits)
                times += map(counts.__getitem__, hits)
                ends.append(len(found))
            at = pa.array(ends, pa.int32())
            yield pa.record_batch({"doc_id": batch.column(0), "n": pa.array(n, pa.int64()),
                                   "terms": pa.ListArray.from_arrays(at, pa.array(found, pa.int32())),
                                   "times": pa.ListArray.from_arrays(at, pa.array(times, pa.int32()))})
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>")


def best_documents(counted: DataFrame, shared: SharedSums, top: int = TOP) -> DataFrame:
    """query (position), doc_id and score: the ``top`` best documents of every task for each query.

    ``counted`` is what :func:`count_terms` gives, as a stored table.
    """
    totals = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_docs, n_terms = int(totals[0]), int(totals[1] or 0)
    weight = np.zeros(len(shared.vocabulary), dtype=np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    nodes = np.array([node for query in shared.queries for node in query], dtype=np.int64)
    starts = np.cumsum([0, *map(len, shared.queries)])[:-1]
    width = max(1, CELLS // max(1, shared.size + len(nodes)))

    def scores(n: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
        """One row per query, one column per document."""
        length = 25 + 75 * n * n_docs // n_terms
        sums = np.zeros((shared.size, len(n)), dtype=np.int64)
        sums[term, doc] = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        at = len(shared.vocabulary)
        for pairs in shared.levels:
            sums[at:at + len(pairs)] = sums[pairs[:, 0]] + sums[pairs[:, 1]]
            at += len(pairs)
        return np.add.reduceat(sums[nodes], starts, axis=0)

    def best(score: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -score), axis=-1)[:, :top]
        return np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_score = np.zeros((len(shared.queries), 0), dtype=np.int64)
        top_ids = top_score
        for batch in batches:
            for at in range(0, len(batch), width):
                part = batch.slice(at, width)
                ids = part.column(0).fill_null(int(_NO_ID)).to_numpy(zero_copy_only=False)
                sizes = part.column(2).value_lengths().to_numpy(zero_copy_only=False)
                found = scores(part.column(1).to_numpy(), np.repeat(np.arange(len(ids)), sizes),
                               part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy().astype(np.int64))
                score, own = best(found, np.broadcast_to(ids, found.shape))
                top_score, top_ids = best(np.hstack((top_score, score)), np.hstack((top_ids, own)))
        query, rank = np.nonzero(top_score > 0)
        ids = top_ids[query, rank]
        yield pa.record_batch({"query": pa.array(query.astype(np.int32)), "doc_id": pa.array(ids, mask=ids == _NO_ID),
                               "score": pa.array(top_score[query, rank])})

    return counted.mapInArrow(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """item_id, rank, doc_id and score: the ``top`` highest-scoring rows of ``docs`` (doc_id, text) for each item.

    ``items`` (item_id, text) are the queries; equal rows count once, and items
    that share an id but not a text are ranked apart.  Scores are above 0 and
    ties go to the smaller doc_id, rows without one last.  A null or empty text
    on either side matches nothing.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "search")
    asked = items.select("item_id", "text").where("text <> ''").distinct()
    blocks = math.ceil((asked.agg(F.sum(F.char_length("text"))).first()[0] or 0) / block_chars)
    found = spark.createDataFrame([], "block int, query int, item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = [(r.item_id, terms(r.text)) for r in
                asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        rows = [row for row in rows if row[1]]
        if not rows:
            continue
        shared = share_terms([query for _, query in rows])
        counted = stored(count_terms(docs, shared.vocabulary), f"{work}/{block}")
        names = spark.createDataFrame([(block, q, name) for q, (name, _) in enumerate(rows)],
                                      "block int, query int, item_id long")
        found = found.unionByName(best_documents(counted, shared, top).join(F.broadcast(names), "query"))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def search_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "benchmark"))
