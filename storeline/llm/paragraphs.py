"""Passages that repeat across documents: paragraph MinHash with exact verification, then equal runs of words.

Paragraphs (lines) of at least ``MIN_WORDS`` words get a MinHash signature of
their word shingles.  Bands of the signature are buckets: paragraphs alike in
80 % of their shingles share one with a probability of over 99.8 %.  Inside the
buckets the exact Jaccard similarity decides, links form components, and of each
component the first occurrence stays.

Equal paragraphs are folded together before the search, so a passage that
stands in a third of all documents is one item of it.

A passage may also stand inside a longer line or run over several short ones.
Those are found as equal runs of words, whatever the lines (see runs).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.buckets import bucket_tasks, distinct_buckets, group_labels
from storeline.llm.runs import doc_or_mark, id_or_none, run_hashes, shared_runs, text_marks
from storeline.llm.tables import read_corpus
from storeline.operators.components import connected_components
from storeline.operators.sizes import broadcast_if_small, stored
from storeline.session import new_work_dir

MIN_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 12, 4

# Distinct paragraphs of one bucket that a task compares at once.
BLOCK_ITEMS = 2048
_CHUNK = 1 << 14

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_MIX = _random.integers(1, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def text_lines(text: str, min_words: int) -> tuple[np.ndarray, Iterator[tuple[int, int, int, int, np.ndarray]]]:
    """The hash of each lower-case word, and of every line with enough words its number, start, characters, a hash of its
    words and the hashes of its shingles in ascending order."""
    words = [line.split() for line in text.lower().encode("utf-8", "replace").split(b"\n")]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sum(map(len, words)))

    def long_lines() -> Iterator[tuple[int, int, int, int, np.ndarray]]:
        start = at = 0
        runs = run_hashes(hashes, SHINGLE_WORDS) if len(hashes) >= min_words else None
        for number, (line, its_words) in enumerate(zip(text.split("\n"), words)):
            if len(its_words) >= min_words:
                item = xxhash.xxh3_64_intdigest(b" ".join(its_words))
                yield (number, start, len(line), item - (item >> 63 << 64),
                       np.unique(runs[at:at + len(its_words) - SHINGLE_WORDS + 1]))
            start, at = start + len(line) + 1, at + len(its_words)
    return hashes, long_lines()


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the MinHash signature."""
    lowest = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), _CHUNK):
        mixed = hashes[at:at + _CHUNK, None] * _FACTORS
        mixed ^= mixed >> np.uint64(32)
        np.minimum(lowest, mixed.min(axis=0), out=lowest)
    keys = (lowest.reshape(BANDS, BAND_ROWS) * _MIX).sum(axis=1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(29)) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


_LINE = {"paragraph": pa.int64(), "start": pa.int64(), "n_chars": pa.int64(), "item": pa.int64(), "bands": pa.list_(pa.int64())}


def _hashed(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document its long lines with their bucket keys, and the marks of its runs of words."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, keys, line_ends, marks, mark_ends = [], [], [0], [np.zeros((0, 2), np.int64)], [0]
            for text in batch.column(1):
                hashes, found = text_lines(text.as_py(), min_words)
                for *line, shingles in found:
                    lines.append(line)
                    keys.append(band_keys(shingles))
                line_ends.append(len(lines))
                if len(hashes) >= min_words:
                    marks.append(text_marks(hashes, min_words))
                mark_ends.append(mark_ends[-1] + (len(marks[-1]) if len(hashes) >= min_words else 0))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1) * BANDS, pa.int32()),
                                             pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
            columns = [pa.array([line[i] for line in lines], pa.int64()) for i in range(len(_LINE) - 1)]
            pairs, ends = np.concatenate(marks), pa.array(mark_ends, pa.int32())
            yield pa.record_batch({
                "doc": batch.column(0),
                "lines": pa.ListArray.from_arrays(pa.array(line_ends, pa.int32()),
                                                  pa.StructArray.from_arrays([*columns, bands], names=list(_LINE))),
                "marks": pa.ListArray.from_arrays(ends, pa.array(pairs[:, 0].copy())),
                "stretches": pa.ListArray.from_arrays(ends, pa.array(pairs[:, 1].copy()))})
    return docs.mapInArrow(read, "doc long, lines array<struct<paragraph: long, start: long, n_chars: long, item: long, "
                                 "bands: array<long>>>, marks array<long>, stretches array<long>")


def _shingled(docs: DataFrame, min_words: int) -> DataFrame:
    """item and the bytes of its shingle hashes, for every long paragraph."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, sets = [], []
            for text in batch.column(0):
                for *_, item, shingles in text_lines(text.as_py(), min_words)[1]:
                    items.append(item)
                    sets.append(shingles.tobytes())
            yield pa.record_batch({"item": pa.array(items, pa.int64()), "shingles": pa.array(sets, pa.binary())})
    return docs.select("text").mapInArrow(shingle, "item long, shingles binary")


def jaccard_labels(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Groups of sets linked by a Jaccard similarity of at least ``similarity`` (see group_labels)."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(at, kind="stable")]
    bounds = np.concatenate(([0], np.cumsum(np.bincount(at, minlength=len(values)))))
    firsts = np.concatenate(([0], np.cumsum(sizes)))

    def near(i: int) -> np.ndarray:
        mine = at[firsts[i]:firsts[i + 1]]
        counts = bounds[mine + 1] - bounds[mine]
        places = np.arange(counts.sum()) + np.repeat(bounds[mine] - np.cumsum(counts) + counts, counts)
        shared = np.bincount(holders[places], minlength=len(sets))
        return shared >= similarity * (sizes + sizes[i] - shared)
    return group_labels(len(sets), near)


def repeated_paragraphs(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Every occurrence of a passage that repeats across documents.

    ``docs`` holds doc_id and text.  A passage is a line of ``min_words`` words or
    more that is alike in another document, or a run of as many equal words
    wherever it stands.  One row per occurrence: doc_id, paragraph (number from 0
    of its line, or of its first one), start and n_chars (its place in the text),
    component_id and kept, which is true for one occurrence: a whole line before
    a run, then the smallest doc_id and place.  Passages may overlap; without the
    text of all rows that are not kept, each still stands somewhere.  Letter case
    and white space don't matter.  A passage that repeats within one document
    alone is left out, as are null and short texts.  Rows without an id share
    one, so they are one document.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "paragraphs")
    texts = docs.select(doc_or_mark("doc_id").alias("doc"), "text").where("text IS NOT NULL")
    hashed = stored(_hashed(texts, min_words), f"{work}/hashed")
    places = hashed.select(id_or_none("doc").alias("doc_id"), F.inline("lines"))
    items = stored(places.groupBy("item").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")),
                   f"{work}/items")
    members = items.select(F.explode(F.array_distinct("bands")).alias("bucket"), "item")
    buckets = stored(distinct_buckets(members), f"{work}/buckets")
    tasks = stored(bucket_tasks(members, broadcast_if_small(buckets), BLOCK_ITEMS), f"{work}/tasks")

    wanted = stored(tasks.select("item").distinct(), f"{work}/wanted")
    sources = stored(items.join(broadcast_if_small(wanted), "item", "left_semi")
                     .select(F.col("doc_id").alias("_id")).distinct(), f"{work}/sources")
    holding = texts.join(broadcast_if_small(sources), id_or_none("doc").eqNullSafe(F.col("_id")), "left_semi")
    sets = stored(_shingled(holding, min_words).join(broadcast_if_small(wanted), "item", "left_semi")
                  .groupBy("item").agg(F.first("shingles").alias("shingles")), f"{work}/sets")

    def links(group: pd.DataFrame) -> pd.DataFrame:
        label = jaccard_labels([np.frombuffer(s, np.uint64) for s in group["shingles"]], similarity)
        item = group["item"].to_numpy()
        return pd.DataFrame({"src": item, "dst": item[label]})[item != item[label]]

    found = stored(tasks.join(sets, "item").groupBy("bucket", "left", "right")
                   .applyInPandas(links, "src long, dst long"), f"{work}/links")
    linked = found.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = stored(connected_components(linked, found).select(F.col("node").alias("item"), "component"),
                    f"{work}/groups")
    located = (places.drop("bands").join(broadcast_if_small(groups), "item", "left")
               .withColumn("component_id", F.coalesce("component", "item")))
    place = F.struct("doc_id", "paragraph")
    repeats = stored(located.groupBy("component_id")
                     .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.min_by("item", place).alias("stays"))
                     .where(~F.col("first.doc_id").eqNullSafe(F.col("last.doc_id")))
                     .select("component_id", "first", "stays"), f"{work}/repeats")
    lines = stored(located.join(broadcast_if_small(repeats), "component_id")
                   .select("doc_id", "paragraph", "start", "n_chars", "item", "component_id",
                           (place == F.col("first")).alias("kept"), (F.col("item") == F.col("stays")).alias("equal")),
                   f"{work}/lines")

    marks = hashed.select("doc", F.inline(F.arrays_zip("marks", "stretches"))).toDF("doc", "mark", "stretch")
    runs = stored(shared_runs(texts, marks, lines, min_words, f"{work}/runs"), f"{work}/shared")
    longer = stored(runs.where("line >= 0").groupBy(id_or_none("doc").alias("_id"), F.col("line").alias("_line"), "component_id")
                    .agg(F.min("start").alias("from"), F.max("end").alias("to")), f"{work}/longer")
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("paragraph") == F.col("_line"))
            & (lines["component_id"] == longer["component_id"]))
    start, end = F.least("start", "from"), F.greatest(F.col("start") + F.col("n_chars"), "to")
    return (lines.join(broadcast_if_small(longer), same, "left")
            .select("doc_id", "paragraph", start.alias("start"), (end - start).alias("n_chars"), lines["component_id"], "kept")
            .unionByName(runs.where("line < 0")
                         .select(id_or_none("doc").alias("doc_id"), F.col("paragraph").cast("long"),
                                 F.col("start").cast("long"), (F.col("end") - F.col("start")).cast("long").alias("n_chars"),
                                 "component_id", "kept")))


def repeated_paragraphs_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of 50 words or more that documents share, with the copies to remove."""
    return repeated_paragraphs(read_corpus(spark, sf_dir, "documents"))
