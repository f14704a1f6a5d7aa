"""Equal runs of words that documents share, wherever they stand and however their lines break.

Every window of ``min_words`` words has a mark: the smallest hash among the half
as long runs inside it.  Equal windows have equal marks and neighbouring windows
mostly share theirs, so about one mark in 13 words finds all candidates.  Only
windows whose mark stands in two documents are then compared by a hash of all
their words: neighbours of one mark at once where they are the same wherever the
mark stands, else one by one.  Those that follow each other in both places join
into runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.operators.sizes import broadcast_if_small, stored

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)

# Stands for a missing id where ids are compared and grouped.
NO_ID = -(1 << 63)

# Where a window stands: in a line that stays, elsewhere, or touching a line that is a copy.
KEPT_LINE, ELSEWHERE, COPIED_LINE = 0, 1, 2

_WINDOWS = {"window": pa.int64(), "doc": pa.int64(), "pos": pa.int32(), "past": pa.int32(), "rank": pa.int8(), "line": pa.int32(),
            "told": pa.bool_(), "copied": pa.bool_(), "start": pa.int32(), "end": pa.int32(), "paragraph": pa.int32()}
_BATCH = 1 << 17

# Words of a text whose passages are looked up together.
SLICE_WORDS = 512


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each lower-case word."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def line_item(line: str) -> int:
    """A signed hash of the lower-case words of a line."""
    item = xxhash.xxh3_64_intdigest(b" ".join(line.lower().encode("utf-8", "replace").split()))
    return item - (item >> 63 << 64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(len(words), base, dtype=np.uint64)
        factors[:1] = 1
        return np.multiply.accumulate(factors)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE), dtype=np.uint64)))
    out = (sums[size:] - sums[:-size]) * powers(_INVERSE)[:len(words) - size + 1]
    out ^= out >> np.uint64(32)
    out *= _SPREAD
    return out ^ (out >> np.uint64(32))


def window_marks(words: np.ndarray, min_words: int) -> np.ndarray:
    """The mark of every window of ``min_words`` words."""
    parts = run_hashes(words, (min_words + 1) // 2)
    width = min_words - (min_words + 1) // 2 + 1
    marks, done = parts, 1
    while done < width:
        step = min(done, width - done)
        marks, done = np.minimum(marks[:-step], marks[step:]), done + step
    return marks.view(np.int64)


def stretches(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows of one mark: the first one, the one past the last, the mark and a hash of all their words."""
    marks = window_marks(words, min_words)
    firsts = np.flatnonzero(np.concatenate(([True], marks[1:] != marks[:-1])))
    past = np.append(firsts[1:], len(marks))
    windows = run_hashes(words, min_words)
    mixed = windows[firsts] * _SPREAD + windows[past - 1] + (past - firsts).astype(np.uint64)
    # First and last window hold all the words while they touch each other.
    far = np.flatnonzero(past - firsts > min_words)
    mixed[far] = [xxhash.xxh3_64_intdigest(windows[firsts[i]:past[i]].tobytes()) for i in far]
    return firsts, past, marks[firsts], mixed.view(np.int64)


def text_marks(words: np.ndarray, min_words: int) -> np.ndarray:
    """The distinct pairs of a mark and the hash of a stretch of windows that it stands for."""
    return np.unique(np.stack(stretches(words, min_words)[2:], axis=1), axis=0)


def word_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and line number of each word."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    inside = np.concatenate(([False], (points != 32) & ((points < 9) | (points > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2], np.searchsorted(np.flatnonzero(points == 10), edges[::2])


def text_windows(text: str, whole: list[int], split: list[int], lines: list[dict],
                 min_words: int) -> dict[str, np.ndarray]:
    """Windows of repeated marks, and how they lie to the repeated ``lines`` of the text.

    Neighbours with a mark of ``whole`` are one row, those with a mark of ``split`` one row each.
    """
    words = word_hashes(text)
    if len(words) < min_words:
        return {}
    first, past, marks, mixed = stretches(words, min_words)
    wanted = np.ones(len(words) - min_words + 1, bool)
    starts, ends, numbers = word_places(text)
    rank, line = np.full(len(wanted), ELSEWHERE), np.full(len(wanted), -1)
    told, copied = np.zeros(len(words), bool), np.zeros(len(words), bool)
    for known in lines:
        if line_item(text[known["start"]:known["start"] + known["n_chars"]]) != known["item"]:
            continue  # of another text with the same id
        a, b = np.searchsorted(starts, (known["start"], known["start"] + known["n_chars"]))
        inner = slice(a, max(a, b - min_words + 1))
        told[a:b] = True
        if known["kept"]:
            rank[inner], line[inner] = KEPT_LINE, known["paragraph"]
        else:
            copied[a:b] = True
            touching = slice(max(0, a - min_words + 1), b)
            rank[touching], line[touching] = COPIED_LINE, known["paragraph"]
            if known["equal"]:
                wanted[inner] = False
    joined = np.isin(marks, np.array(whole, dtype=np.int64))
    single = np.flatnonzero(np.repeat(np.isin(marks, np.array(split, dtype=np.int64)), past - first))
    at, to = np.concatenate((first[joined], single)), np.concatenate((past[joined], single + 1))
    window = np.concatenate((mixed[joined], run_hashes(words, min_words)[single].view(np.int64)))

    def count(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[ends] - sums[at]
    end = to + min_words - 1
    touches, inside = count(rank == COPIED_LINE, to) > 0, count(rank == KEPT_LINE, to) == to - at
    line = np.where(touches, np.maximum(line[at], line[to - 1]), np.where(inside, line[at], -1))
    found = {"window": window, "pos": at, "past": to, "line": line,
             "rank": np.where(touches, COPIED_LINE, np.where(inside, KEPT_LINE, ELSEWHERE)),
             "told": count(told, end) == end - at, "copied": count(copied, end) == end - at,
             "start": starts[at], "end": ends[end - 1], "paragraph": numbers[at]}
    needed = count(wanted, to) > 0
    return {name: values[needed] for name, values in found.items()}


def _windows(texts: DataFrame, min_words: int) -> DataFrame:
    schema = pa.schema(list(_WINDOWS.items()))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for doc, text, whole, split, lines in zip(*batch.columns):
                found = text_windows(text.as_py(), whole.as_py(), split.as_py(), lines.as_py() or [], min_words)
                if found and len(found["pos"]):
                    found["doc"] = np.full(len(found["pos"]), doc.as_py())
                    held.append(pa.record_batch([pa.array(found[c]).cast(t) for c, t in _WINDOWS.items()], schema=schema))
                    n += len(found["pos"])
                if n >= _BATCH:
                    yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                    held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
    return texts.mapInArrow(locate, "window long, doc long, pos int, past int, rank byte, line int, told boolean, "
                                    "copied boolean, start int, end int, paragraph int")


def doc_or_mark(doc_id: str) -> Column:
    """The id, or what stands for a missing one."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))


def id_or_none(doc: str) -> Column:
    return F.when(F.col(doc) != NO_ID, F.col(doc))


def shared_runs(texts: DataFrame, marks: DataFrame, lines: DataFrame, min_words: int, work: str) -> DataFrame:
    """Every run of ``min_words`` equal words or more that documents share, beyond what ``lines`` tells.

    ``texts`` holds doc (see doc_or_mark) and text, ``marks`` doc, mark and stretch
    (see text_marks) from a stored table; ``lines``, a stored table, the repeated
    lines already found: doc_id, paragraph, start, n_chars, item (see line_item),
    component_id, kept and equal (its words are those of the line that stays).  Returns doc, paragraph,
    start, end, component_id, kept and line: the number of a copied line of the
    same component that the run continues, else -1.
    """
    doc = doc_or_mark("doc_id").alias("doc")
    repeated = stored(marks.groupBy("mark").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi"),
                                                  (F.min("stretch") == F.max("stretch")).alias("whole"))
                      .where("lo <> hi").select("mark", "whole"), f"{work}/repeated-marks")
    wanted = stored(marks.join(broadcast_if_small(repeated), "mark").groupBy("doc")
                    .agg(F.collect_set(F.when(F.col("whole"), F.col("mark"))).alias("whole"),
                         F.collect_set(F.when(~F.col("whole"), F.col("mark"))).alias("split")), f"{work}/wanted-marks")
    told = lines.groupBy(doc).agg(F.collect_list(F.struct("start", "n_chars", "item", "paragraph", "kept", "equal"))
                                  .alias("lines"))
    holding = (texts.join(broadcast_if_small(wanted.select("doc")), "doc", "left_semi").join(wanted, "doc")
               .join(told, "doc", "left").select("doc", "text", "whole", "split", "lines"))
    windows = stored(_windows(holding, min_words), f"{work}/windows")

    first = F.min(F.struct("rank", "doc", "pos", "line", "told")).alias("first")
    firsts = stored(windows.groupBy("window").agg(first, F.min("doc").alias("lo"), F.max("doc").alias("hi"),
                                                  F.count(F.lit(1)).alias("n"))
                    .where(f"lo <> hi OR (n > 1 AND first.rank = {KEPT_LINE})")
                    .select("window", F.col("first.rank").alias("from_rank"), F.col("first.doc").alias("from_doc"),
                            F.col("first.pos").alias("from_pos"), F.col("first.line").alias("from_line"),
                            F.col("first.told").alias("from_told")), f"{work}/firsts")
    same_line = (F.col("rank") == KEPT_LINE) & (F.col("doc") == F.col("from_doc")) & (F.col("line") == F.col("from_line"))
    row = ["doc", "from_rank", "from_doc", "shift"]
    in_order = Window.partitionBy(*row).orderBy("pos")
    runs = stored(windows.join(firsts, "window").withColumn("shift", F.col("from_pos") - F.col("pos"))
                  .withColumn("known", F.col("from_told") & (F.col("copied") | same_line))
                  .withColumn("reached", F.max("past").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
                  .withColumn("island", F.sum(F.when(F.col("pos") <= F.col("reached"), 0).otherwise(1))
                              .over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy(*row, "island")
                  .agg(F.min("pos").alias("pos"), F.max("past").alias("past"), F.min("start").alias("start"),
                       F.max("end").alias("end"), F.min("paragraph").alias("paragraph"),
                       F.min("known").alias("known"), F.max("from_line").alias("from_line"),
                       F.max(F.when(F.col("rank") == COPIED_LINE, F.col("line")).otherwise(-1)).alias("line")),
                  f"{work}/runs")

    itself = (F.col("doc") == F.col("from_doc")) & (F.col("shift") == 0)
    names = lines.select(doc.alias("_doc"), F.col("paragraph").alias("_line"), "component_id", "kept").distinct()
    in_line = ((F.col("from_rank") == KEPT_LINE) & (F.col("doc") == F.col("_doc")) & (F.col("from_line") == F.col("_line")))
    stay = stored(runs.where(itself).join(names.where("kept").drop("kept"), in_line, "left")
                  .withColumn("component_id", F.coalesce("component_id", F.xxhash64("doc", "pos", F.lit("run"))))
                  .select("doc", "from_rank", "pos", "past", "start", "end", "paragraph", "component_id"), f"{work}/stay")
    # Both sides also meet by slices of the text they are copied from, which may hold many passages.
    slices = F.sequence(F.floor(F.col("pos") / SLICE_WORDS), F.floor((F.col("past") - 1) / SLICE_WORDS))
    places = stay.select(F.col("doc").alias("from_doc"), "from_rank", F.explode(slices).alias("slice"),
                         F.col("pos").alias("_pos"), F.col("past").alias("_past"), "component_id")
    copies = (runs.where(~itself & ~F.col("known"))
              .withColumn("slice", F.floor((F.col("pos") + F.col("shift")) / SLICE_WORDS))
              .join(broadcast_if_small(places), ["from_doc", "from_rank", "slice"]).drop("slice")
              .where("pos + shift >= _pos AND pos + shift < _past"))
    continued = names.where("NOT kept").select(F.col("_doc").alias("doc"), F.col("_line").alias("line"), "component_id",
                                               F.lit(True).alias("continues"))
    copies = stored(copies.join(continued, ["doc", "line", "component_id"], "left")
                    .select("doc", "paragraph", "start", "end", "component_id", F.lit(False).alias("kept"),
                            F.when(F.col("continues"), F.col("line")).otherwise(-1).alias("line")), f"{work}/copies")
    used = stored(copies.select("component_id").distinct(), f"{work}/used")
    return copies.unionByName(
        stay.where(f"from_rank <> {KEPT_LINE}").join(broadcast_if_small(used), "component_id", "left_semi")
        .select("doc", "paragraph", "start", "end", "component_id", F.lit(True).alias("kept"), F.lit(-1).alias("line")))
