"""Language identification by rank-order profiles of letter n-grams.

A profile lists a language's most frequent 1- to 3-grams in order.  A document's
own most frequent n-grams are compared to each profile by the out-of-place
distance: how far each n-gram stands from its place in the profile, or the
length of the profile where it is missing.  The language with the smallest sum
wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.tables import bounded_sample, fold_of, read_corpus

PROFILE_SIZE = 400

# Profiles are learned from about this many documents, all of them if there are fewer.
TRAINING_ROWS = 20_000

UNKNOWN = "und"
_BOUNDARY = 1
_SEGMENT = 1 << 20


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 when it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a whole text in ascending order, and their counts.

    Only letters count; whatever stands between words is one boundary mark.  An
    n-gram is its code points packed into 21 bits each.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype="<u4")
    letters = _lower_letters()[codes]
    is_letter = letters > 0
    if not is_letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    after_letter = np.concatenate(([True], is_letter[:-1]))
    letters = letters[is_letter | after_letter]
    letters = np.concatenate(([0], letters, [0])).astype(np.int64)
    letters[letters == 0] = _BOUNDARY
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(letters), _SEGMENT):
        x = letters[at:at + _SEGMENT + 2]
        pairs = x[:-1] | x[1:] << 21
        triples = pairs[:-1] | x[2:] << 42
        single = x[:_SEGMENT]
        found = np.concatenate((single[single != _BOUNDARY], pairs[:_SEGMENT], triples))
        found.sort()
        starts = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
        part, n = found[starts], np.diff(np.append(starts, len(found)))
        grams, counts = _added(grams, counts, part, n) if at else (part, n)
    return grams, counts


def _added(grams, counts, more, n) -> tuple[np.ndarray, np.ndarray]:
    merged, at = np.unique(np.concatenate((grams, more)), return_inverse=True)
    return merged, np.bincount(at, np.concatenate((counts, n))).astype(np.int64)


@dataclass(frozen=True)
class Profiles:
    """``ranks[l, g]``: the place of n-gram ``grams[g]`` in the profile of ``languages[l]``, or -1."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language of a text and a score from 0 to 1; ('und', 0) without letters or profiles."""
        grams, counts = ngram_counts(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        places = np.where(self.grams[at] == top, self.ranks[:, at], -1)
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(top))))
        distance = apart.sum(axis=1) / (self.size * len(top))
        best = int(np.argmin(distance))
        others = np.delete(distance, best)
        rival = float(others.min()) if len(others) else 1.0
        near = float(distance[best])
        return self.languages[best], rival / (near + rival) if near + rival else 0.5


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from the columns ``lang`` and ``text``; rows without a language are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            found: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(lang, []).append(ngram_counts(text.as_py()))
            for lang, parts in found.items():
                parts += [totals[lang]] if lang in totals else []
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                totals[lang] = grams, np.bincount(at, np.concatenate([c for _, c in parts])).astype(np.int64)
        for lang, (grams, counts) in totals.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                   "gram": pa.array(grams), "n": pa.array(counts)})

    counted = (labelled.where(F.col("lang").isNotNull()).select("lang", "text")
               .mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counted.withColumn("place", place - 1).where(F.col("place") < size).select("lang", "gram", "place").collect()
    languages = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], dtype=np.int64))
    ranks = np.full((len(languages), len(grams)), -1, dtype=np.int64)
    number = {lang: i for i, lang in enumerate(languages)}
    for r in rows:
        ranks[number[r.lang], np.searchsorted(grams, r.gram)] = r.place
    return Profiles(languages, grams, ranks, size)


def identify(text: Column, profiles: Profiles) -> Column:
    """struct(lang_pred, score) of a text column."""
    @F.arrow_udf("lang_pred string, score double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [profiles.nearest(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             names=["lang_pred", "score"])
    return of(text)


def identify_documents(docs: DataFrame, folds: int = 5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row of ``docs`` (doc_id, text, lang).

    Fold 0 of ``folds`` is held out; the others teach the profiles, as far as
    they have a language.  Null texts and texts without letters are 'und'.
    Repeated rows are predicted one by one.
    """
    held_out = fold_of(F.col("doc_id"), folds) == 0
    labelled = docs.select("doc_id", "lang", "text").where(~held_out & F.col("lang").isNotNull())
    profiles = learn_profiles(bounded_sample(labelled, "doc_id", training_rows))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def language_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, with a fifth of them held out of the training."""
    return identify_documents(read_corpus(spark, sf_dir, "documents"))
