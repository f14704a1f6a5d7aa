"""Licence scans by diagonal voting, with DataFrame functions only.

Every rolling 3-gram of a document's words is joined by its hash to the 3-grams
of known phrases, notices and whole licences, and counts when the words
themselves are equal.  A hit votes for a diagonal: the document position at
which the wording would begin.  Votes on neighbouring diagonals belong to one
place where words were added or left out, so they are merged.

Then each place is verified as a span: of its hits only those count that follow
the order of the licence, and they must make up enough of the span and of the
wording.  Short phrases must stand complete on one diagonal, which means that
their words follow one another.

The table of wordings has a fixed size and is broadcast, so the words of a
document never leave its task; only hits do.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.license_texts import FULL_TEXTS, NOTICES, PHRASES
from storeline.llm.tables import read_corpus

GRAM_WORDS = 3
MIN_COVERAGE = 0.8
MAX_SHIFT = 3

# Runs of ASCII characters other than letters and digits; everything else is part of a word.
_BETWEEN_WORDS = "[" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"


def _words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null.

    The Kelvin sign is the one other character whose lower case is an ASCII
    letter, so another letter takes its place first.
    """
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u212b")))
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _template_grams(spark: SparkSession, phrases, notices) -> DataFrame:
    rows = []
    for number, (label, text) in enumerate([*phrases, *notices]):
        words = [w for w in re.split(_BETWEEN_WORDS, text.lower()) if w]
        grams = [words[i:i + GRAM_WORDS] for i in range(len(words) - GRAM_WORDS + 1)]
        if not grams:
            raise ValueError(f"a wording has at least {GRAM_WORDS} words: {text!r}")
        rows += [(*g, number, label, number < len(phrases), i, len(grams)) for i, g in enumerate(grams)]
    known = [f"known_{i}" for i in range(GRAM_WORDS)]
    table = spark.createDataFrame(rows, ", ".join(f"{k} string" for k in known)
                                  + ", template int, label string, exact boolean, at int, grams int")
    return table.withColumn("known_key", F.xxhash64(*known))


def _in_order(hits: Column) -> Column:
    """How many of ``hits`` (pos, at), taken by position, go forward in the licence too."""
    return F.aggregate(hits, F.struct(F.lit(-1).alias("last"), F.lit(0).alias("n")),
                       lambda so_far, hit: F.when(hit["at"] > so_far["last"],
                                                  F.struct(hit["at"].alias("last"), (so_far["n"] + 1).alias("n")))
                       .otherwise(so_far), lambda so_far: so_far["n"])


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=(*NOTICES, *FULL_TEXTS), min_coverage: float = MIN_COVERAGE,
                  max_shift: int = MAX_SHIFT) -> DataFrame:
    """Licence labels of every row of ``docs`` (doc_id, text).

    doc_id; n_words; n_base, first_word and last_word (number of places of a
    phrase, and the smallest and largest word position where one starts, from 0);
    base_labels (of phrases) and labels (notices too), sorted and joined by
    commas; score, the largest part of a found wording that is there, 0 without
    any.  ``phrases`` and ``notices`` are pairs of a label and a wording of any
    length.  A null text is an empty one.  Repeated rows are scanned one by one.
    """
    # An empty word goes first: position 0 is a row for the document itself, which stays when nothing is found.
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.concat(F.array(F.lit("")), _words(F.col("text"))).alias("words"))
    gram = [f"word_{i}" for i in range(GRAM_WORDS)]
    rolling = F.arrays_zip(*[F.slice("words", i + 1, F.size("words")).alias(g) for i, g in enumerate(gram)])
    # The grams are a column of their own, or every exploded row would carry a copy of all words.
    placed = (words.select("doc_id", "row", (F.size("words") - 1).cast("long").alias("n_words"), rolling.alias("rolling"))
              .select("doc_id", "row", "n_words", F.posexplode_outer("rolling").alias("pos", "gram"))
              .select("doc_id", "row", "n_words", "pos", "gram.*")
              .withColumn("key", F.when(F.col("pos") > 0, F.xxhash64(*gram))))
    templates = F.broadcast(_template_grams(docs.sparkSession, phrases, notices))
    same_words = reduce(and_, [F.col(g) == F.col(f"known_{i}") for i, g in enumerate(gram)])
    hits = (placed.join(templates, F.col("key") == F.col("known_key"), "left").where((F.col("pos") == 0) | same_words)
            .select("doc_id", "row", "n_words", "template", "label", "exact", "grams", "pos", "at",
                    (F.col("pos") - 1 - F.col("at")).cast("long").alias("diagonal")).repartition("row"))
    document, notice = ["row", "doc_id", "n_words"], ["template", "label", "exact", "grams"]
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along)
                       > F.when(F.col("exact"), 0).otherwise(max_shift), F.lit(True))
    span = F.element_at("hits", -1)["pos"] - F.element_at("hits", 1)["pos"] + 1
    places = (hits.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(along))
              .groupBy(*document, *notice, "place")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "at"))).alias("hits"), F.min("diagonal").alias("start"))
              .withColumn("coverage", F.when(F.col("template").isNotNull(), _in_order("hits") / F.greatest("grams", span)))
              .withColumn("found", F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(min_coverage)))
    base = F.col("found") & F.col("exact")
    listed = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    return (places.groupBy(*document)
            .agg(F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
                 F.max(F.when(base, F.col("start"))).alias("last_word"), listed(base).alias("base_labels"),
                 listed(F.col("found")).alias("labels"),
                 F.coalesce(F.max(F.when(F.col("found"), F.col("coverage"))), F.lit(0.0)).alias("score"))
            .drop("row"))


def licenses_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels and places of every document."""
    return scan_licenses(read_corpus(spark, sf_dir, "documents"))
