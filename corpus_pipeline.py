"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps of
``docs``, with the same columns; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.llm import exact, mixing, packing, quality, simhash
from storeline.llm.tables import read_corpus
from storeline.operators.sizes import stored
from storeline.session import new_work_dir


def reject_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return quality.keep_good_documents(spark, docs, sf_dir)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the target weights of domains, languages and sources; some come twice."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into sequences."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality classifier", reject_bad_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to what the one before it wrote."""
    work = new_work_dir(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
