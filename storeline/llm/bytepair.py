"""Byte-level BPE encoding of whole texts to token ids, and decoding of ids to bytes.

Ids come from the tiktoken library with a local rank file.  Its split pattern
runs over a whole text at once, so long texts are first cut where no match of
the pattern can reach across: after a character that is not white space and
before one that is, or at the end of a run of ASCII letters or digits.  The
pieces give the same ids as the whole text, and a task never holds more than one
piece's tokens as Python numbers.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.tables import read_corpus

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How texts are split before byte pairs are merged; it belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of a piece of a long text, ids that a batch of results holds, and ids decoded at once.
PIECE_CHARS, BATCH_IDS = 1 << 16, 1 << 20

# Unicode white space.
_SPACE = "\t-\r \x85\xa0  -     　"
_SAFE_CUT = re.compile(rf"[^{_SPACE}](?=[{_SPACE}])|[A-Za-z](?=[\x00-@\[-`{{-\x7f])|[0-9](?=[\x00-/:-\x7f])")
# A run of white space too long for the split pattern, but for its last character if a word follows.
_LONG_SPACE = re.compile(rf"[{_SPACE}]{{{PIECE_CHARS},}}(?:(?=[{_SPACE}][^{_SPACE}])|\Z)")


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at safe places, the first of them at ``size`` characters or more after the last cut."""
    at = 0
    while len(text) - at > size and (cut := _SAFE_CUT.search(text, at + size - 1)):
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


def encode_text(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text."""
    if len(text) <= PIECE_CHARS:
        return np.array(bpe.encode_ordinary(text), dtype=np.int32)
    parts, at = [], 0
    for run in [*_LONG_SPACE.finditer(text), None]:
        parts += [np.array(bpe.encode_ordinary(piece), dtype=np.int32)
                  for piece in safe_pieces(text[at:run.start() if run else len(text)])]
        if run:
            parts.append(np.array(bpe._encode_single_piece(run.group()), dtype=np.int32))
            at = run.end()
    return np.concatenate(parts)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ids (ARRAY<INT>) of every row of ``docs`` (doc_id, text).

    A null text is empty and has no ids.  Rows that repeat or lack a doc_id are
    encoded one by one; other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks_path)

        def rows(names: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.record_batch({"doc_id": pa.array(names, pa.int64()),
                                    "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))})

        for batch in batches:
            names, ids, held = [], [], 0
            for name, text in zip(batch.column(0), batch.column(1)):
                names.append(name.as_py())
                ids.append(encode_text(bpe, text.as_py() or ""))
                held += len(ids[-1])
                if held >= BATCH_IDS:
                    yield rows(names, ids)
                    names, ids, held = [], [], 0
            if names:
                yield rows(names, ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(ids: Column, ranks_path: str) -> Column:
    """The bytes that a column of id arrays stands for; they need not be whole characters.  Null ids give null."""
    @F.arrow_udf("binary")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoding(ranks_path)
        for lists in batches:
            yield pa.array([None if row.values is None else b"".join(
                bpe.decode_bytes(row.values[at:at + BATCH_IDS].to_pylist())
                for at in range(0, len(row.values), BATCH_IDS)) for row in lists], pa.binary())
    return of(ids)


def ranks_file(folder: str | None = None, name: str = RANKS_FILE) -> str:
    """The path of a rank file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bytepair_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes they decode to."""
    encoded = encode_documents(read_corpus(spark, sf_dir, "documents"), ranks_file())
    whole = encoded.withColumn("bytes", decoded(F.col("ids"), ranks_file()))
    return whole.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))
