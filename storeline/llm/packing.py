"""Packing of documents into training sequences with balanced attention cost.

A document costs ``linear`` per token plus ``quadratic`` per squared token,
since its tokens attend to each other.  Within a window of documents, the
longest first, each goes to the sequence with the lowest cost so far that still
has room for it.  The sequences of a window have exactly as much room as its
tokens need: full ones, and for the rest shorter ones whose lengths are powers
of two, which are trained without padding.  A document that fits nowhere whole
is cut to fill the sequence with the most room.

Windows follow the input partitions, so packing needs no shuffle, and a window
is bounded both in documents and in tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.tables import read_corpus

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# A window closes at either bound.
WINDOW_DOCS = 8192
WINDOW_TOKENS = 1 << 24

# Pieces handed on at a time, so that a window's ids are not held twice.
BATCH_PIECES = 1024

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

# Letters, then ASCII punctuation without an apostrophe: both halves encode on their own.
_WORD = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")


def _lower(run: str) -> str:
    """Lower case, but for words with a capital sigma, whose lower case depends on its place; empty if not all letters.

    Some capitals become a letter and a mark, which the tokenizer joins with signs after it.
    """
    lower = run.lower()
    return "" if not lower.isalpha() else run if "\u03a3" in run else lower


def _is_plain(run: str) -> bool:
    """Whether a run of letters is Latin, Greek or Cyrillic in the lower case and composition that the tokenizer gives it."""
    return run.isascii() or (max(run) < "\u0530" and "\u03a3" not in run and is_normalized("NFC", run))


class WordCache:
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The tokenizer never joins text across white space, so a text's ids are
    those of its words in a row.  It also ignores letter case and encodes letters
    apart from the signs after them, so runs of letters are encoded once for all
    their spellings.  Most runs need no normalising and no splitting but at the
    spaces between them, which takes half the time.  A worker keeps its tables
    from task to task; either is emptied when it holds more than ``limit``
    entries, about 25 to 50 MB.
    """

    def __init__(self, path: str, limit: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer, self.for_plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.for_plain.normalizer = None
        self.for_plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.limit = limit
        self.known, self.letters, self.signs = {}, {}, {"": b""}

    def _encode(self, text: str, plain: bool = False) -> np.ndarray:
        tokenizer = self.for_plain if plain else self.tokenizer
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn_letters(self, runs: list[str], plain: bool) -> None:
        """Encode runs of letters together and split the ids where a run closes."""
        for at in range(0, len(runs), 4096):
            part = runs[at:at + 4096]
            ids = self._encode(" ".join(part), plain)
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(part):
                data, a = ids.tobytes(), 0
                for run, b in zip(part, (ends * 4).tolist()):
                    self.letters[run] = data[a:b]
                    a = b
            else:
                self.letters.update((run, self._encode(run).tobytes()) for run in part)

    def _learn(self, words: set[str]) -> None:
        known, letters, signs, split = self.known, self.letters, self.signs, _WORD.fullmatch
        parts = []
        for word in words:
            run, sign = (word, "") if word.isalpha() else m.groups() if (m := split(word)) else ("", "")
            if lower := _lower(run):
                if sign not in signs:
                    signs[sign] = self._encode(sign).tobytes()
                parts.append((word, lower, sign))
            else:
                known[word] = self._encode(word).tobytes()
        new = {run for _, run, _ in parts}.difference(letters)
        plain = {run for run in new if _is_plain(run)}
        self._learn_letters(list(plain), True)
        self._learn_letters(list(new - plain), False)
        for word, run, sign in parts:
            known[word] = letters[run] + signs[sign] if sign else letters[run]

    def ids(self, text: str) -> bytes:
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        if len(self.known) > self.limit:
            self.known, self.signs = {}, {"": b""}
        if len(self.letters) > self.limit:
            self.letters = {}
        known = self.known
        known[""] = b""
        missing = set(words).difference(known)
        if missing:
            self._learn(missing)
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def word_cache(path: str) -> WordCache:
    return WordCache(path)


def balanced_pieces(lengths: list[int], capacity: int = SEQUENCE_TOKENS, linear: float = 1.0,
                    quadratic: float = 1 / 1024) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece; no sequence has unused room.

    Documents are given by their lengths.  Those longer than a sequence first
    fill whole sequences of their own.
    """
    pieces, waiting, used = [], [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, used, 0))
            used += 1
        if n % capacity:
            waiting.append((n % capacity, doc))
    total = sum(n for n, _ in waiting)
    sizes = [capacity] * (total // capacity)
    sizes += [1 << b for b in range(capacity.bit_length(), -1, -1) if (total % capacity) >> b & 1]
    size = np.array(sizes, dtype=np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    for n, doc in sorted(waiting, key=lambda x: (-x[0], x[1])):
        start = lengths[doc] - n
        while n:
            at = int(np.argmin(np.where(room >= n, cost, np.inf)))
            if room[at] < n:
                at = int(np.argmax(room))
            part = min(n, int(room[at]))
            pieces.append((doc, start, part, used + at, int(size[at] - room[at])))
            room[at] -= part
            cost[at] += linear * part + quadratic * part * part
            start, n = start + part, n - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   window_docs: int = WINDOW_DOCS, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.  Every
    document ends with ``end_id``; a null or empty text is that id alone.
    sequence_id is unique over the table.  Rows that repeat an id, or have none,
    are documents of their own.  ``capacity`` is a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer_path)
        first = TaskContext.get().partitionId() << 36
        names, tokens, held = [], [], 0

        def packed(pieces: list[tuple[int, int, int, int, int]]) -> pa.RecordBatch:
            doc, start, length, sequence, offset = (list(c) for c in zip(*pieces))
            return pa.record_batch({
                "doc_id": pa.array([names[d] for d in doc], pa.int64()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids": pa.array([tokens[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
                "doc_tokens": pa.array([len(tokens[d]) // 4 for d in doc], pa.int64()),
                "sequence_id": pa.array([first + s for s in sequence], pa.int64()),
                "offset": pa.array(offset, pa.int64())})

        def window() -> Iterator[pa.RecordBatch]:
            nonlocal first, names, tokens, held
            pieces = balanced_pieces([len(t) // 4 for t in tokens], capacity)
            for at in range(0, len(pieces), BATCH_PIECES):
                yield packed(pieces[at:at + BATCH_PIECES])
            first, names, tokens, held = first + max(p[3] for p in pieces) + 1, [], [], 0

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                ids = cache.ids(text.as_py() or "") + end
                names.append(name.as_py())
                tokens.append(ids)
                held += len(ids) // 4
                if len(names) >= window_docs or held >= window_tokens:
                    yield from window()
        if names:
            yield from window()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The path of a tokenizer in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packing_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence and a checksum of its ids."""
    pieces = pack_documents(read_corpus(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
