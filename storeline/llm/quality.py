"""Quality classifier: random-indexing word vectors, pooled, under a small neural network.

Every word has a fixed random index vector.  A word's vector is the sum of the
index vectors of its neighbours over the training texts, so words used alike
have like vectors.  A document is described by the mean of its words' vectors
and by the mean product of neighbouring ones, which shows texts that repeat
themselves.  A network with one hidden layer is trained on labelled documents,
and its probabilities are calibrated with a temperature on a part of them that
it has not seen.

Vectors and network have a fixed size and go to every task; documents are
scored in one pass without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.tables import bounded_sample, fold_of, read_corpus
from storeline.operators.sizes import broadcast_if_small, stored
from storeline.session import new_work_dir

# The classifier is fitted on about this many labelled documents, all of them if there are fewer.
TRAINING_ROWS = 8_000

VOCABULARY = 20_000
DIMENSIONS = 48
HIDDEN = 32
ACCEPT = 0.7

# Words of letters or digits, and runs of other signs.
_TOKEN = re.compile(r"\w+|[^\w\s]+")
# Rows for words outside the vocabulary, by shape.
_SHAPES = 4
_SEGMENT = 1 << 20


def _shape(word: str) -> int:
    if word.islower():
        return 0
    if word.isupper() and len(word) > 1:
        return 1
    return 2 if word[:1].isalnum() else 3


def index_vectors(words: list[str]) -> np.ndarray:
    """A fixed sparse vector of -1, 0 and 1 for each word."""
    out = np.zeros((len(words), DIMENSIONS), dtype=np.float32)
    for i, word in enumerate(words):
        seed = np.random.default_rng(zlib.crc32(word.encode("utf-8", "replace")))
        out[i, seed.choice(DIMENSIONS, 6, replace=False)] = (1, -1, 1, -1, 1, -1)
    return out


class Rows(dict):
    """Word -> row of the vector table; unknown words share one row for each shape."""

    def __missing__(self, word: str) -> int:
        return _shape(word)


def token_rows(text: str | None, rows: Rows) -> np.ndarray:
    tokens = _TOKEN.findall(text or "")
    return np.fromiter(map(rows.__getitem__, tokens), dtype=np.int32, count=len(tokens))


def _row_table(words: list[str]) -> Rows:
    return Rows((w, i + _SHAPES) for i, w in enumerate(words))


def frequent_words(texts: DataFrame, size: int) -> list[str]:
    """The ``size`` words that occur in most texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(set(_TOKEN.findall(text.as_py() or "")))
        yield pa.record_batch({"word": pa.array(list(seen), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    counted = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counted.where("n > 1").orderBy(F.desc("n"), "word").limit(size).collect()]


def word_vectors(texts: DataFrame, words: list[str]) -> np.ndarray:
    """Unit vectors of the shapes and ``words`` from their neighbours in ``texts``."""
    own = np.vstack((index_vectors([f"\0{i}" for i in range(_SHAPES)]), index_vectors(words)))
    table = _row_table(words)
    places = np.nonzero(own)[1].reshape(len(own), -1)
    signs = np.take_along_axis(own, places, axis=1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, left, right, held = np.zeros(own.size), [], [], 0

        def add_pairs() -> None:
            ends = [np.concatenate(side, dtype=np.int64) for side in (left, right)]
            for row, neighbour in (ends, ends[::-1]):
                for place, sign in zip(places.T, signs.T):
                    np.add.at(total, row * DIMENSIONS + place[neighbour], sign[neighbour].astype(np.float64))

        for batch in batches:
            for text in batch.column(0):
                at = token_rows(text.as_py(), table)
                for start in range(0, len(at), _SEGMENT):
                    part = at[start:start + _SEGMENT + 1]
                    left.append(part[:-1])
                    right.append(part[1:])
                    held += len(part)
                    if held >= _SEGMENT:
                        add_pairs()
                        left, right, held = [], [], 0
        if held:
            add_pairs()
        total = total.reshape(own.shape)
        used = np.flatnonzero(np.abs(total).sum(axis=1))
        yield pa.record_batch({"row": pa.array(used), "v": pa.array(total[used].tolist(), pa.list_(pa.float64()))})

    parts = [F.sum(F.col("v")[i]).alias(f"v{i}") for i in range(DIMENSIONS)]
    summed = texts.select("text").mapInArrow(add, "row long, v array<double>").groupBy("row").agg(*parts).toPandas()
    vectors = own.astype(np.float64) * 1e-3
    if len(summed):
        vectors[summed["row"].to_numpy()] += summed.drop(columns="row").to_numpy()
    vectors -= vectors.mean(axis=0)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(text: str | None, rows: Rows, vectors: np.ndarray) -> np.ndarray:
    """The features of a whole text; zeros without words."""
    at = token_rows(text, rows)
    out = np.zeros(2 * DIMENSIONS + 1)
    if len(at):
        for start in range(0, len(at), _SEGMENT):
            part = vectors[at[start:start + _SEGMENT + 1]]
            out[:DIMENSIONS] += part[:_SEGMENT].sum(axis=0)
            out[DIMENSIONS:-1] += np.einsum("ij,ij->j", part[1:], part[:-1])
        out[:-1] /= len(at)
        out[-1] = np.log1p(len(at)) / 10
    return out


@dataclass(frozen=True)
class Network:
    """Standardised features -> one hidden layer -> logit, divided by the temperature."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = np.hstack(((features - self.mean) / self.spread, np.ones((len(features), 1))))
        h = np.hstack((np.tanh(x @ self.hidden), np.ones((len(features), 1))))
        return h @ self.output

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -40, 40)))


def train_network(features: np.ndarray, labels: np.ndarray, steps: int = 1500, decay: float = 1e-3) -> Network:
    """Fit by Adam on four fifths of the rows and set the temperature on the rest.

    Without two kinds of labels the network is a constant: the share of label 1.
    """
    random = np.random.default_rng(7)
    n, width = features.shape
    share = float(np.clip(labels.mean() if n else 0.5, 0.01, 0.99))
    net = Network(np.zeros(width), np.ones(width), np.zeros((width + 1, HIDDEN)), np.zeros(HIDDEN + 1))
    net.output[-1] = np.log(share / (1 - share))
    if n < 10 or labels.min() == labels.max():
        return net
    held = np.arange(n) % 5 == 4
    x, y = features[~held], labels[~held]
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-3, random.normal(0, width ** -0.5, (width + 1, HIDDEN)), net.output)
    x = np.hstack(((x - net.mean) / net.spread, np.ones((len(x), 1))))
    weights = [net.hidden, net.output]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        some = random.integers(0, len(x), min(256, len(x)))
        h = np.hstack((np.tanh(x[some] @ weights[0]), np.ones((len(some), 1))))
        error = (1 / (1 + np.exp(-h @ weights[1])) - y[some]) / len(some)
        back = np.outer(error, weights[1][:-1]) * (1 - h[:, :-1] ** 2)
        for i, slope in enumerate((x[some].T @ back, h.T @ error)):
            slope = slope + decay * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            weights[i] -= 0.01 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    logits, y = net.logits(features[held]), labels[held]

    def loss(t: float) -> float:
        return float(np.mean(np.logaddexp(0, logits / t) - y * logits / t))
    return Network(net.mean, net.spread, *weights, temperature=min(np.geomspace(0.25, 8, 41), key=loss))


@dataclass(frozen=True)
class Classifier:
    words: list[str]
    vectors: np.ndarray
    network: Network | None = None

    def features(self, text: Column) -> Column:
        words, vectors = self.words, self.vectors

        @F.arrow_udf("array<double>")
        def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            rows = _row_table(words)
            for texts in batches:
                yield pa.array([pooled(t.as_py(), rows, vectors).tolist() for t in texts], pa.list_(pa.float64()))
        return of(text)

    def score(self, text: Column) -> Column:
        """The probability that a text is good, from 0 to 1."""
        words, vectors, network = self.words, self.vectors, self.network

        @F.arrow_udf("double")
        def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            rows = _row_table(words)
            for texts in batches:
                features = [pooled(t.as_py(), rows, vectors) for t in texts]
                yield pa.array(network.scores(np.array(features).reshape(-1, 2 * DIMENSIONS + 1)))
        return of(text)


def learn_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Classifier:
    """A classifier from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1; others are ignored).

    About ``training_rows`` labelled documents are used.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    work = new_work_dir(docs.sparkSession, "quality")
    chosen = stored(bounded_sample(marked, "doc_id", training_rows), f"{work}/chosen")
    sample = stored(docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").repartition(8, "doc_id"),
                    f"{work}/sample")
    words = frequent_words(sample, VOCABULARY)
    base = Classifier(words, word_vectors(sample, words))
    rows = sample.select("doc_id", "quality", base.features(F.col("text")).alias("features")).orderBy("doc_id").toPandas()
    features = np.array(rows["features"].tolist(), dtype=float).reshape(-1, 2 * DIMENSIONS + 1)
    return Classifier(words, base.vectors, train_network(features, rows["quality"].to_numpy(dtype=float)))


def _trained(spark: SparkSession, sf_dir: str) -> tuple[Classifier, Column]:
    """The classifier of a corpus, which has not seen the held-out fold, and the mark of that fold."""
    held_out = fold_of(F.col("doc_id"), 4) == 2
    labels = read_corpus(spark, sf_dir, "labels").where(~held_out)
    return learn_quality(read_corpus(spark, sf_dir, "documents"), labels), held_out


def score_documents(docs: DataFrame, classifier: Classifier, accept: float = ACCEPT) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 if the score is at least ``accept``); null texts are empty ones."""
    scored = docs.withColumn("score", classifier.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))


def keep_good(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` without the rows that the classifier rejects."""
    return docs.where(classifier.score(F.col("text")) >= ACCEPT)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """:func:`keep_good` with a classifier trained on the labels beside the documents."""
    return keep_good(docs, _trained(spark, sf_dir)[0])


def quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, with a quarter of them held out of the training."""
    classifier, held_out = _trained(spark, sf_dir)
    return (score_documents(read_corpus(spark, sf_dir, "documents").select("doc_id", "text"), classifier)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
