"""Quality rules with robust multivariate outliers.

Every text gets a few counts.  Transformed, they form a vector whose location
and scatter are estimated for each language and source by the minimum
covariance determinant: from the three quarters of rows that lie closest
together, found by repeated concentration steps.  A row is rejected when its
Mahalanobis distance from that estimate is too large for a clean one.

Each step is a grouped aggregation over the table of counts, so a source with a
third of all rows costs one partial row per task.  Groups too small for an
estimate are pooled by language, and small pools together.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.tables import read_corpus
from storeline.operators.sizes import broadcast_if_small, stored
from storeline.session import new_work_dir

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MIN_GROUP_ROWS = 100
CORE_SHARE = 0.75
STEPS = 5
# Share of clean rows that may lie beyond the limit if they were normally distributed.
TAIL = 1e-7

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a 3-word window found twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[starts + i] = True
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text; words are split at ASCII space."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    spaces = len(data) - len(data.translate(None, SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def counted(text: Column) -> Column:
    """:func:`text_counts` of a column, as a struct."""
    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([text_counts(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=COUNTS)
    return of(text)


def _vector() -> list[tuple[Column, float]]:
    """The parts of a row's vector, each with the least spread that counts as variation."""
    words = F.greatest("n_words", F.lit(1))
    return [(F.log1p("n_words"), 0.5), (F.log(F.greatest("word_chars", F.lit(1)) / words), 0.1),
            (F.sqrt(F.col("n_symbols") / words), 0.08), (F.sqrt(F.col("n_dup_lines") / words), 0.05),
            (F.sqrt(F.col("n_repeat_words") / words), 0.1)]


def chi_square(share: float, parts: int) -> float:
    """The value that a chi-square variable stays below with probability ``share`` (Wilson-Hilferty)."""
    a = 2 / (9 * parts)
    return parts * (1 - a + NormalDist().inv_cdf(share) * a ** 0.5) ** 3


def _pooled(rows: DataFrame, least: int) -> DataFrame:
    """``rows`` with column ``pool``: language and source, else the language, else everything."""
    own, language = F.xxhash64(F.lit("source"), "lang", "source"), F.xxhash64(F.lit("lang"), "lang")
    sizes = rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    first = sizes.withColumn("pool", F.when(F.col("n") >= least, own).otherwise(language))
    pools = first.groupBy("pool").agg(F.sum("n").alias("pooled"))
    named = (first.join(pools, "pool")
             .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                     F.when(F.col("pooled") >= least, F.col("pool")).otherwise(0).alias("pool")))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(broadcast_if_small(named), same).drop("_lang", "_source")


def _distance(parts: int) -> Column:
    """Squared Mahalanobis distance of x0, x1, ... from ``centre`` under ``inverse`` (row by row)."""
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in range(parts)]
    return sum(off[i] * off[j] * F.col("inverse")[i * parts + j] for i in range(parts) for j in range(parts))


def robust_distances(rows: DataFrame, parts: int, least_spread: list[float], work: str,
                     core_share: float = CORE_SHARE, steps: int = STEPS) -> DataFrame:
    """``rows`` (stored; pool, x0, x1, ...) with ``distance``, squared and scaled like a chi-square variable."""
    def estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor = np.square(least_spread)
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                n, total, products = row.n, np.array(row.sums), np.array(row.products).reshape(parts, parts)
                centre = total / n
                scatter = products / n - np.outer(centre, centre)
                scatter += np.diag(np.maximum(0, floor - np.diag(scatter)))
                out.append((row.pool, centre.tolist(), np.linalg.inv(scatter).ravel().tolist()))
            yield pd.DataFrame(out, columns=["pool", "centre", "inverse"])

    def fitted(core: DataFrame, name: str) -> DataFrame:
        xs = [F.col(f"x{i}") for i in range(parts)]
        moments = core.groupBy("pool").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x) for x in xs]).alias("sums"),
                                           F.array(*[F.sum(x * y) for x in xs for y in xs]).alias("products"))
        return stored(moments.mapInPandas(estimates, "pool long, centre array<double>, inverse array<double>"),
                      f"{work}/{name}")

    def measured(fit: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(fit), "pool").withColumn("distance", _distance(parts)).drop("centre", "inverse")

    # The first core: rows within the middle of their pool in all parts but one, or all rows of a pool without such a row.
    ends = [F.percentile_approx(f"x{i}", [0.05, 0.5, 0.95], 1000).alias(f"q{i}") for i in range(parts)]
    quantiles = stored(rows.groupBy("pool").agg(*ends), f"{work}/quantiles")
    near = [F.abs(F.col(f"x{i}") - F.col(f"q{i}")[1])
            <= F.greatest(F.col(f"q{i}")[2] - F.col(f"q{i}")[1], F.col(f"q{i}")[1] - F.col(f"q{i}")[0],
                          F.lit(least_spread[i])) / 2 for i in range(parts)]
    within = sum(n.cast("int") for n in near) >= parts - 1
    near_middle = rows.join(broadcast_if_small(quantiles), "pool").withColumn("within", within)
    cores = stored(near_middle.groupBy("pool").agg(F.max("within").alias("has_core")), f"{work}/cores")
    fit = fitted(near_middle.join(broadcast_if_small(cores), "pool").where("within OR NOT has_core"), "start")
    for step in range(steps):
        far = measured(fit)
        cuts = stored(far.groupBy("pool").agg(F.percentile_approx("distance", core_share, 1000).alias("cut")),
                      f"{work}/cuts-{step}")
        fit = fitted(far.join(broadcast_if_small(cuts), "pool").where("distance <= cut"), f"fit-{step}")
    far = measured(fit)
    middle = stored(far.groupBy("pool").agg(F.percentile_approx("distance", 0.5, 1000).alias("middle")), f"{work}/middle")
    scale = F.greatest(F.col("middle") / chi_square(0.5, parts), F.lit(1.0))
    return (far.join(broadcast_if_small(middle), "pool").withColumn("distance", F.col("distance") / scale)
            .drop("middle", "pool"))


def judge_documents(docs: DataFrame, least_rows: int = MIN_GROUP_ROWS, tail: float = TAIL) -> DataFrame:
    """The counts of every row of ``docs`` (doc_id, text, lang, source), with base_failed, distance and kept.

    base_failed: fewer than 50 words, or more than half of the words in repeated
    windows.  kept: not base_failed, and no outlier.  Outliers are judged among
    the rows that pass the base rules.  A null text is empty; a null language or
    source is a group like any other; repeated rows are judged one by one.
    """
    work = new_work_dir(docs.sparkSession, "outliers")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = stored(docs.select("doc_id", "lang", "source", counted(F.col("text")).alias("c"))
                    .select("doc_id", "lang", "source", "c.*").withColumn("base_failed", failed), f"{work}/counts")
    vector = _vector()
    passed = (_pooled(counts.where("NOT base_failed"), least_rows)
              .select("doc_id", *COUNTS, "pool", *[x.alias(f"x{i}") for i, (x, _) in enumerate(vector)]))
    far = robust_distances(stored(passed, f"{work}/passed"), len(vector), [s for _, s in vector], work)
    limit = chi_square(1 - tail, len(vector))
    return (far.select("doc_id", *COUNTS, F.lit(False).alias("base_failed"), "distance",
                       (F.col("distance") <= limit).alias("kept"))
            .unionByName(counts.where("base_failed")
                         .select("doc_id", *COUNTS, "base_failed", F.lit(None).cast("double").alias("distance"),
                                 F.lit(False).alias("kept"))))


def quality_rules_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_documents(read_corpus(spark, sf_dir, "documents"))
