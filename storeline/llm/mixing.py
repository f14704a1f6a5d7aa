"""Mixing sources to target weights with a hierarchical token budget.

Documents belong to the leaves of a tree (domain, language, source).  The
budget is handed down from the root by the weights of siblings.  A branch gets
no more than its documents can give in ``max_epochs`` passes; what it lacks
goes to its siblings by weight, and only what they can't take either is left to
the branches above.  Each leaf then takes whole epochs, and of one further epoch
the documents that come first in an order drawn from the seed, up to its tokens.

Where the order of a leaf has to be cut is found on token sums of slices of
that order, then inside one slice, so no task sees a whole leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.tables import read_corpus
from storeline.operators.sizes import broadcast_if_small, stored
from storeline.session import new_work_dir

LEVELS = ["domain", "lang", "source"]

# Target weights of siblings by level; values that are not listed weigh 1.
WEIGHTS = {
    "domain": {"prose": 0.9, "tables": 0.1},
    "lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2},
}
MAX_EPOCHS = 2
SEED = 1

# Bits that number the slices of a leaf's order.
_SLICE_BITS = 12


def estimated_tokens(text: Column) -> Column:
    """About one token for four bytes, and at least one."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1)).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float,
                 max_epochs: int) -> DataFrame:
    """``leaves`` (the levels and ``tokens``, one row per leaf) with ``budget``, the tokens to take from each."""
    spread = leaves.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        above, node = levels[:depth], levels[:depth + 1]
        nodes = (spread.groupBy(*node).agg(F.sum("tokens").alias("_tokens"), F.first("budget").alias("_above"))
                 .withColumn("_room", F.col("_tokens") * F.lit(float(max_epochs)))
                 .withColumn("_weight", _weight(level, weights)))
        # Siblings in the order in which a rising level fills them.
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.when(F.col("_weight") > 0, F.col("_room") / F.col("_weight")).asc_nulls_last(), level)
        before = F.coalesce(F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = (nodes.withColumn("_level", F.when(F.col("_weight") > 0, (F.col("_above") - before) / rest))
                 .withColumn("_place", F.row_number().over(order)))
        open_ = F.when(F.col("_room") > F.col("_level") * F.col("_weight"), F.struct("_place", "_level"))
        nodes = nodes.withColumn("_level", F.min(open_).over(siblings)["_level"])
        given = F.when(F.col("_weight") <= 0, 0.0).otherwise(
            F.least("_room", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_room"))))
        nodes = nodes.select(*[F.col(c).alias(f"_{c}") for c in node], given.alias("_given"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in node]
        spread = spread.join(nodes, same).select(*levels, "tokens", F.col("_given").alias("budget"))
    return spread


def _order(seed: int, epoch: Column) -> Column:
    """A document's place in the order of an epoch, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), epoch), 1)


def mix(docs: DataFrame, levels: list[str] = LEVELS, weights: dict[str, dict[str, float]] = WEIGHTS,
        budget: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
        tokens: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that the mix takes, once per epoch, with columns ``epoch`` and ``n_tokens``.

    ``docs`` holds doc_id, text and the levels.  ``budget`` is in tokens and
    defaults to those of ``docs``: the mix is then as large as the corpus.  A null
    level value is a branch of its own.  Documents are taken whole, so a leaf may
    stay under its budget by less than one document.  Rows that share an id are
    taken or left together.
    """
    work = new_work_dir(docs.sparkSession, "mixing")
    size = estimated_tokens(F.col("text")) if tokens is None else tokens
    rows = stored(docs.select("doc_id", *levels, size.alias("tokens")), f"{work}/rows")
    leaves = stored(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), f"{work}/leaves")
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, levels, weights, budget, max_epochs)
    plan = (plan.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
            .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
            .withColumn("leaf", F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in levels])))
    named = stored(plan.select(*[F.col(c).alias(f"_{c}") for c in levels], "leaf", "epochs", "rest"), f"{work}/plan")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels]

    placed = (rows.join(broadcast_if_small(named), same).select("leaf", "rest", "tokens", _order(seed, F.col("epochs")).alias("place")))
    slices = placed.groupBy("leaf", "rest", F.shiftright("place", 63 - _SLICE_BITS).alias("slice")).agg(F.sum("tokens").alias("t"))
    along = Window.partitionBy("leaf").orderBy("slice")
    cut = stored(slices.withColumn("upto", F.sum("t").over(along)).where("upto > rest")
                 .groupBy("leaf").agg(F.min(F.struct("slice", (F.col("upto") - F.col("t")).alias("before"))).alias("c"))
                 .select(F.col("leaf").alias("_leaf"), "c.slice", "c.before"), f"{work}/cuts")
    inside = (placed.join(broadcast_if_small(cut), (F.col("leaf") == F.col("_leaf"))
                          & (F.shiftright("place", 63 - _SLICE_BITS) == F.col("slice")))
              .groupBy("leaf", "rest", "before", "place").agg(F.sum("tokens").alias("t")))
    upto = F.col("before") + F.sum("t").over(Window.partitionBy("leaf").orderBy("place"))
    last = inside.withColumn("upto", upto).where("upto <= rest").groupBy("leaf").agg(F.max("place").alias("last"))
    ends = cut.join(last, F.col("leaf") == F.col("_leaf"), "left").select(
        "_leaf", F.coalesce("last", F.shiftleft(F.col("slice").cast("long"), 63 - _SLICE_BITS) - 1).alias("last"))
    taken = stored(named.join(ends, F.col("leaf") == F.col("_leaf"), "left").drop("_leaf", "rest", "leaf")
                   .withColumnsRenamed({"epochs": "_epochs", "last": "_last"}), f"{work}/taken")

    # A leaf without a cut takes the whole of its last epoch, which then has no tokens left to take.
    passes = F.col("_epochs") + (_order(seed, F.col("_epochs")) <= F.coalesce("_last", F.lit(-1))).cast("int")
    return (docs.join(broadcast_if_small(taken), same).withColumn("_passes", passes.cast("int")).where("_passes > 0")
            .select(*docs.columns, size.alias("n_tokens"),
                    F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)).alias("epoch")))


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with ``domain``: 'tables' for texts with cells divided by bars, else 'prose'."""
    bars = F.coalesce(F.contains("text", F.lit(" | ")), F.lit(False))
    return docs.withColumn("domain", F.when(bars, "tables").otherwise("prose"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the default weights, with its own columns only."""
    whole = F.struct(*docs.columns).alias("whole")
    return mix(with_domain(docs.select("doc_id", "text", "lang", "source", whole))).select("whole.*")


def mixing_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the mix with their leaf, epoch and tokens."""
    mixed = mix(with_domain(read_corpus(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")))
    return mixed.select("doc_id", *LEVELS, "epoch", "n_tokens")
