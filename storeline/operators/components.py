"""Connected components by minimum labels with hooking and shortcuts.

Each node starts with its own id as label.  A round takes the smallest label
among a node's neighbours, gives it to the node and also to the node that its
current label names (hooking), and then replaces every label by its label's own
label (shortcut).  Hooking joins whole trees of labels at once, so a chain of n
nodes needs about log n rounds wherever its smallest id sits.  Labels only
decrease and stay ids of the same component; the loop ends when a round changes
nothing, and there is no other limit on rounds.

The distinct edges are checkpointed once, and the labels in every round, in the
session's shared checkpoint folder: the edge source is read a single time and a
lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.session import work_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component = smallest node id reachable from node.

    ``nodes`` holds column ``node``; ``edges`` holds ``src`` and ``dst``
    (undirected; self-loops, repeats and NULL ends are ignored).
    """
    work_root(nodes.sparkSession)
    one_way = (edges.where(F.col("src") != F.col("dst"))
               .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    both = (one_way.select(F.explode(F.array(F.struct("src", "dst"),
                                             F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
            .select("e.src", "e.dst").checkpoint())
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        lowest = (both.join(labels.withColumnRenamed("node", "dst"), "dst")
                  .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("low")))
        improved = labels.join(lowest, "node").where(F.col("low") < F.col("label"))
        offers = improved.select(F.explode(F.array("node", "label")).alias("node"), F.col("low").alias("label"))
        hooked = (labels.select("node", "label", F.col("label").alias("was"))
                  .unionByName(offers.withColumn("was", F.lit(None).cast(labels.schema["label"].dataType)))
                  .groupBy("node").agg(F.min("label").alias("label"), F.max("was").alias("was")))
        roots = hooked.select(F.col("node").alias("label"), F.col("label").alias("root"))
        moved = (hooked.join(roots, "label", "left")
                 .select("node", F.coalesce("root", "label").alias("label"), "was").checkpoint())
        labels = moved.select("node", "label")
        if moved.where(F.col("label") != F.col("was")).limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")
