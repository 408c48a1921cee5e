"""Connected components over an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojista.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, node: str, block: str, min_size: int = 2,
               max_size: int | None = None) -> DataFrame:
    """Edges linking each member of a block to the block's smallest member,
    for blocks of ``min_size`` to ``max_size`` members: connectivity of the
    whole block with one edge per member, never all pairs."""
    m = members.filter(F.col(block).isNotNull()).select(node, block)
    sizes = m.groupBy(block).agg(F.count(F.lit(1)).alias("_size"), F.min(node).alias("_head"))
    cond = F.col("_size") >= min_size
    if max_size is not None:
        cond = cond & (F.col("_size") <= max_size)
    return (m.join(sizes.filter(cond), block)
            .filter(F.col(node) != F.col("_head"))
            .select(F.col(node).alias("src"), F.col("_head").alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id of
    the node's connected component.

    Min-label propagation with pointer jumping: each round every node takes
    the smallest label among itself and its neighbours, then the label of
    its label. Labels are checkpointed every round so lineage stays short and
    a lost executor recomputes one round only. Rounds go on until no label
    changes.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    e = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    labels = nodes.select(F.col(node).alias("v")).distinct().withColumn("label", F.col("v")).checkpoint()
    while True:
        offers = (both.join(labels.withColumnRenamed("v", "src"), "src")
                  .select(F.col("dst").alias("v"), "label"))
        step = labels.unionByName(offers).groupBy("v").agg(F.min("label").alias("label"))
        jumped = (step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.v"), "left")
                  .select(F.col("a.v").alias("v"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        new = jumped.checkpoint()
        changed = (new.alias("n").join(labels.alias("o"), "v")
                   .filter(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            return labels.select(F.col("v").alias(node), F.col("label").alias("component"))
