"""Connected components of the contact graph.

Min-label propagation with pointer jumping, one DataFrame iteration per round: each vertex
takes the smallest label among itself and its neighbours, then the label of its label. The
label table is checkpointed every round to the session's checkpoint folder, which cuts the
lineage and lets a lost executor recompute from the last round instead of the first. The
loop runs until no label changes; each round costs a couple of shuffles over the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "user_left", dst: str = "user_right") -> DataFrame:
    """``(user_id, component, component_size)`` for every vertex of an undirected edge list.

    ``component`` is the smallest vertex id reachable from the vertex, itself included.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    arcs = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    labels = arcs.groupBy(F.col("u").alias("vertex")).agg(F.least(F.min("v"), F.col("u")).alias("label"))
    labels = labels.checkpoint()
    while True:
        # Neighbours' labels.
        pushed = arcs.join(labels.withColumnRenamed("vertex", "u"), "u").select(
            F.col("v").alias("vertex"), "label"
        )
        merged = labels.unionByName(pushed).groupBy("vertex").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the label of the current label.
        parent = merged.select(F.col("vertex").alias("label"), F.col("label").alias("grand"))
        jumped = merged.join(parent, "label", "left").select(
            "vertex", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "vertex")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("vertex").alias("user_id"), F.col("label").alias("component"), "component_size"
    )
