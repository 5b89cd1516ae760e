"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: every vertex repeatedly takes the
smallest label among itself and its neighbours, then the label of its label.
Each round is a join and an aggregate; the labels are checkpointed to the
shared checkpoint folder every round so lineage stays short and a lost
executor costs at most one round. Rounds stop when no label changes, with no
cap on their number: pointer jumping halves label chains each round, so long
paths still finish in a logarithmic number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscan.session import checkpoint_dir


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex (column ``id``) with the smallest id in its component.

    ``edges`` holds (src, dst) pairs of ids; direction does not matter.
    Returns (id, component).
    """
    checkpoint_dir(vertices.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = vertices.select("id", F.col("id").alias("label")).distinct().checkpoint(eager=True)
    while True:
        offered = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label"
        )
        spread = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("label"))
        jumped = (
            spread.alias("a")
            .join(spread.alias("b"), F.col("a.label") == F.col("b.id"), "left")
            .select(F.col("a.id").alias("id"), F.least(F.col("a.label"), F.col("b.label")).alias("label"))
        ).checkpoint(eager=True)
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "id")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    return labels.select("id", F.col("label").alias("component"))
