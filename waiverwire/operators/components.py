"""Connected components of a graph held as an edge table.

Every node starts by pointing at itself and always points at a node of its own component
that is no larger. In a round each node looks at where its neighbours' pointers lead in two
steps, and takes the smallest of these for itself and for the node it points at. So whole
trees are joined at once, and long chains need few rounds. When nothing changes, all nodes
point at the smallest of their component. Pointers are written to the shared checkpoint
folder every round so that the plan stays short, earlier ones are deleted, and the driver
reads one row per round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waiverwire.steps import Steps


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` (either
    direction is enough, both are used).
    """
    steps = Steps(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = steps.store(both.filter(F.col("src") != F.col("dst")).distinct(), "component-edges")
    pointers = steps.store(nodes.select("node", F.col("node").alias("label"), F.col("node").alias("onward")).distinct(), "component-pointers-0")
    number = 0
    while True:
        offers = both.join(pointers.select(F.col("node").alias("dst"), "onward"), "dst").groupBy(F.col("src").alias("node")).agg(
            F.min("onward").alias("offer"))
        seen = pointers.join(offers, "node", "left").withColumn("offer", F.least("onward", "offer"))
        taken = F.explode(F.array(F.struct("node", "offer", F.col("label").alias("old")),
                                  F.struct(F.col("label").alias("node"), "offer", F.lit(None).alias("old")))).alias("taken")
        labels = steps.store(seen.select(taken).select("taken.*").groupBy("node").agg(
            F.min("offer").alias("label"), F.max("old").alias("old")), f"component-labels-{number}")
        steps.drop(f"component-pointers-{number}")
        if labels.where("label != old").isEmpty():
            steps.drop("component-edges")
            return labels.select("node", "label")
        number += 1
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("onward"))
        pointers = steps.store(labels.select("node", "label").join(onward, "label", "left").select("node", "label", "onward"),
                               f"component-pointers-{number}")
        steps.drop(f"component-labels-{number - 1}")
