"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farecast.session import materialize


def thin_out(edges: DataFrame) -> DataFrame:
    """Edges ``node, near`` that connect the same nodes, never more of them.

    Each node stays tied to its smallest neighbour only, and its other smaller neighbours are tied
    to that one. The neighbours of a dense group are much the same, so most of its edges coincide.
    """
    down = edges.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    down = down.withColumn("least", F.min("near").over(Window.partitionBy("node")))
    return down.select(F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near")).alias("node"),
                       F.col("least").alias("near")).distinct()


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge; a component is named by its smallest node.

    Each round gives a node the smallest label among itself, its neighbours and its
    label's own label, so long chains shorten by half. A round's labels are written
    to shared storage, which keeps plans short and lets work survive a lost executor.
    """
    spark = edges.sparkSession
    one_way = edges.select(F.col(first).alias("node"), F.col(second).alias("near"))
    one_way = thin_out(thin_out(one_way))
    both = one_way.union(one_way.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct()
    links = materialize(both, spark, "component_links")
    labels = links.groupBy("node").agg(F.least("node", F.min("near")).alias("component"))
    labels = materialize(labels.withColumn("changed", F.lit(True)), spark, "component_labels")
    while not labels.where("changed").isEmpty():
        known = labels.select("node", "component")
        around = (links.join(known.select(F.col("node").alias("near"), "component"), "near")
                  .groupBy("node").agg(F.min("component").alias("around")))
        above = known.select(F.col("node").alias("component"), F.col("component").alias("above"))
        best = F.least("component", "around", "above")
        labels = (known.join(around, "node").join(above, "component")
                  .select("node", best.alias("component"), (best < F.col("component")).alias("changed")))
        labels = materialize(labels, spark, "component_labels")
    return labels.select("node", "component")
