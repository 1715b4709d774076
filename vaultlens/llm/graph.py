"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.sources.workspace import materialize


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns node and component.

    ``edges`` has two columns of 64-bit numbers, ``a`` and ``b``. Each round every node joins its
    first neighbour in an order that changes after round one (by number, which settles stars
    around their smallest node at once, then by hash, which shortens long chains), and edges
    inside a merged node disappear. The graph shrinks by a share each round, and only its
    counts reach the driver. NULL ends and loops are ignored.
    """
    edges = edges.where("a != b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    edges = materialize(edges)
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root"))
    order = F.lit(0)
    while not edges.isEmpty():
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        first = F.least(F.min(F.struct(F.xxhash64("b") * order, "b")), F.struct(F.xxhash64("a") * order, F.col("a").alias("b")))
        parents = materialize(ends.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.col("first.b").alias("parent")))
        nodes = materialize(
            nodes.join(parents.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        )
        edges = materialize(
            edges.join(parents.toDF("a", "pa"), "a").join(parents.toDF("b", "pb"), "b").where("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct()
        )
        order = F.lit(1)
    smallest = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "root").select("node", "component")
