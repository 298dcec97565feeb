"""Connected components of links, however long their chains."""

from __future__ import annotations

import posixpath
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, path: str) -> DataFrame:
    """``node, class`` for every end of a link ``(a, b)``; a class is named by its least node.

    Alternates between joining each node's larger neighbours, and its smaller
    ones, to its least neighbour. Both only ever shorten paths, so a chain of n
    links takes about log n rounds. Each round is written under ``path``, a new
    folder in shared storage, so that a lost executor costs one round at most.
    A link of a node with itself, or with null, must not be given.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("class")).distinct()
    for turn in count():
        folder = posixpath.join(path, str(turn))
        edges.write.parquet(folder)
        edges = links.sparkSession.read.schema(edges.schema).parquet(folder)
        if _settled(edges):
            return edges
        both = edges.unionByName(edges.select(F.col("class").alias("node"), F.col("node").alias("class")))
        least = both.groupBy("node").agg(F.least("node", F.min("class")).alias("least"))
        large = both.where("class > node").join(least, "node").select(F.col("class").alias("node"), "least")
        large = large.where("node != least").distinct().toDF("node", "class")
        least = large.groupBy("node").agg(F.min("class").alias("least"))
        small = large.join(least, "node")
        moved = small.select(F.col("class").alias("node"), F.col("least").alias("class")).where("node != class")
        kept = least.select("node", F.col("least").alias("class"))
        edges = moved.unionByName(kept).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one class, and no class is itself a node."""
    ends = edges.select("node", F.lit(1).alias("uses")).unionByName(
        edges.select(F.col("class").alias("node"), F.lit(0).alias("uses"))
    )
    uses = ends.groupBy("node").agg(F.sum("uses").alias("as_node"), F.min("uses").alias("least"))
    return uses.where("as_node > 1 OR (as_node = 1 AND least = 0)").isEmpty()
