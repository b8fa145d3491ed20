"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is linked to, for every node that is not its own root.

    `links` has two columns of comparable, non-null values.  Each round links
    every larger neighbour of a node to the node's smallest neighbour, then
    every node's neighbours to each other's smallest, until only stars are left.
    A node with very many links costs no more memory than others, as groups
    are only aggregated and joined.  Rounds end in a checkpoint, so a lost
    executor doesn't repeat earlier ones.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")) \
        .where("node <> root").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select(F.col("node").alias("_node"), F.least("node", "least").alias("least"))
        edges = both.where(F.col("root") > F.col("node")).join(least, F.col("node") == F.col("_node")) \
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        joined = edges.join(least.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"))
        edges = joined.select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
        )).alias("link")).select("link.*").where("node <> root").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
