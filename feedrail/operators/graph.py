"""Connected components of an edge list too large for one machine.

Alternates the large-star and small-star steps: each rewires edges towards
the smallest neighbour, so that every component ends as a star around its
smallest node after a logarithmic number of rounds, whatever its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrail.session import scratch_path


def _stored(edges: DataFrame) -> DataFrame:
    """Write a round's edges to the shared folder, which cuts the lineage."""
    path = scratch_path(edges.sparkSession, "components")
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return (both.where("v > u").join(least, "u").where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Expects every edge to point from its larger node ``u`` to its smaller node ``v``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.withColumnRenamed("m", "v").unionByName(moved).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label the nodes of undirected ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component`` (the smallest node reachable) for every
    node that has an edge to another node. Self-loops, repeated edges and
    edges with a NULL end are ignored; no edges give an empty result.
    """
    edges = _stored(edges.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        edges = _stored(_small_star(_large_star(edges)))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
