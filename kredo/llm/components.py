"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kredo.sources.sinks import store


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``edges`` holds undirected links in the columns ``a`` and ``b``. The result
    has ``node`` and ``component``; a node without links, or one that is itself
    the smallest of its component, has no row. Links with a null end, links from
    a node to itself and repeated links change nothing.

    Every pass hangs each node's neighbours onto its smallest neighbour, first
    upwards and then downwards, until every component is a star. Nodes with very
    many links only ever meet a partially aggregated minimum and a join that
    adaptive execution can split. Each pass is written to the shared folder, so
    the plan stays short and a lost executor costs one pass.
    """
    links = (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low")))
             .distinct())
    links = store(links, "component_links")
    while not _only_stars(links):
        links = store(_hang_down(_hang_up(links)), "component_links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _only_stars(links: DataFrame) -> bool:
    ends = links.select("high", "low").select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("low").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")),
    )).alias("end")).select("end.*")
    roles = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return roles.where((F.col("below") > 1) | (F.col("below") > 0) & (F.col("above") > 0)).isEmpty()


def _hang_up(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _hang_down(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    ends = links.join(least, "high").select(
        F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return ends.where("high > low").distinct()
