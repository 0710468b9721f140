"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.support.tables import Workspace
from zonecast.operators.joins import skew_join


def connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    `pairs` is a two-column edge list. Each step is a per-node minimum followed by a join, so no
    task processes all the edges of a high-degree node. Steps repeat until every component is a
    star.
    """
    edges = workspace.store(_orient_edges(pairs))
    while not _is_star_forest(edges):
        # Large star: connect each node's larger neighbours to its smallest neighbour.
        large_star = skew_join(
            edges, _find_min_neighbours(edges), {"root": "node"}, "left"
        )
        large_star = _orient_edges(
            large_star.select("node", F.coalesce("least", "root"))
        )
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        small_star = skew_join(large_star, _find_min_neighbours(large_star), "node")
        small_star = small_star.select(F.explode(F.array("node", "root")), "least")
        edges, previous_edges = workspace.store(_orient_edges(small_star)), edges
        workspace.release(previous_edges)
    return edges


def _orient_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return edges.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).count() == 0
