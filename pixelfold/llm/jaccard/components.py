"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019). No task has to hold a whole component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.sources.tables import Store


def find_connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to ``root``, the smallest node in its component.

    Roots have no output row. Each iteration makes every node's smallest neighbour its parent and moves edge endpoints
    up to their parents. This roughly halves every path, until the graph is a star forest.
    """
    edges = store(_orient_edges(edge_list, *edge_list.columns))
    while not _is_star_forest(edges):
        parents = store(edges.groupBy("node").agg(F.min("lower").alias("hook")))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("lower", "lower_hook"), "lower", "left"
        )
        upper_endpoint = F.when(
            F.col("lower") == F.col("hook"), F.col("node")
        ).otherwise(F.col("hook"))
        edges = store(
            _orient_edges(
                edges_with_parents, upper_endpoint, F.coalesce("lower_hook", "lower")
            ).distinct()
        )
    return edges.distinct().toDF("node", "root")


def _orient_edges(edges: DataFrame, *endpoints: Column | str) -> DataFrame:
    return edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("lower")
    ).where("node > lower")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one parent, treating the lower endpoint of each edge as its own parent."""
    parents = edges.select(F.explode(F.array("node", "lower")).alias("end"), "lower")
    return (
        not parents.groupBy("end")
        .agg((F.min("lower") < F.max("lower")).alias("forks"))
        .where("forks")
        .count()
    )
