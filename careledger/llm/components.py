"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps grows with the logarithm of a component's size, regardless of its diameter. Neighbourhoods are
only aggregated and joined, never collected, so even a node adjacent to a third of the graph is supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from careledger.llm.corpus import store


def _select_edges(df: DataFrame, node_col: str, other_col: str) -> DataFrame:
    return df.select(col(node_col).alias("node"), col(other_col).alias("other"))


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `other`, dropping self-loops and duplicates."""
    oriented_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return oriented_edges.filter(col("node") != col("other")).distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given `node`-`other` edges, label each non-root `node` with the smallest reachable node as its `component`."""
    edges = store(to_undirected_edges(input_edges), "edges")
    while True:
        endpoints = edges.unionByName(_select_edges(edges, "other", "other"))
        node_stats = store(
            endpoints.groupBy("node").agg(
                F.min("other").alias("least"), count("*").alias("degree")
            ),
            "ends",
        )
        if node_stats.filter(
            (col("least") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return edges.withColumnRenamed("other", "component")
        large_star_edges = _select_edges(
            edges.join(node_stats.withColumnRenamed("node", "other"), "other"),
            "node",
            "least",
        )
        large_star_edges = store(large_star_edges.distinct(), "edges")
        with_min_neighbour = large_star_edges.join(
            store(
                large_star_edges.groupBy("node").agg(F.min("other").alias("least")),
                "ends",
            ),
            "node",
        )
        small_star_edges = with_min_neighbour.select(
            explode(array("node", "other")).alias("end"), "least"
        )
        edges = store(
            to_undirected_edges(_select_edges(small_star_edges, "end", "least")),
            "edges",
        )
