"""Distributed connected components for graphs too large for a single machine.

The large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and
beyond" (2014), turn every component into a star around its smallest node in a logarithmic number of
iterations. Both use an aggregation and a join, so no task collects a high-degree node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.operators.skew import salted_join
from mansard.scratch import replace_staged, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node except the smallest in each component.

    ``edges`` has two columns of the same type. Direction, duplicates and self-loops are ignored.
    """
    src_col, dst_col = edges.columns
    edges = stage(
        _deduplicate_edges(
            edges.select(F.greatest(src_col, dst_col), F.least(src_col, dst_col))
        )
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = replace_staged(_deduplicate_edges(step(edges)), edges)
    return edges.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("high", "low").filter(F.col("high") != F.col("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left", spread_by=["high"])
    return joined.select("high", F.coalesce("least", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"], spread_by=["low"])
    src_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(src_node, "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    endpoints_by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy(
        "node"
    )
    is_violation = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints_by_node.agg(is_violation.alias("tangled")).filter("tangled").isEmpty()
    )
