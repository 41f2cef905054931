"""Connected components of a graph represented as an edge list."""

from itertools import cycle

from pyspark.sql import DataFrame

from leadsieve.functions.expressions import project, aggregate_by
from leadsieve.operators.lookups import lookup_join
from leadsieve.runtime import spill


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, given undirected edges (node, other).

    The root is the smallest node in its component. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and each pass halves long paths.
    """
    edges = project(
        input_edges.filter("node != other"),
        node="greatest(node, other)",
        other="least(node, other)",
    )
    edges = spill(edges.distinct())
    steps = cycle([_large_star, _small_star])
    steps_without_change = 0
    while steps_without_change < 2:
        edges = spill(
            aggregate_by(next(steps)(edges), "node", "other", moved="bool_or(moved)")
        )
        steps_without_change = (
            steps_without_change + 1 if edges.filter("moved").isEmpty() else 0
        )
    return project(edges, "node", root="other")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. Edges point to the smaller node, so local minima have no row."""
    return aggregate_by(edges, "node", smallest="min(other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "other"),
        ["other"],
        ["node"],
    )
    return project(
        joined_df,
        "node",
        other="coalesce(smallest, other)",
        moved="smallest IS NOT NULL",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges, _find_min_neighbours(edges), ["node"], ["other"])
    return project(
        joined_df,
        node="IF(other = smallest, node, other)",
        other="smallest",
        moved="other != smallest",
    )
