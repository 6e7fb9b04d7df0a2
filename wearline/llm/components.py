"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearline.frames import aggregate, project
from wearline.llm.joins import attach
from wearline.session import checkpointed


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    summary = aggregate(
        edges,
        ["node"],
        smallest="least(node, min(neighbour))",
        n_smaller="count_if(neighbour < node)",
        group_size="count(*)",
    )
    return checkpointed(summary)


def smallest_reachable(pairs: DataFrame) -> DataFrame:
    """Given edges between ids `a` and `b`, return each non-root `node` with its `root`.

    The root is the smallest id in the component. The iteration count is logarithmic in component
    size, the edge count never grows, and the edges of high-degree nodes are spread across tasks.
    """
    # Direct each edge from the larger id to the smaller id.
    edges = project(
        pairs.filter("a <> b"), node="greatest(a, b)", neighbour="least(a, b)"
    )
    while True:
        edges = checkpointed(edges.distinct())
        reversed_edges = project(edges, node="neighbour", neighbour="node")
        neighbourhoods = _summarize_neighbourhoods(edges.unionByName(reversed_edges))
        if neighbourhoods.filter("n_smaller > 0 AND group_size > 1").isEmpty():
            return project(edges, "node", root="neighbour")

        # Link larger neighbours to the minimum id (large-star), then the rest (small-star).
        large_star = attach(
            reversed_edges, neighbourhoods, "node", spread_by="neighbour"
        )
        edges = project(large_star, node="neighbour", neighbour="smallest")
        small_star = attach(
            edges, _summarize_neighbourhoods(edges), "node", spread_by="neighbour"
        )
        source_expr = "IF(neighbour = smallest, node, neighbour)"
        edges = project(small_star, node=source_expr, neighbour="smallest")
