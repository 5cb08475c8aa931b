"""Connected components of a graph represented as a DataFrame of edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickflow.operators.joins import lookup_join
from tickflow.sources.scratch import materialize


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the lowest node id in its connected component."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        src_root, dst_root = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to a representative node that identifies its ``component``.

    Each round merges every node into the lowest-ranked of itself and its neighbours, until no edges remain.
    With a random ranking, this contracts any graph by a constant factor in expectation (Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020). Each ranking is used for two rounds, enough
    to collapse a star graph of any size. The first ranking is the nodes' natural order, so stars centred on
    their lowest node take one round.
    """
    edges = materialize(edges.select("a", "b"))
    merge_maps = [materialize(_find_merge_targets(edges, ranking=0))]
    while not (edges := materialize(_contract_edges(edges, merge_maps[-1]))).isEmpty():
        merge_maps.append(
            materialize(_find_merge_targets(edges, ranking=len(merge_maps) // 2))
        )

    components = merge_maps.pop().withColumnRenamed("target", "component")
    for merge_map in reversed(merge_maps):
        target_components = components.withColumnRenamed("node", "target")
        joined = lookup_join(merge_map, target_components, ["target"], "node", "left")
        components = joined.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return components


def _find_merge_targets(edges: DataFrame, ranking: int) -> DataFrame:
    target_expr = (
        f"min(struct(xxhash64({ranking}, other), other)).other"
        if ranking
        else "min(other)"
    )
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, b, b, a) AS (node, other)")
        .groupBy("node")
        .agg(expr(target_expr).alias("target"))
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined = lookup_join(
            edges,
            merge_map.withColumnRenamed("node", endpoint),
            [endpoint],
            other_endpoint,
        )
        edges = joined.selectExpr(f"target AS {endpoint}", other_endpoint)
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
