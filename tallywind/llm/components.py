"""Connected components: an in-memory union-find for small graphs, and a distributed algorithm."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.llm.corpus import settle


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a union-find forest where ``roots[i]`` is the minimum of ``i``'s set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` in an edge list with columns ``a`` and ``b``.

    A component is labelled with the id of one of its nodes. Each iteration maps every node to the
    node with the lowest random priority among itself and its neighbours, then contracts the edges
    accordingly. This eliminates a constant fraction of the nodes per iteration, even on a long
    chain. High-degree nodes are handled by map-side aggregation and Spark's skew join.
    """
    edges = settle(_deduplicate_edges(edges))
    mappings = []
    while not edges.isEmpty():
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        priority_a, priority_b = (
            F.xxhash64(F.lit(len(mappings)), column) for column in "ab"
        )
        preferred_node = F.when(priority_a <= priority_b, F.col("a")).otherwise(
            F.col("b")
        )
        component = F.min_by(preferred_node, F.least(priority_a, priority_b)).alias(
            "component"
        )
        mapping = settle(endpoints.groupBy("node").agg(component))
        edges = settle(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
        mappings.append(mapping)
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter("a < b").distinct()


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    joined = df.join(mapping.toDF(column, "group"), column, "left")
    return joined.withColumn(column, F.coalesce("group", column)).select(*df.columns)
