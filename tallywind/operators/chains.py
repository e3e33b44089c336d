"""Root resolution for chains of parent-child links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.operators.joins import union_all
from tallywind.sources.scratch import materialize


def resolve_roots(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of every ``node`` whose parent chain reaches a root.

    ``edges`` has the columns ``node`` and ``parent``, each of which must be unique. ``roots`` has
    the column ``root``. Cycles and chains that do not reach a root are excluded.

    Uses pointer jumping: each iteration points unresolved nodes at their ancestor's ancestor, so a
    chain of length n takes about log2(n) iterations, each writing only the updated nodes.
    Unresolved nodes never share an ancestor, so there are no hot join keys.
    """
    updated = materialize(
        edges.join(roots, F.col("parent") == F.col("root"), "left").selectExpr(
            "node", "parent AS ancestor", "1 AS depth", "root IS NOT NULL AS resolved"
        )
    )
    resolved = [updated.filter("resolved")]
    while _needs_another_pass(updated):
        unresolved = updated.filter("NOT resolved")
        updated = materialize(
            _jump_pointers(unresolved, union_all([*resolved, unresolved]))
        )
        resolved.append(updated.filter("resolved"))
    return union_all(resolved).selectExpr("node", "ancestor AS root", "depth")


def _needs_another_pass(updated: DataFrame) -> bool:
    """Return whether the last iteration resolved some nodes but not all.

    If it resolved none, the remaining nodes cannot reach a root.
    """
    return bool(updated.agg(F.bool_or("resolved") & ~F.bool_and("resolved")).first()[0])


def _jump_pointers(unresolved: DataFrame, nodes: DataFrame) -> DataFrame:
    """Point each node at its ancestor's ancestor, dropping nodes whose ancestor is unknown."""
    descendants = unresolved.alias("below")
    ancestors = nodes.alias("above")
    return descendants.join(
        ancestors, F.expr("below.ancestor = above.node")
    ).selectExpr(
        "below.node",
        "above.ancestor",
        "below.depth + above.depth AS depth",
        "above.resolved",
    )
