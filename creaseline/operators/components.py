"""Connected components by iterative contraction, in a logarithmic number of passes regardless of graph diameter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.sources.workspace import (
    checkpoint,
    checkpoint_with_count,
    delete_checkpoints,
)

# Reusing node ranks for a few passes lets hubs form; reseeding breaks up chains that contract slowly.
_PASSES_PER_SEED = 3


def find_member_components(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Find the connected components of members that share a group, directly or transitively.

    Returns each distinct non-null member with ``component`` (the minimum member of its component) and
    ``component_size``. Each group's members are linked to a single hub to avoid pairwise edges.
    """
    valid_df = memberships.filter(F.isnotnull(member_col))
    hubs = Lookup.saved(
        valid_df.groupBy(*group_cols).agg(F.min(member_col).alias("hub")), *group_cols
    )
    edges = join_lookups(valid_df, hubs.by(*group_cols, hub="hub")).selectExpr(
        f"{member_col} AS a", f"coalesce(hub, {member_col}) AS b"
    )
    roots = _find_roots(checkpoint(edges.distinct()))
    components = roots.groupBy("root").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    labelled_df = join_lookups(
        roots,
        Lookup.saved(components, "root").by(
            "root", component="first", component_size="size"
        ),
    )
    return labelled_df.selectExpr(
        f"node AS {member_col}", "component", "component_size"
    )


def connected_components(edges: DataFrame) -> Lookup:
    """Return a lookup from each ``node`` in the edges (a, b) to ``component``, its minimum reachable node.

    Self-loops and edges with a null endpoint are ignored.
    """
    edges, edge_count = checkpoint_with_count(edges.select("a", "b").filter("a != b"))
    if edge_count == 0:
        return Lookup(
            edges.selectExpr("a AS node", "b AS component").limit(0),
            "node",
            size_in_bytes=0,
        )
    roots = _find_roots(edges)
    min_nodes = Lookup.saved(
        roots.groupBy("root").agg(F.min("node").alias("first")), "root"
    )
    return Lookup.saved(
        join_lookups(roots, min_nodes.by("root", component="first")).drop("root"),
        "node",
    )


def _hash_rank(node_col: str, pass_index: int) -> str:
    return f"xxhash64({pass_index // _PASSES_PER_SEED}, {node_col})"


def _find_roots(edges: DataFrame) -> DataFrame:
    """Assign each node in the checkpointed edges (a, b) a ``root`` that uniquely identifies its component.

    Each pass contracts every node into its lowest-ranked neighbour and deduplicates the remaining edges. The first
    pass ranks nodes by value, so any star centred on its minimum member is resolved immediately.
    """
    parent_lookups: list[Lookup] = []
    edge_count = None
    while edge_count != 0:
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        parent_expr = (
            f"min_by(other, {_hash_rank('other', len(parent_lookups))})"
            if parent_lookups
            else "min(other)"
        )
        parents = Lookup.saved(
            neighbours.groupBy("node").agg(F.expr(f"{parent_expr} AS root")), "node"
        )
        parent_lookups.append(parents)
        relabelled_edges = join_lookups(
            edges, parents.by("a", x="root"), parents.by("b", y="root")
        ).filter("x != y")
        contracted_edges = relabelled_edges.selectExpr(
            "least(x, y) AS a", "greatest(x, y) AS b"
        ).distinct()
        contracted_edges, edge_count = checkpoint_with_count(contracted_edges)
        delete_checkpoints(edges)
        edges = contracted_edges
    delete_checkpoints(edges)

    roots = parent_lookups.pop()
    for parents in reversed(parent_lookups):
        joined_df = join_lookups(parents.table, roots.by("root", later="root"))
        roots = Lookup(
            joined_df.selectExpr("node", "coalesce(later, root) AS root"),
            "node",
            size_in_bytes=parents.size,
        )
    return roots.table
