"""Exact k-nearest-neighbour search for low-dimensional points, without a cross join.

Points are sorted along a Z-order curve and packed into fixed-size leaves of a bounding-box tree (a packed
R-tree). Each point gets an initial search radius from its own leaf, then traverses the tree with one join
per level, pruning boxes outside that radius. Duplicate points are spread across leaves like any other
points, so group sizes stay bounded on skewed data.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.frames import ensure_parallelism, top_n_per_group
from creaseline.operators.lookup import Lookup, estimate_hash_table_bytes, join_lookups
from creaseline.operators.sequences import add_running_totals
from creaseline.sources.workspace import checkpoint, checkpoint_with_count

_FAN_OUT = 32
_CURVE_BITS = 60


def nearest_neighbours(
    points: DataFrame, key: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``key``, 1-based position, neighbour and Euclidean distance.

    ``key`` must be unique, and coordinates must lie between 0 and 1.
    """
    axes = range(len(coordinates))
    coord_cols = [f"x{axis}" for axis in axes]
    leaf_size = max(_FAN_OUT, k + 1)
    coords_df, point_count = checkpoint_with_count(
        points.select(key, *coordinates).toDF("id", *coord_cols)
    )
    leaves, upper_levels = _build_tree(coords_df, point_count, leaf_size, axes)

    def nearest_in_leaf_sql() -> str:
        squared_distance = _squared_norm(f"member.x{axis} - x{axis}" for axis in axes)
        distances_sql = f"transform(filter(contents, member -> member.id != id), member -> ({squared_distance} AS squared, member.id))"
        return f"slice(sort_array({distances_sql}), 1, {k}) AS closest"

    members_df = ensure_parallelism(leaves.table, "node").selectExpr(
        "node AS leaf", "contents", "inline(contents)"
    )
    own_leaf_df = checkpoint(
        members_df.selectExpr("id", "leaf", *coord_cols, nearest_in_leaf_sql())
    )
    probes_df = own_leaf_df.selectExpr(
        "id",
        "leaf",
        *coord_cols,
        "array_max(closest).squared AS reach",
        f"leaf div {_FAN_OUT ** len(upper_levels)} AS node",
    )
    for level in reversed(upper_levels):
        probes_df = _descend(
            join_lookups(probes_df, level.by("node", contents="contents")), axes
        )
    other_leaves_df = join_lookups(
        probes_df.filter("node != leaf"), leaves.by("node", contents="contents")
    )

    leaf_neighbours_df = own_leaf_df.select("id", "closest").union(
        other_leaves_df.selectExpr("id", nearest_in_leaf_sql())
    )
    candidates_df = leaf_neighbours_df.selectExpr(
        f"id AS {key}", "inline_outer(closest) AS (squared, neighbour)"
    ).dropna()
    nearest_df = top_n_per_group(candidates_df, [key], k, "squared", "neighbour")
    return nearest_df.selectExpr(
        key, "position", "neighbour", "sqrt(squared) AS distance"
    )


def _squared_norm(components: Iterable[str]) -> str:
    return " + ".join(f"({component}) * ({component})" for component in components)


def _build_tree(
    points: DataFrame, point_count: int, leaf_size: int, axes: range
) -> tuple[Lookup, list[Lookup]]:
    """Return lookups for the leaves and each level up to the root; ``contents`` holds a node's points or child boxes."""
    bits = _CURVE_BITS // len(axes)
    cells_df = points.selectExpr(
        "*", *(f"bigint(x{axis} * {2**bits - 1}) AS cell{axis}" for axis in axes)
    )
    interleaved_bits = (
        f"shiftleft(getbit(cell{a}, {b}) + 0L, {b * len(axes) + a})"
        for b in range(bits)
        for a in axes
    )
    z_order_df = cells_df.selectExpr(
        *points.columns, f"{' | '.join(interleaved_bits)} AS curve"
    )
    numbered_df = add_running_totals(z_order_df, [], ["curve", "id"], number=F.lit(1))

    # Merge the remainder into the last leaf so that every bounding box contains more than k points.
    node_count = max(point_count // leaf_size, 1)
    bound_cols = [f"{bound}{axis}" for axis in axes for bound in ("min", "max")]
    level_df = checkpoint(
        numbered_df.groupBy(
            F.expr(f"least((number - 1) div {leaf_size}, {node_count - 1}) AS node")
        ).agg(
            F.collect_list(F.struct(*points.columns)).alias("contents"),
            *(
                F.expr(f"{column[:3]}(x{column[3:]}) AS {column}")
                for column in bound_cols
            ),
        )
    )
    leaves = Lookup(
        level_df,
        "node",
        size_in_bytes=estimate_hash_table_bytes(point_count * len(points.columns)),
    )
    upper_levels = []
    while node_count > 1:
        level_df = level_df.groupBy(F.expr(f"node div {_FAN_OUT} AS node")).agg(
            F.collect_list(F.struct("node", *bound_cols)).alias("contents"),
            *(F.expr(f"{column[:3]}({column}) AS {column}") for column in bound_cols),
        )
        upper_levels.append(
            Lookup(
                level_df,
                "node",
                size_in_bytes=estimate_hash_table_bytes(
                    node_count * (1 + len(bound_cols))
                ),
            )
        )
        node_count = math.ceil(node_count / _FAN_OUT)
    return leaves, upper_levels


def _descend(probes_df: DataFrame, axes: range) -> DataFrame:
    """Descend one level, expanding each probe into the child boxes that could contain a closer point.

    The box with the smallest maximum distance is guaranteed to have enough points within that distance,
    which tightens the search radius for all other boxes.
    """
    min_dist_sq = _squared_norm(
        f"greatest(box.min{axis} - x{axis}, x{axis} - box.max{axis}, 0D)"
        for axis in axes
    )
    max_dist_sq = _squared_norm(
        f"greatest(x{axis} - box.min{axis}, box.max{axis} - x{axis})" for axis in axes
    )
    point_cols = ["id", "leaf", *(f"x{axis}" for axis in axes)]
    return (
        probes_df.selectExpr(
            *point_cols,
            "reach",
            f"filter(contents, box -> {min_dist_sq} < reach) AS boxes",
        )
        .selectExpr(
            "*",
            f"array_min(transform(boxes, box -> ({max_dist_sq} AS far, box.node))) AS best",
        )
        .selectExpr(*point_cols, "reach", "best", "explode_outer(boxes) AS box")
        .filter(f"box.node = best.node OR {min_dist_sq} < best.far")
        .selectExpr(
            *point_cols,
            "if(box.node = best.node, reach, least(reach, best.far)) AS reach",
            "box.node",
        )
    )
