"""Iterative solver for ``value = constant + weights x value`` over a graph, with both edges and values distributed.

The edges are partitioned once and never reshuffled; each iteration shuffles only the per-node sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.fixed_point import (
    create_graph_session,
    iterate_to_convergence,
)
from creaseline.session import cached, bind_to_session
from creaseline.sources.workspace import checkpoint_with_count, delete_checkpoints


def solve_linear(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-10, max_steps: int = 2000
) -> DataFrame:
    """Solve for each node's ``value``: its constant plus the weighted sum of source values over its incoming edges.

    ``nodes`` has columns (node, constant); ``edges`` has (source, target, weight), with one row per node pair.
    The weights must be small enough for the iteration to converge. Stops when no value changes by more than
    ``tolerance`` (relative for magnitudes above 1), and raises if not converged within ``max_steps``.
    """
    caller_session = nodes.sparkSession
    # A self-loop carries each node's constant and retains nodes that have no other incoming edge.
    self_loops = nodes.selectExpr(
        "node AS source",
        "node AS target",
        "0D AS weight",
        "double(constant) AS constant",
    )
    checkpointed_edges, edge_count = checkpoint_with_count(
        self_loops.union(edges.selectExpr("source", "target", "double(weight)", "NULL"))
    )
    graph_session, num_partitions = create_graph_session(caller_session, edge_count)
    salted_edges = _split_high_degree_nodes(
        bind_to_session(graph_session, checkpointed_edges),
        math.ceil(edge_count / num_partitions / 4),
    ).repartition(num_partitions, "source", "via")

    def propagate_values(values: DataFrame) -> DataFrame:
        messages = salted_edges.join(
            values.hint("shuffle_hash"), F.expr("source = node AND via = relay")
        )
        by_target = messages.groupBy(F.expr("target AS node"), F.expr("at AS relay"))
        return by_target.agg(F.expr("sum(coalesce(constant, weight * value)) AS value"))

    with cached(salted_edges):
        initial_values = salted_edges.filter("constant IS NOT NULL").selectExpr(
            "source AS node", "via AS relay", "constant AS value"
        )
        values = iterate_to_convergence(
            initial_values, propagate_values, tolerance, max_steps
        )
    delete_checkpoints(checkpointed_edges)
    return bind_to_session(caller_session, values.filter("relay = 0").drop("relay"))


def _split_high_degree_nodes(edges: DataFrame, edges_per_relay: int) -> DataFrame:
    """Salt a high-degree node's outgoing edges across relays, one per ``edges_per_relay`` edges, to avoid skew.

    A relay is a node that replicates the original's value. ``via`` is an edge's source relay and ``at`` is its
    target relay, where 0 is the original node. Since ``edges_per_relay`` is a fixed fraction of a task's edges,
    there are only a few high-degree nodes per task, so they are safe to broadcast.
    """
    high_degree_nodes = (
        edges.groupBy("source")
        .agg(F.expr(f"int(ceil(count(*) / {edges_per_relay})) AS relays"))
        .filter("relays > 1")
    )
    salted_edges = edges.join(
        F.broadcast(high_degree_nodes), "source", "left"
    ).selectExpr(
        *edges.columns,
        "if(constant IS NULL AND relays > 1, 1 + pmod(hash(target), relays), 0) AS via",
        "0 AS at",
    )
    relay_edges_expr = "stack(2, 1D, NULL, 0, 0D, 0D, relay) AS (weight, constant, via)"
    relays = high_degree_nodes.selectExpr(
        "source", "explode(sequence(1, relays)) AS relay"
    )
    return salted_edges.union(
        relays.selectExpr("source", "source AS target", relay_edges_expr, "relay AS at")
    )
