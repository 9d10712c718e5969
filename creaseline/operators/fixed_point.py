"""Fixed-point iteration over the nodes of a graph, with both edges and values distributed.

Plain iteration converges slowly on graphs with loosely connected parts, so every few iterates are combined into
the estimate with the smallest residual (restarted Anderson acceleration). This only requires collecting a
small Gram matrix to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators.frames import union_all
from creaseline.session import create_sibling_session
from creaseline.sources.workspace import checkpoint_with_metrics, delete_checkpoints

# The minimum justifies a task's startup overhead; the maximum keeps its join in memory.
MIN_EDGES_PER_TASK = 100_000
MAX_EDGES_PER_TASK = 5_000_000

_STEPS_PER_JOB = 8
_STEP_PAIRS = list(combinations_with_replacement(range(_STEPS_PER_JOB), 2))


def create_graph_session(
    spark: SparkSession, edge_count: int
) -> tuple[SparkSession, int]:
    """Return a session with fixed shuffle partitioning sized for ``edge_count``, and its partition count.

    AQE is disabled because coalescing partitions would reshuffle the edges on every iteration.
    """
    usable_cores = min(
        math.ceil(edge_count / MIN_EDGES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = max(usable_cores, math.ceil(edge_count / MAX_EDGES_PER_TASK), 2)
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return create_sibling_session(spark, conf_overrides), num_partitions


def iterate_to_convergence(
    values: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int,
    reach: float = math.inf,
) -> DataFrame:
    """Apply ``step_fn`` to ``values`` (key columns plus ``value``) until convergence.

    Stops when no value changes by more than ``tolerance`` (relative for magnitudes above 1), and raises
    ``ArithmeticError`` if not converged within ``max_steps``. For a nonlinear ``step_fn``, ``reach`` limits how far
    an estimate may extrapolate beyond the last iterate.
    """
    key = [name for name in values.columns if name != "value"]
    stale_checkpoints: list[DataFrame] = []
    for _ in range(0, max_steps, _STEPS_PER_JOB):
        iterates_df, gram_matrix, max_residual = _run_steps(values, step_fn, key)
        delete_checkpoints(*stale_checkpoints)
        if max_residual <= tolerance:
            return iterates_df.selectExpr(*key, f"v{_STEPS_PER_JOB} AS value")
        mixing_weights = enumerate(_compute_mixing_weights(gram_matrix), start=1)
        correction = F.expr(
            " + ".join(
                f"(v{i} - v{_STEPS_PER_JOB}) * {weight:.17e}D"
                for i, weight in mixing_weights
            )
        )
        estimate = F.col(f"v{_STEPS_PER_JOB}") + F.greatest(
            F.least(correction, F.lit(reach)), F.lit(-reach)
        )
        values, stale_checkpoints = iterates_df.select(*key, estimate.alias("value")), [
            iterates_df
        ]
    raise ArithmeticError(f"no convergence in {max_steps} steps")


def _run_steps(
    values: DataFrame, step_fn: Callable[[DataFrame], DataFrame], key: list[str]
) -> tuple[DataFrame, np.ndarray, float]:
    """Run a batch of unaccelerated steps in one job and pivot the iterates into columns ``v0``, ``v1``, etc.

    Also returns the Gram matrix of the relative residuals and the last step's maximum residual.
    """
    iterates = [values]
    for _ in range(_STEPS_PER_JOB):
        # A lazy checkpoint triggers no job, but gives every step the same small plan so generated code is reused.
        iterates.append(step_fn(iterates[-1]).checkpoint(eager=False))
    history_df = union_all(
        df.selectExpr("*", f"{i} AS step") for i, df in enumerate(iterates)
    )

    pivot_exprs = [
        f"sum(if(step = {i}, value, 0D)) AS v{i}" for i in range(len(iterates))
    ]
    residuals = [
        f"((v{i + 1} - v{i}) / greatest(abs(v{_STEPS_PER_JOB}), 1))"
        for i in range(_STEPS_PER_JOB)
    ]
    iterates_df, metrics = checkpoint_with_metrics(
        history_df.groupBy(*key).agg(*map(F.expr, pivot_exprs)),
        products=F.expr(
            f"array({', '.join(f'sum({residuals[i]} * {residuals[j]})' for i, j in _STEP_PAIRS)})"
        ),
        change=F.expr(f"coalesce(max(abs({residuals[-1]})), 0)"),
    )
    gram_matrix = np.zeros((_STEPS_PER_JOB, _STEPS_PER_JOB))
    for (i, j), inner_product in zip(_STEP_PAIRS, metrics["products"], strict=True):
        gram_matrix[i, j] = gram_matrix[j, i] = inner_product
    return iterates_df, gram_matrix, metrics["change"]


def _compute_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the Anderson mixing weights, which sum to 1 and minimise the combined residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms)
    weights = (
        np.linalg.solve(cosines + 1e-13 * np.eye(_STEPS_PER_JOB), 1 / norms) / norms
    )
    return (weights / weights.sum()).tolist()
