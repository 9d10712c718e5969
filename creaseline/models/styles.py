"""Batter scoring profiles (shares of dot balls, fours and sixes), with similarity search and style clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import runs_scored_equals, is_valid_player_id
from creaseline.operators.neighbours import nearest_neighbours
from creaseline.operators.sequences import add_running_totals
from creaseline.sources.workspace import checkpoint_with_count

RUNS_BY_SHARE_COLUMN = {"dot_share": 0, "four_share": 4, "six_share": 6}
MIN_DELIVERIES = 100

# K-means has converged when at most this fraction of batters is reassigned in an iteration.
_CONVERGENCE_THRESHOLD = 0.01


def build_scoring_profiles(
    fact: DataFrame, min_deliveries: int = MIN_DELIVERIES
) -> DataFrame:
    """Compute dot, four and six shares for batters who faced at least ``min_deliveries`` with non-null runs."""
    balls_faced = F.count("*")
    return (
        fact.filter(is_valid_player_id("striker_id") & F.isnotnull("runs_scored"))
        .groupBy(F.col("striker_id").alias("player_id"))
        .agg(
            balls_faced.alias("faced"),
            *(
                (F.count_if(runs_scored_equals(runs)) / balls_faced).alias(name)
                for name, runs in RUNS_BY_SHARE_COLUMN.items()
            ),
        )
        .filter(F.col("faced") >= min_deliveries)
        .drop("faced")
    )


def find_similar_batters(profiles: DataFrame, n: int = 5) -> DataFrame:
    """Return each batter's ``n`` nearest neighbours by scoring profile."""
    return nearest_neighbours(
        profiles, "player_id", list(RUNS_BY_SHARE_COLUMN), n
    ).withColumnRenamed("neighbour", "similar_id")


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    distance_structs = (
        f"({' + '.join(f'pow({name} - {coord:.17e}D, 2)' for name, coord in zip(RUNS_BY_SHARE_COLUMN, centroid, strict=True))} AS squared,"
        f" {cluster_id} AS cluster)"
        for cluster_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(distance_structs)})).cluster")


def assign_style_clusters(
    profiles: DataFrame, k: int = 4, max_iterations: int = 100
) -> DataFrame:
    """Add a k-means ``cluster`` column (0 to ``k - 1``); raise if not converged within ``max_iterations``.

    Centroids are initialised from equal-sized buckets ordered by dot share, which Spark's estimator does not support.
    The result is therefore deterministic, never worse than that bucketing, and low cluster ids mean few dot balls.
    """
    profiles, batter_count = checkpoint_with_count(profiles)
    if not batter_count:
        return profiles.withColumn("cluster", F.lit(0))
    centroid_expr = F.array(*map(F.avg, RUNS_BY_SHARE_COLUMN))
    ranked_df = add_running_totals(
        profiles, [], ["dot_share", "player_id"], rank=F.lit(1)
    )
    bucket_size, remainder = divmod(batter_count, k)
    cutoffs = [bucket * bucket_size + min(bucket, remainder) for bucket in range(1, k)]
    initial_assignment = F.expr(
        " + ".join(["int(false)", *(f"int(rank > {cutoff})" for cutoff in cutoffs)])
    )
    centroids = dict(ranked_df.groupBy(initial_assignment).agg(centroid_expr).collect())

    previous_assignment = F.lit(-1)
    for _ in range(max_iterations):
        assignment = _nearest_centroid(centroids)
        cluster_stats = (
            profiles.groupBy(assignment)
            .agg(centroid_expr, F.count_if(assignment != previous_assignment))
            .collect()
        )
        if (
            sum(reassigned for _, _, reassigned in cluster_stats)
            <= _CONVERGENCE_THRESHOLD * batter_count
        ):
            return profiles.withColumn("cluster", previous_assignment)
        centroids = {cluster_id: centroid for cluster_id, centroid, _ in cluster_stats}
        previous_assignment = assignment
    raise ArithmeticError(f"the clusters did not settle in {max_iterations} passes")
