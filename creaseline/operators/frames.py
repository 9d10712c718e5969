"""DataFrame helpers for unions, repartitioning, deduplication and ranking."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.measures import sum_or_zero
from creaseline.functions.text import quoted
from creaseline.sources.workspace import checkpoint_with_metrics

ROWS_PER_TASK_CONF = "spark.creaseline.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

_SIZING_SAMPLE_FRACTION = 0.01


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def ensure_parallelism(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with too few splits across all cores; a large input is not shuffled.

    Hash-partitions by ``partition_cols`` (default: all). Unlike round-robin, this is deterministic without a sort.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or 2 * rows.rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism, *map(quoted, partition_cols or rows.columns))


def aggregate_in_parts(
    rows: DataFrame, key: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(rows)`` for a high-cardinality grouping by ``key`` and additional columns.

    Spark's partial aggregation would hold each entire input split before the shuffle, so rows are first repartitioned
    by ``key`` to about the task size set by ``ROWS_PER_TASK_CONF``. Only hot keys that exceed that size are aggregated
    map-side. Sampling affects only the partitioning, never the result.
    """
    spark = rows.sparkSession
    key_hash = F.xxhash64(*map(quoted, key))
    samples_per_task = (
        int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
        * _SIZING_SAMPLE_FRACTION
    )
    key_counts = (
        rows.select(key_hash.alias("hash"))
        .sample(_SIZING_SAMPLE_FRACTION, seed=0)
        .groupBy("hash")
        .count()
    )
    [(sample_size, hot_hashes)] = key_counts.agg(
        sum_or_zero("count"),
        F.expr(f"collect_list(if(count > {samples_per_task}, hash, NULL))"),
    ).collect()
    if sample_size <= samples_per_task:
        return aggregate(rows)
    num_partitions = max(
        math.ceil(sample_size / samples_per_task), spark.sparkContext.defaultParallelism
    )
    repartitioned_df = (
        rows.filter(~key_hash.isin(hot_hashes)) if hot_hashes else rows
    ).repartition(num_partitions, *map(quoted, key))
    return (
        aggregate(rows.filter(key_hash.isin(hot_hashes))).union(
            aggregate(repartitioned_df)
        )
        if hot_hashes
        else aggregate(repartitioned_df)
    )


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest row per key by ``order``, which should be unique within a key. Null is a valid key.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    sort_key = f"struct({', '.join(map(quoted, order))})"
    agg_exprs = [
        F.expr(f"max_by({quoted(name)}, {sort_key}) AS {quoted(name)}")
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs).selectExpr(*map(quoted, rows.columns))


def top_n(rows: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows by ``order``, ranked in ``position``. Each task keeps only its local top ``n``."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def first_rows(rows: DataFrame, n: int) -> tuple[DataFrame, int]:
    """Return the first ``n`` rows sorted by all columns from left to right, nulls last, and the total row count.

    A scan of the leading column finds a cutoff value, so only rows up to that cutoff are read in full.
    """
    leading_col = F.col(quoted(rows.columns[0]))
    value_counts, metrics = checkpoint_with_metrics(
        rows.groupBy(leading_col.alias("value")).count(), rows=sum_or_zero("count")
    )
    candidates, cumulative_count = rows, 0
    for value, count in value_counts.dropna().orderBy("value").take(n):
        cumulative_count += count
        if cumulative_count >= n:
            candidates = rows.filter(leading_col <= value)
            break
    return candidates.orderBy(*default_sort_order(rows)).limit(n), metrics["rows"]


def default_sort_order(rows: DataFrame) -> list[Column]:
    """Return an ascending, nulls-last ordering on all columns, since a table has no inherent row order."""
    return [F.asc_nulls_last(quoted(name)) for name in rows.columns]


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], n: int, *order: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order``, ranked in ``position``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= n)
