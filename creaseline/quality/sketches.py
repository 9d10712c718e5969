"""Approximate profiling for very large tables. Each is scanned once, and only fixed-size sketches are shuffled.

Sketches are merged in two stages so that no single task has to read a sketch from every input split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.text import literal, quoted
from creaseline.operators.frames import ensure_parallelism, union_all
from creaseline.session import create_local_frame

_MERGE_GROUP = "spark_partition_id() % 256 AS _merge_group"

# 2 ** 14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_distinct_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact non-null count and a HyperLogLog distinct count estimate per table and column."""
    sketch_dfs = []
    for name, df in dfs.items():
        column_exprs = []
        for column, dtype in df.dtypes:
            expr = quoted(column)
            # Hash other types, because the sketch supports only a few and ignores empty strings.
            sketch_input = (
                expr
                if dtype in ("int", "bigint")
                else f"CASE WHEN {expr} IS NOT NULL THEN xxhash64({expr}) END"
            )
            column_exprs.append(
                f"named_struct('column_name', {literal(column)}, 'n_values', count({expr}), "
                f"'sketch', hll_sketch_agg({sketch_input}, {_REGISTER_BITS}))"
            )
        agg_expr = F.expr(f"array({', '.join(column_exprs)}) AS columns")
        partial_df = (
            ensure_parallelism(df)
            .selectExpr("*", _MERGE_GROUP)
            .groupBy("_merge_group")
            .agg(agg_expr)
        )
        sketch_dfs.append(
            partial_df.selectExpr(f"{literal(name)} AS dataset", "inline(columns)")
        )
    # An empty table produces no groups, so add a zero-count placeholder row for every column.
    placeholder_rows = [
        (name, column, 0, None) for name, df in dfs.items() for column in df.columns
    ]
    schema = "dataset string, column_name string, n_values bigint, sketch binary"
    return (
        union_all(
            [
                *sketch_dfs,
                create_local_frame(
                    sketch_dfs[0].sparkSession, placeholder_rows, schema
                ),
            ]
        )
        .groupBy("dataset", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return the non-null values that occur in at least ``min_support`` of the rows, with estimated counts.

    A frequent-items sketch with k counters has a maximum error of 3.5 / k of the row count. It is sized to keep
    the error below a quarter of ``min_support``, and the reporting threshold is three quarters of ``min_support``.
    Every value that reaches ``min_support`` is therefore reported, and none below half of it.
    """
    max_items_tracked = int(16 / min_support)
    top_k = int(2 / min_support)
    partial_df = (
        df.selectExpr(*map(quoted, columns), _MERGE_GROUP)
        .groupBy("_merge_group")
        .agg(
            F.count("*").alias("_rows"),
            *(
                F.expr(
                    f"approx_top_k_accumulate({quoted(c)}, {max_items_tracked}) AS {quoted(c)}"
                )
                for c in columns
            ),
        )
    )
    # Group by a constant so that an empty table yields no row, rather than an empty sketch with no item type.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.sum("_rows").alias("_rows"),
        *(
            F.expr(
                f"approx_top_k_combine({quoted(c)}, {max_items_tracked}) AS {quoted(c)}"
            )
            for c in columns
        ),
    )
    result_type = "array<struct<value: string, approx_rows: bigint>>"
    top_k_exprs = (
        f"{literal(c)}, cast(approx_top_k_estimate({quoted(c)}, {top_k}) AS {result_type})"
        for c in columns
    )
    return (
        merged_df.selectExpr(
            "_rows",
            f"stack({len(columns)}, {', '.join(top_k_exprs)}) AS (column_name, top)",
        )
        .selectExpr("_rows", "column_name", "inline(top)")
        .filter(f"value IS NOT NULL AND approx_rows >= {0.75 * min_support} * _rows")
        .drop("_rows")
    )
