"""Window computations over groups that may be too large for a single task.

A standard window sends an entire group to one task. These operators first range-partition the rows
into evenly sized slices. The window then runs per group within each slice, and only per-slice
aggregates are carried forward to later slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.sources.workspace import checkpoint

_SLICE = "_slice"
_BLOCK_ROWS = 10_000


def _assign_slices(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign slice IDs by range partitioning. Range boundaries are sampled, so checkpoint to keep them stable."""
    return checkpoint(
        rows.repartitionByRange(*group, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )


def _join_carryover(
    rows: DataFrame, carryover_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Broadcast-join carryover from earlier slices. Only a slice's first group can have any, so at most one row each."""
    return rows.join(F.broadcast(carryover_df), [*group, _SLICE], "left")


def add_running_totals(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], **values: Column | str
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``values``.

    ``order`` should be unique within a group; group columns and values must not be null.
    """
    sliced_df = _assign_slices(rows, group, order)
    running_window = (
        Window.partitionBy(*group, _SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carryover_window = (
        Window.partitionBy(*group)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        sliced_df.groupBy(*group, _SLICE)
        .agg(
            *(
                F.sum(F.sum(value)).over(carryover_window).alias(f"_carried_{name}")
                for name, value in values.items()
            )
        )
        .dropna()
    )
    local_totals_df = sliced_df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in values.items()}
    )
    return _join_carryover(local_totals_df, carryover_df, group).selectExpr(
        *rows.columns,
        *(f"{name} + coalesce(_carried_{name}, 0) AS {name}" for name in values),
    )


def add_rolling_totals(
    rows: DataFrame, group: Sequence[str], number: str, length: int, **values: str
) -> DataFrame:
    """Add a rolling sum over the current and ``length - 1`` preceding rows for each entry in ``values``.

    ``number`` must name a column of consecutive row numbers within each group. Rows are summed in blocks of
    bounded size, with each block's trailing rows replicated into the next to complete its windows.
    """
    block_size = max(_BLOCK_ROWS, length)
    block_id_sql = f"{number} div {block_size}"
    replicated_df = rows.selectExpr(
        "*",
        f"explode(sequence({block_id_sql}, ({number} + {length - 1}) div {block_size})) AS _block",
    )
    rolling_window = (
        Window.partitionBy(*group, "_block").orderBy(number).rowsBetween(1 - length, 0)
    )
    totals_df = replicated_df.withColumns(
        {name: F.sum(value).over(rolling_window) for name, value in values.items()}
    )
    return totals_df.filter(f"_block = {block_id_sql}").drop("_block")


def number_runs(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``, a 1-based ID per group for each run of consecutive rows with the same non-null ``value``."""
    slice_window = Window.partitionBy(*group, _SLICE).orderBy(*order)
    is_run_start = (~F.lag(value).over(slice_window).eqNullSafe(F.col(value))).cast(
        "int"
    )
    local_runs_df = (
        _assign_slices(rows, group, order)
        .withColumn("_starts", is_run_start)
        .withColumn(name, F.sum("_starts").over(slice_window))
    )

    slice_summary_df = local_runs_df.groupBy(*group, _SLICE).agg(
        F.max(name).alias("_runs"),
        F.min_by(value, name).alias("_first"),
        F.max_by(value, name).alias("_last"),
    )
    carryover_window = Window.partitionBy(*group).orderBy(_SLICE)
    # A run that spans a slice boundary is counted in both slices, so subtract the duplicate.
    spans_boundary = (
        F.lag("_last").over(carryover_window).eqNullSafe(F.col("_first")).cast("int")
    )
    carryover_df = (
        slice_summary_df.withColumn("_new_runs", F.col("_runs") - spans_boundary)
        .select(
            *group,
            _SLICE,
            (F.sum("_new_runs").over(carryover_window) - F.col("_runs")).alias(
                "_carried"
            ),
        )
        .filter("_carried > 0")
    )
    return _join_carryover(local_runs_df, carryover_df, group).selectExpr(
        *rows.columns, f"{name} + coalesce(_carried, 0) AS {name}"
    )
